"""Parquet tables with atomic commits.

A plain Parquet overwrite deletes before it writes, so a job that fails in between loses data.
Here each change is written to a new folder, and a small commit file then lists the folders that
make up the table. Until that file exists, readers see the previous snapshot. Files are never
deleted; `superseded_folders` lists the folders that a retention policy may expire.

Deleting a few rows from a large partition does not require a rewrite. The row positions can be
stored in positional delete files instead, which reads apply with an anti join (merge-on-read).
"""

import json
import threading
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql.functions import (
    broadcast,
    lit,
    pmod,
    spark_partition_id,
    upper,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from tallyhouse.sources.scratch import ROWS_PER_FILE
from tallyhouse.sources.storage import Location

# Session config for the bucket count of a new table. Defaults to one bucket per eight cores.
BUCKETS = "spark.tallyhouse.buckets"
_CORES_PER_BUCKET, _MAX_DEFAULT_BUCKETS = 8, 256
_BUCKET = "bucket_no"

# The smallest unit that a write replaces: a (partition value, bucket number) pair.
PartitionBucket = tuple[str | None, int]
# Partition values, bucket numbers or partition buckets to select; None selects the whole table.
Partitions = Collection[str | None | int | PartitionBucket] | None

# Row position columns: a hash identifying the data file, and the row index within that file.
PLACE = ["_file", "_row"]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_COMMIT_LOCK = threading.Lock()
# Cache of each table's latest known version, so its commit directory is listed only once.
_seen_versions: dict[str, int] = {}
# Enough shuffle partitions that months rarely collide. AQE then coalesces or splits them.
_MONTH_SLOTS = 200
# Unless a task can keep a file open per partition bucket, Spark sorts first and spills wide rows.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
# Each open file buffers a row group in memory.
_DEFAULT_OPEN_FILES = 24
_ROW_GROUP_BYTES = 16 << 20
# Minimum bytes per task to write a reasonably sized file for each month without a shuffle.
_BYTES_TO_WRITE_IN_PLACE = 4 << 20
_FILE_OPTIONS = {
    "maxRecordsPerFile": ROWS_PER_FILE,
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": _ROW_GROUP_BYTES,
    # Zstandard already compresses most repeated values, and is faster than dictionary encoding.
    "parquet.enable.dictionary": "false",
}


class BatchId(NamedTuple):
    """Identifies one batch of a feed, so a restarted job can detect that it was already applied."""

    feed: str
    id: str


class RowDeletes(NamedTuple):
    """Rows to delete, including their PLACE columns, and their count per partition bucket."""

    rows: DataFrame
    counts: dict[PartitionBucket, int]


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    last_batches: dict[str, str] = field(default_factory=dict)
    buckets: int = 1
    # Maps each positional delete folder to its number of deleted rows.
    struck: dict[str, int] = field(default_factory=dict)


class Table:
    """A stored table, optionally partitioned by a month or another short code.

    An unpartitioned table has the single partition value None. Each partition is bucketed by a
    case-insensitive hash of `bucket_by`, so updating a few keys reads and rewrites only their
    buckets. Only one writer at a time may modify a partition bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        bucket_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self.bucket_by = bucket_by

    def exists(self) -> bool:
        return self._version() > 0

    def buckets(self) -> int:
        """Return the number of buckets, which is fixed by the table's first write."""
        if not self.bucket_by:
            return 1
        if self.exists():
            return self._latest().buckets
        default_count = self.spark.sparkContext.defaultParallelism // _CORES_PER_BUCKET
        return max(
            int(
                self.spark.conf.get(
                    BUCKETS, str(min(default_count, _MAX_DEFAULT_BUCKETS))
                )
            ),
            1,
        )

    def bucket(self) -> Column:
        """Return a column expression for each row's bucket number."""
        if (num_buckets := self.buckets()) == 1:
            return lit(0)
        return pmod(xxhash64(*map(upper, self.bucket_by)), lit(num_buckets))

    def last_batch(self, feed: str) -> str | None:
        return self._latest().last_batches.get(feed)

    def has_applied(self, batch: BatchId | None) -> bool:
        """Return whether this is the last batch that its feed committed to the table."""
        return batch is not None and self.last_batch(batch.feed) == batch.id

    def struck_rows(self) -> dict[PartitionBucket, int]:
        """Return the number of rows marked as deleted in each stored partition bucket."""
        commit = self._latest()
        counts = dict.fromkeys(map(self._cell_of, commit.folders), 0)
        for folder, count in commit.struck.items():
            counts[self._cell_of(folder)] += count
        return counts

    def read(self, partitions: Partitions = None, placed: bool = False) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes.

        If `placed` is set, include the row position columns (PLACE).
        """
        commit = self._latest()
        if commit.schema is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        schema = StructType.fromJson(commit.schema)
        position_schema = StructType([StructField(name, LongType()) for name in PLACE])
        output_schema = StructType([*schema, *position_schema]) if placed else schema
        data_paths, delete_paths = (
            [
                f"{self.path}/data/{folder}"
                for folder in self._folders_in(folders, partitions)
            ]
            for folders in (commit.folders, commit.struck)
        )
        if not data_paths:
            return empty_dataframe(self.spark, output_schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        df = self._load(reader, data_paths)
        if placed or delete_paths:
            # Hash the file name with the partition values: a task reuses file names across
            # partition buckets, and full paths change if the table is moved.
            file_key = ", ".join(
                ["_metadata.file_name", *(f"string({n})" for n in self._levels())]
            )
            df = df.selectExpr(
                "*", f"xxhash64({file_key}) AS _file", "_metadata.row_index AS _row"
            )
        if delete_paths:
            deletes_df = self.spark.read.schema(position_schema).parquet(*delete_paths)
            df = df.join(broadcast(deletes_df), PLACE, "left_anti")
        return df.selectExpr(*(f"`{name}`" for name in output_schema.names))

    def arrange(
        self, rows: DataFrame, crowded: Column | None = None, size: int = 0
    ) -> DataFrame:
        """Rebalance rows to produce well-sized files and spread large partitions across tasks.

        Every write does this unless `arranged` is set. Spark splits skewed partitions by byte
        size, which underestimates highly compressible duplicates. Rows matching `crowded` are
        therefore also keyed by their upstream Spark partition ID to keep them spread out.

        `size` is the size of the source Parquet data in bytes. If it is large enough for every
        task to write well-sized files and `crowded` is not given, the shuffle is skipped.
        """
        if not (partition_cols := self._levels()) or (
            crowded is None and self._fills_files(size)
        ):
            return rows
        temp_cols = {_BUCKET: self.bucket()} if _BUCKET in partition_cols else {}
        if crowded is not None:
            temp_cols["_lane"] = when(crowded, spark_partition_id())
        if not temp_cols:
            return rows.hint("rebalance", _MONTH_SLOTS, *partition_cols)
        num_partitions = max(_MONTH_SLOTS, 16 * self.buckets())
        keys = dict.fromkeys([*partition_cols, *temp_cols])
        return (
            rows.withColumns(temp_cols)
            .hint("rebalance", num_partitions, *keys)
            .drop(*temp_cols)
        )

    def overwrite(
        self, rows: DataFrame, batch: BatchId | None = None, arranged: bool = False
    ) -> None:
        """Replace the table's data and schema, and reset its record of applied batches."""
        rows = rows if arranged else self.arrange(rows)
        self._write(rows, batch, keep=lambda current: _Commit(current.version))

    def append(self, rows: DataFrame, batch: BatchId | None = None) -> None:
        """Append rows without reading existing data. No-op if the batch was already applied."""
        self.overwrite_partitions(rows, [], batch)

    def overwrite_partitions(
        self,
        rows: DataFrame,
        partitions: Partitions,
        batch: BatchId | None = None,
        arranged: bool = False,
        strike: RowDeletes | None = None,
    ) -> None:
        """Truncate the given partitions (all if None) and insert rows, which may belong to any.

        `strike` deletes rows from other partition buckets in the same commit. Fails without
        changing the table if a concurrent writer modified any truncated or deleted-from bucket.
        """
        if self.has_applied(batch):
            return

        def get_affected_folders(commit: _Commit) -> list[set[str]]:
            folders = [*commit.folders, *commit.struck]
            delete_buckets = strike.counts if strike else []
            return [
                set(self._folders_in(folders, selection))
                for selection in (partitions, delete_buckets)
            ]

        replaced_folders, delete_targets = get_affected_folders(self._latest())
        new_deletes = self._list_places(strike) if strike else {}

        def build_base_commit(current: _Commit) -> _Commit:
            if get_affected_folders(current) != [replaced_folders, delete_targets]:
                raise RuntimeError(
                    f"another writer changed {self.path} during this write"
                )
            folders = sorted(set(current.folders) - replaced_folders)
            deletes = {
                folder: n
                for folder, n in current.struck.items()
                if folder not in replaced_folders
            }
            return replace(current, folders=folders, struck=deletes | new_deletes)

        rows = self.conform(rows)
        self._write(rows if arranged else self.arrange(rows), batch, build_base_commit)

    def compact(self, partitions: Partitions = None) -> None:
        """Rewrite the many small files of appends as a few large ones, without struck rows."""
        self.overwrite_partitions(self.read(partitions), partitions)

    def conform(self, rows: DataFrame) -> DataFrame:
        """Cast rows to the table schema. Extra columns are dropped; missing ones raise an error."""
        schema = self._latest().schema
        if schema is None:
            return rows
        return rows.selectExpr(*_build_cast_exprs(StructType.fromJson(schema), "`{}`"))

    def superseded_folders(self) -> list[str]:
        """List data folders not in the latest commit, including those of in-progress writes."""
        commit = self._latest()
        live_folders = {*commit.folders, *commit.struck}
        write_dirs = (
            name
            for name in Location(self.spark, f"{self.path}/data").names()
            if "=" in name
        )
        folders = (
            folder for write_dir in write_dirs for folder in self._folders_of(write_dir)
        )
        return [
            f"{self.path}/data/{folder}"
            for folder in folders
            if folder not in live_folders
        ]

    def _fills_files(self, size: int) -> bool:
        bytes_per_task = size // self.spark.sparkContext.defaultParallelism
        # Shuffle partitions are several times smaller than scan partitions.
        max_task_bytes = self.spark._jconf.filesMaxPartitionBytes() // 8
        return (
            self.buckets() == 1
            and min(bytes_per_task, max_task_bytes) >= _BYTES_TO_WRITE_IN_PLACE
        )

    def _load(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        return reader.parquet(*paths)

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        if self.partition_by and self.spark.conf.get(OPEN_FILES, None) is None:
            self.spark.conf.set(OPEN_FILES, str(_DEFAULT_OPEN_FILES))
        writer.options(**_FILE_OPTIONS).parquet(path)

    def _list_places(self, strike: RowDeletes) -> dict[str, int]:
        """Write positional deletes, one folder per partition bucket, and return counts by folder."""
        write_dir = f"strike_id=s{uuid.uuid4().hex}"
        partition_cols = self._levels()
        deletes_df = self.arrange(strike.rows).withColumn(_BUCKET, self.bucket())
        writer = deletes_df.select(*PLACE, *partition_cols).write
        self._save(
            writer.partitionBy(partition_cols) if partition_cols else writer,
            f"{self.path}/data/{write_dir}",
        )
        return {
            folder: strike.counts[self._cell_of(folder)]
            for folder in self._folders_of(write_dir)
        }

    def _write(
        self, rows: DataFrame, batch: BatchId | None, keep: Callable[[_Commit], _Commit]
    ) -> None:
        """Write the rows, then commit them on top of the base commit returned by `keep`."""
        write_dir = f"write_id=w{uuid.uuid4().hex}"
        partition_cols = self._levels()
        num_buckets = self.buckets()
        writer = (
            rows.withColumn(_BUCKET, self.bucket()) if num_buckets > 1 else rows
        ).write
        self._save(
            writer.partitionBy(partition_cols) if partition_cols else writer,
            f"{self.path}/data/{write_dir}",
        )
        new_folders = self._folders_of(write_dir)
        with _COMMIT_LOCK:
            base_commit = keep(self._latest())
            new_commit = _Commit(
                version=base_commit.version + 1,
                schema=rows.schema.toNullable().jsonValue(),
                folders=sorted(base_commit.folders + new_folders),
                last_batches=base_commit.last_batches
                | ({batch.feed: batch.id} if batch else {}),
                buckets=num_buckets,
                struck=base_commit.struck,
            )
            self._commit_file(new_commit.version).create_text(
                json.dumps(asdict(new_commit))
            )

    def _commit_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.path}/commits/{version:010d}.json")

    def _version(self) -> int:
        version = _seen_versions.get(self.path, 0)
        if not self._commit_file(version).is_file():
            names = Location(self.spark, f"{self.path}/commits").names()
            version = int(names[-1].removesuffix(".json")) if names else 0
        while self._commit_file(version + 1).is_file():
            version += 1
        _seen_versions[self.path] = version
        return version

    def _latest(self) -> _Commit:
        version = self._version()
        return _Commit(
            **json.loads(self._commit_file(version).read_text()) if version else {}
        )

    def _levels(self) -> list[str]:
        """Return the columns that partition a write directory, including the bucket column."""
        return [self.partition_by] * bool(self.partition_by) + [_BUCKET] * (
            self.buckets() > 1
        )

    def _folders_of(self, write_dir: str) -> list[str]:
        folders = [write_dir]
        for _ in self._levels():
            listings = (
                (f, Location(self.spark, f"{self.path}/data/{f}").names())
                for f in folders
            )
            folders = [
                f"{folder}/{name}" for folder, names in listings for name in names
            ]
        return folders

    def _cell_of(self, folder: str) -> PartitionBucket:
        partition_spec = dict(segment.split("=") for segment in folder.split("/"))
        value = partition_spec.get(self.partition_by)
        return None if value == _NULL_PARTITION else value, int(
            partition_spec.get(_BUCKET, 0)
        )

    def _folders_in(
        self, folders: Collection[str], partitions: Partitions
    ) -> list[str]:
        if partitions is None:
            return list(folders)
        selected = {part if part != "" else None for part in partitions}

        def is_selected(folder: str) -> bool:
            value, bucket = self._cell_of(folder)
            return not selected.isdisjoint([value, bucket, (value, bucket)])

        return list(filter(is_selected, folders))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from query plans."""
    return spark.range(1).selectExpr(*_build_cast_exprs(schema, "NULL")).limit(0)


def _build_cast_exprs(schema: StructType, template: str) -> list[str]:
    return [
        f"cast({template.format(column.name)} AS {column.dataType.simpleString()}) AS `{column.name}`"
        for column in schema
    ]
