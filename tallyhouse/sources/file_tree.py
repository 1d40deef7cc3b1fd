"""Exposes a directory tree of exports as a table that the loaders accept in place of export_files.

Spark's binaryFile source silently skips empty files and names that start with an underscore.
Both occur in real exports, so tasks list and read the files directly.
"""

import posixpath
import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.sources.scratch import stage
from tallyhouse.sources.storage import Location

_LISTING_SCHEMA = (
    "file_path string, is_file boolean, modified_at timestamp_ntz, size_bytes bigint"
)
_LISTING_ARROW_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "is_file": pa.bool_(),
        "modified_at": pa.timestamp("us"),
        "size_bytes": pa.int64(),
    }
)
_ENTRIES_PER_BATCH = 10_000
# Listing is I/O-bound, so keep the number of folders per task small.
_FOLDERS_PER_TASK = 500

# Pickle this module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def list_files(
    spark: SparkSession, tree: str, below: DataFrame | None = None
) -> DataFrame:
    """List all files under `tree` with relative paths and UTC times, without reading content.

    The traversal is breadth-first, with each level's folders distributed across tasks. If `below`
    (a table of folder_path) is given, only those folders and their subfolders are listed, which
    also avoids listing their parent. Folders that do not exist are skipped.
    """
    uri = Location(spark, tree).uri()
    parallelism = spark.sparkContext.defaultParallelism
    if not Location(spark, tree).is_folder():
        raise FileNotFoundError(f"{tree} is not a folder")
    folders = (
        spark.range(1).select(lit("")) if below is None else below.select("folder_path")
    )
    folders = folders.toDF("file_path").distinct()
    num_folders, files = folders.count(), None
    while num_folders or files is None:
        partitioned = folders.repartition(
            max(min(num_folders, parallelism), num_folders // _FOLDERS_PER_TASK, 1)
        )
        entries = stage(
            partitioned.mapInArrow(partial(_list_folders, tree=uri), _LISTING_SCHEMA),
            "tree-level",
        )
        level_files = entries.filter("is_file")
        folders = entries.filter("NOT is_file")
        num_folders = folders.count()
        files = level_files if files is None else files.union(level_files)
    return files.select(
        "file_path", "modified_at", "size_bytes", lit(uri).alias("tree")
    )


def read_file_contents(files: DataFrame) -> DataFrame:
    """Return file_path and file_bytes, reading the content of files that came from `list_files`."""
    if "file_bytes" in files.columns:
        return files.select("file_path", "file_bytes")

    def read_contents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, stream in open_files(batches):
            content = pa.array([stream.read()], "binary")
            yield pa.record_batch(
                {"file_path": [file["file_path"]], "file_bytes": content}
            )

    return files.select("tree", "file_path").mapInArrow(
        read_contents, "file_path string, file_bytes binary"
    )


def with_file_size(files: DataFrame) -> DataFrame:
    if "size_bytes" in files.columns:
        return files
    return files.selectExpr("*", "cast(length(file_bytes) AS bigint) AS size_bytes")


def open_files(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, pa.NativeFile]]:
    """Yield each row with an open input stream for its tree and file_path. Runs on executors."""
    fs_cache = {}
    for file in (file for batch in batches for file in batch.to_pylist()):
        if file["tree"] not in fs_cache:
            fs_cache[file["tree"]] = resolve_file_system(file["tree"])
        file_system, root = fs_cache[file["tree"]]
        with file_system.open_input_file(
            posixpath.join(root, file["file_path"])
        ) as stream:
            yield file, stream


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path. Runs on executors."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)


def _list_folders(
    batches: Iterable[pa.RecordBatch], tree: str
) -> Iterator[pa.RecordBatch]:
    file_system, root = resolve_file_system(tree)

    def list_entries(folder: str) -> Iterator[tuple]:
        try:
            file_infos = file_system.get_file_info(
                fs.FileSelector(posixpath.join(root, folder), True)
            )
        except NotADirectoryError:
            return
        for entry in file_infos:
            # Skip broken symlinks, which are neither files nor folders.
            if entry.is_file or entry.type == fs.FileType.Directory:
                mtime_micros = entry.mtime_ns // 1000 if entry.is_file else None
                yield posixpath.join(
                    folder, entry.base_name
                ), entry.is_file, mtime_micros, entry.size

    folders = (folder for batch in batches for folder in batch["file_path"].to_pylist())
    for rows in batched(
        (row for folder in folders for row in list_entries(folder)), _ENTRIES_PER_BATCH
    ):
        yield pa.record_batch(list(zip(*rows)), schema=_LISTING_ARROW_SCHEMA)
