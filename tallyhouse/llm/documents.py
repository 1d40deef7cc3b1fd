"""DataFrame helpers shared by the document operators."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    min_by,
    octet_length,
    regexp_count,
    struct,
    to_json,
    xxhash64,
)

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.operators.ordered import OrderedGroups, row_number
from tallyhouse.operators.skew import find_hot_keys
from tallyhouse.sources.scratch import stage

WORD = r"[^\x20\x09-\x0D]+"
# Key tables with up to this many rows are broadcast to avoid shuffling the texts.
BROADCAST_ROWS = 500_000
_TEXT_BYTES_PER_PART = 4 << 20
_SPLIT_GROUPS_ABOVE = 1000
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def word_count() -> Column:
    return regexp_count(text_or_empty(), lit(WORD)).cast("bigint")


def row_key(*columns: Column | str) -> Column:
    """Hash `columns` into a key that distinguishes rows with a duplicate or null doc_id."""
    return xxhash64(*columns).alias("row_key")


def null_safe_group_key(*columns: str) -> Column:
    """Serialize `columns` into one string join key that matches even if some values are null."""
    return to_json(array(*(col(name).cast("string") for name in columns)))


def select_texts(docs: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Select only doc_id, row_key, text and any extras to avoid name clashes. Null text is ""."""
    # Even a no-op cast can prevent Spark from reusing a shuffle of the texts.
    doc_id = (
        "doc_id"
        if ("doc_id", "bigint") in docs.dtypes
        else col("doc_id").cast("bigint")
    )
    return docs.select(
        doc_id, row_key("text"), text_or_empty().alias("text"), *extra_columns
    )


def map_texts(
    texts: DataFrame, func: Callable[[Iterable], Iterator], schema: str
) -> DataFrame:
    """Run `mapInArrow` over wide rows while keeping off-heap memory usage low.

    Each batch is copied several times on its way to Python, so a small batch size is set on the
    session unless one is configured. Workers are reused, so freed memory is released after a task.
    """
    conf = texts.sparkSession.conf
    if conf.get(ARROW_BATCH_BYTES, None) is None:
        conf.set(ARROW_BATCH_BYTES, str(_TEXT_BYTES_PER_PART))

    def process_partition(batches: Iterable) -> Iterator:
        yield from func(batches)
        release_memory()

    return texts.mapInArrow(process_partition, schema)


def release_memory() -> None:
    """Return this Python worker's freed memory to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def estimate_partition_count(docs: DataFrame) -> int:
    """Estimate from the total text size how many hash partitions let each one fit in memory."""
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    return max(
        total_bytes // _TEXT_BYTES_PER_PART + 1,
        docs.sparkSession.sparkContext.defaultParallelism,
    )


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to a staged table of fixed-width keys if its row count is small."""
    return broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def add_row_number(
    rows: DataFrame, name: str, group: str, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a 0-based row number within each group. Large groups are split to handle skew."""
    hot_keys = find_hot_keys(rows, [group], _SPLIT_GROUPS_ABOVE)
    numbered = (
        OrderedGroups.of(rows, [group], order, hot_keys)
        .scan(**{name: row_number()})
        .rows
    )
    return numbered.withColumn(name, col(name) - 1)


def filter_by_verdicts(
    docs: DataFrame, verdicts: DataFrame, once: bool, judged: Sequence[str] = ("text",)
) -> DataFrame:
    """Return the full rows of `docs` that are marked as kept in `verdicts` (doc_id, row_key, kept).

    row_key must be the hash of the `judged` columns. If `once` is set, rows are also deduplicated
    on doc_id and those columns.
    """
    verdicts_by_key = verdicts.groupBy("doc_id", "row_key").agg(
        bool_or("kept").alias("kept"), count("*").alias("copies")
    )
    flagged_keys = stage(
        verdicts_by_key.filter("NOT kept OR copies > 1" if once else "NOT kept"),
        "dropped",
    )
    doc_row_key = xxhash64(*(docs[name] for name in judged))

    def join_on_keys(keys: DataFrame, how: str) -> DataFrame:
        condition = docs["doc_id"].eqNullSafe(keys["doc_id"]) & (
            doc_row_key == keys["row_key"]
        )
        return docs.join(broadcast_if_small(keys), condition, how)

    unflagged_docs = join_on_keys(flagged_keys, "left_anti")
    duplicate_keys = flagged_keys.filter("kept")
    if duplicate_keys.isEmpty():
        return unflagged_docs
    duplicate_docs = join_on_keys(duplicate_keys, "left_semi").select(
        "doc_id", doc_row_key.alias("row_key"), struct("*").alias("row")
    )
    min_hash_row = min_by("row", xxhash64(to_json("row"))).alias("row")
    return unflagged_docs.union(
        duplicate_docs.groupBy("doc_id", "row_key").agg(min_hash_row).select("row.*")
    )
