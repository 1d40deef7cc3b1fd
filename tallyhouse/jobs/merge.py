"""Keyed writes: delete the existing rows that match a set of keys and insert new ones, in one commit.

Only partition buckets with deleted rows are rewritten. In a large table, those with few deleted rows
use positional deletes (merge-on-read) instead. Keys are not unique constraints: duplicates are kept,
both among the new rows and among the existing rows that are not replaced. Null keys never match.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr

from tallyhouse.operators.keys import KeySet
from tallyhouse.operators.skew import sum_known_sizes, lookup_join
from tallyhouse.sources.books import PERIOD_KEY
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import (
    PLACE,
    BatchId,
    PartitionBucket,
    Partitions,
    RowDeletes,
    Table,
)

# Below this size, rewriting the data is faster than writing positional deletes.
_BYTES_WORTH_SPARING = 8 << 20
# Reads must broadcast the positional deletes and skip those rows. A partition bucket is therefore
# rewritten if its deleted fraction, or the table's total deleted rows, would exceed these limits.
_MAX_STRUCK_SHARE = 0.2
_MAX_STRUCK_ROWS = 1_000_000


class MergeCounts(NamedTuple):
    deleted: int
    added: int


def upsert(
    table: Table,
    rows: DataFrame,
    key: Sequence[str],
    date_col: str | None = None,
    replacing: DataFrame | None = None,
    batch: BatchId | None = None,
    staged: bool = False,
) -> MergeCounts:
    """Insert `rows`, replacing the existing rows with the same key (case-insensitive).

    With `date_col`, that column's calendar day must also match, and the table must be partitioned by
    its month. Pass `replacing` to take the keys to delete from a DataFrame other than `rows`.
    `rows` is read several times, so it is materialized first unless already `staged`.

    The scan is pruned to the buckets, and with `date_col` the months, that can contain these keys.
    Retained rows are written by the tasks that read them, so the shuffle scales with the batch size.
    """
    if table.has_applied(batch):
        return MergeCounts(0, 0)
    rows = table.conform(rows) if staged else stage(table.conform(rows), "upsert")
    added_counts = _count_rows_per_partition(table, rows)
    if not table.exists():
        table.overwrite(rows, batch)
        return MergeCounts(0, sum(added_counts.values()))
    replacing = rows if replacing is None else replacing
    if date_col:
        scan_partitions = added_counts
    else:
        scan_partitions = (
            collect_buckets(table, replacing)
            if set(table.bucket_by) <= set(key)
            else None
        )
    keys = KeySet.ignoring_case(replacing, key, date_col)
    if _is_large(table, scan_partitions):
        to_rewrite, row_deletes = _plan_key_deletion(table, keys, scan_partitions)
    else:
        to_rewrite = _count_rows_per_partition(
            table, keys.among(table.read(scan_partitions))
        )
        row_deletes = None
    unshuffled_df, shuffled_df = keys.apart_from(table.read(to_rewrite))
    merged_df = unshuffled_df.unionByName(table.arrange(shuffled_df.unionByName(rows)))
    table.overwrite_partitions(
        merged_df, to_rewrite, batch, arranged=True, strike=row_deletes
    )
    deleted_counts = to_rewrite | (row_deletes.counts if row_deletes else {})
    return MergeCounts(sum(deleted_counts.values()), sum(added_counts.values()))


def replace_periods(
    table: Table,
    rows: DataFrame,
    periods: DataFrame,
    batch: BatchId | None = None,
    arranged: bool = False,
) -> None:
    """Overwrite exactly the given store-months, including those that no longer have any rows.

    Other rows in the same partition buckets stay in their files, or are written by the tasks that
    read them.
    """
    rows = rows if arranged else table.arrange(rows)
    if not table.exists():
        table.overwrite(rows, batch, arranged=True)
    elif not table.has_applied(batch):
        partitions = collect_partitions(table, periods)
        row_deletes = None
        keys = KeySet(periods, [*map(col, PERIOD_KEY)])
        if _is_large(table, partitions):
            partitions, row_deletes = _plan_key_deletion(table, keys, partitions)
        unshuffled_df, shuffled_df = keys.apart_from(table.read(partitions))
        retained_df = unshuffled_df.unionByName(table.arrange(shuffled_df))
        merged_df = retained_df.unionByName(table.conform(rows))
        table.overwrite_partitions(
            merged_df, partitions, batch, arranged=True, strike=row_deletes
        )


def replace_stores(table: Table, rows: DataFrame, stores: DataFrame) -> None:
    """Replace all rows for the given stores. The table must already exist."""
    buckets = collect_buckets(table, stores)
    retained_df = lookup_join(table.read(buckets), stores, ["folder_id"], "left_anti")
    merged_df = retained_df.unionByName(table.arrange(table.conform(rows)))
    table.overwrite_partitions(merged_df, buckets, arranged=True)


def merge_into_partitions(
    table: Table,
    rows: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    batch: BatchId,
    lookup_key: list[str] | None = None,
) -> None:
    """Rewrite the affected partitions by applying `combine` to their existing rows plus `rows`.

    These are the partitions of `rows` or, with `lookup_key`, those that already contain their keys.
    """
    if not table.exists():
        table.overwrite(combine(rows), batch)
    elif not table.has_applied(batch):
        affected_df = rows
        if lookup_key:
            affected_df = table.read(collect_buckets(table, rows)).join(
                rows, lookup_key, "left_semi"
            )
        partitions = collect_partitions(table, affected_df)
        union_df = table.read(partitions).unionByName(rows)
        table.overwrite_partitions(combine(union_df), partitions, batch)


def collect_partitions(table: Table, rows: DataFrame) -> list[PartitionBucket]:
    """Collect the partition buckets of `rows`. The calendar and bucket count bound the result size."""
    return list(_count_rows_per_partition(table, rows))


def collect_buckets(table: Table, rows: DataFrame) -> list[int]:
    if table.buckets() == 1:
        return [0]
    return [bucket for (bucket,) in rows.select(table.bucket()).distinct().collect()]


def in_partitions(table: Table, cells: Iterable[PartitionBucket]) -> Column:
    """Return a predicate that matches rows in the given partition buckets."""
    partition_ids = [
        str(bucket) if value is None else f"{bucket}/{value}" for value, bucket in cells
    ]
    return concat_ws("/", table.bucket(), expr(table.partition_by or "NULL")).isin(
        partition_ids
    )


def plan_row_deletion(
    table: Table, rows: DataFrame
) -> tuple[dict[PartitionBucket, int], RowDeletes | None]:
    """Return the partition buckets to rewrite, and positional deletes for the rest, to delete `rows`.

    `rows` must include the PLACE (row position) columns. The table is not rescanned: each file's row
    count is estimated from its highest deleted position. This lower bound is safe, since
    underestimating a partition bucket's size can only cause an extra rewrite.
    """
    partition_cols = expr(table.partition_by or "NULL").alias(
        "value"
    ), table.bucket().alias("bucket")
    file_stats = (
        rows.select(*partition_cols, *PLACE)
        .groupBy("value", "bucket", "_file")
        .agg(F.count("*").alias("lost"), (F.max("_row") + 1).alias("held"))
    )
    partition_stats = (
        file_stats.groupBy("value", "bucket").sum("lost", "held").collect()
    )
    to_rewrite = {
        (value, bucket): num_deletes
        for value, bucket, num_deletes, _ in partition_stats
    }
    merge_on_read = {}
    prior_deletes = table.struck_rows()
    delete_budget = (
        _MAX_STRUCK_ROWS - sum(prior_deletes.values())
        if _is_large(table, to_rewrite)
        else 0
    )
    for value, bucket, num_deletes, min_rows in partition_stats:
        if (
            num_deletes <= delete_budget
            and prior_deletes[value, bucket] + num_deletes
            <= _MAX_STRUCK_SHARE * min_rows
        ):
            merge_on_read[value, bucket] = to_rewrite.pop((value, bucket))
            delete_budget -= num_deletes
    return to_rewrite, (
        RowDeletes(rows.filter(in_partitions(table, merge_on_read)), merge_on_read)
        if merge_on_read
        else None
    )


def _is_large(table: Table, partitions: Partitions) -> bool:
    return sum_known_sizes(table.read(partitions)) >= _BYTES_WORTH_SPARING


def _plan_key_deletion(
    table: Table, keys: KeySet, scan_partitions: Partitions
) -> tuple[dict[PartitionBucket, int], RowDeletes | None]:
    """Return delete counts for the partition buckets to rewrite, and positional deletes for the rest."""
    columns = [name for name in (table.partition_by, *table.bucket_by, *PLACE) if name]
    positions_df = stage(
        keys.among(table.read(scan_partitions, placed=True)).select(columns),
        "deleted-rows",
    )
    delete_counts = _count_rows_per_partition(table, positions_df)
    live_counts = _count_rows_per_partition(table, table.read(delete_counts))
    prior_deletes = table.struck_rows()
    delete_ratios = {
        p: (prior_deletes[p] + delete_counts[p]) / (prior_deletes[p] + live_counts[p])
        for p in delete_counts
    }
    merge_on_read = {}
    delete_budget = _MAX_STRUCK_ROWS - sum(prior_deletes.values())
    for partition in sorted(delete_ratios, key=delete_ratios.get):
        if (
            delete_ratios[partition] <= _MAX_STRUCK_SHARE
            and delete_counts[partition] <= delete_budget
        ):
            merge_on_read[partition] = delete_counts.pop(partition)
            delete_budget -= merge_on_read[partition]
    if not merge_on_read:
        return delete_counts, None
    partition_id = concat_ws("/", table.bucket(), expr(table.partition_by or "NULL"))
    partition_ids = [
        str(bucket) if value is None else f"{bucket}/{value}"
        for value, bucket in merge_on_read
    ]
    return delete_counts, RowDeletes(
        positions_df.filter(partition_id.isin(partition_ids)), merge_on_read
    )


def _count_rows_per_partition(
    table: Table, rows: DataFrame
) -> dict[PartitionBucket, int]:
    partitions_df = rows.select(expr(table.partition_by or "NULL"), table.bucket())
    counts = (
        partitions_df.toDF("value", "bucket")
        .groupBy("value", "bucket")
        .count()
        .collect()
    )
    return {(value, bucket): count for value, bucket, count in counts}
