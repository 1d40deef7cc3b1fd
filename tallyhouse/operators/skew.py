"""Hot key detection and skew-aware joins that spread hot keys across tasks.

Adaptive query execution (AQE) alone is not enough. It cannot split a full outer join, the right
side of a left join, a join to an aggregate on the same key, or a large block of duplicates read
by a single task. Without hot keys, these functions fall back to plain joins.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    sequence,
    when,
    xxhash64,
)

from tallyhouse.operators.frames import union_by_name

# Session config key: a join key with at most this many rows is never treated as hot.
MIN_HOT_ROWS_CONF = "spark.tallyhouse.minHotRows"
_DEFAULT_MIN_HOT_ROWS = 50_000
# Bounds on the assumed parallelism, which also caps the number of hot keys.
_MIN_SHARES, _MAX_SHARES = 8, 4096
_BUCKETS_PER_TASK = 16
_SPLITS_PER_TASK = 4
# Salts are hash-partitioned, so too few of them would be distributed unevenly across tasks.
_MIN_SALTS = 256
SALT_COLUMN = "_salt"
# Spark's size estimate defaults to several exabytes for data that is not backed by files.
_UNKNOWN_SIZE_THRESHOLD = 1 << 55


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the `keys` values that have more than one task's share of the rows.

    A hash collision only causes a non-hot key to be split as well; results never depend on this set.
    `pieces` is the number of splits needed to balance the hot rows across tasks.
    """

    keys: tuple[str, ...]
    hashes: frozenset[int] = frozenset()
    pieces: int = 0

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def __or__(self, other: "HotKeys") -> "HotKeys":
        return HotKeys(
            self.keys, self.hashes | other.hashes, self.pieces + other.pieces
        )

    @property
    def salts(self) -> int:
        return max(self.pieces, _MIN_SALTS)

    @property
    def matches(self) -> Column:
        """Predicate matching rows with a hot key. Never null."""
        return xxhash64(*self.keys).isin(sorted(self.hashes))


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], min_hot_rows: int | None = None
) -> HotKeys:
    return find_hot_keys_by_side([rows], keys, min_hot_rows)[0]


def find_hot_keys_by_side(
    sides: Sequence[DataFrame], keys: Sequence[str], min_hot_rows: int | None = None
) -> list[HotKeys]:
    """Find each side's hot keys by scanning the key columns. `min_hot_rows` overrides MIN_HOT_ROWS_CONF.

    Rows are first counted in a fixed number of hash buckets, which keeps the shuffle small
    regardless of key cardinality. Individual keys are counted only in buckets above the threshold.
    """
    spark = sides[0].sparkSession
    parallelism = _get_parallelism(spark)
    if min_hot_rows is None:
        min_hot_rows = int(
            spark.conf.get(MIN_HOT_ROWS_CONF, str(_DEFAULT_MIN_HOT_ROWS))
        )
    key_hash = f"xxhash64({', '.join(keys)})"
    columns = [
        f"{key_hash} AS hash",
        f"pmod({key_hash}, {parallelism * _BUCKETS_PER_TASK}) AS bucket",
    ]
    hashed = union_by_name(
        [df.selectExpr(f"{i} AS side", *columns) for i, df in enumerate(sides)]
    )

    bucket_counts = hashed.groupBy("side", "bucket").count().collect()
    side_totals = (
        sum(count for side, _, count in bucket_counts if side == i)
        for i in range(len(sides))
    )
    thresholds = [
        max(min_hot_rows, total_rows // parallelism, 1) for total_rows in side_totals
    ]
    hot_buckets = {
        bucket for side, bucket, count in bucket_counts if count > thresholds[side]
    }
    hot_key_counts = []
    if hot_buckets:
        key_counts = (
            hashed.filter(col("bucket").isin(hot_buckets))
            .groupBy("side", "hash")
            .count()
        )
        hot_key_counts = key_counts.filter(
            col("count") > get(lit(thresholds), "side")
        ).collect()

    def build_hot_keys(side_index: int) -> HotKeys:
        counts_by_hash = {
            hash_value: count
            for side, hash_value, count in hot_key_counts
            if side == side_index
        }
        num_splits = math.ceil(
            sum(counts_by_hash.values()) / thresholds[side_index] * _SPLITS_PER_TASK
        )
        return HotKeys(tuple(keys), frozenset(counts_by_hash), num_splits)

    return [build_hot_keys(i) for i in range(len(sides))]


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join to a lookup table with at most a few rows per key.

    A small enough table is broadcast in full. For a larger one, only the rows of hot keys are
    broadcast: there are at most `_MAX_SHARES` such keys, and their many matches in `rows` avoid
    a shuffle. `like` is an optional DataFrame with the same hot keys as `rows` that is cheaper to scan.
    """
    hot_keys = (
        None
        if fits_broadcast(table)
        else find_hot_keys(rows if like is None else like, keys)
    )
    if not hot_keys:
        return rows.join(table, keys, how)
    hot_joined = rows.filter(hot_keys.matches).join(
        broadcast(table.filter(hot_keys.matches)), keys, how
    )
    return rows.filter(~hot_keys.matches).join(table, keys, how).unionByName(hot_joined)


def salted_join(
    rows: DataFrame, right: DataFrame, keys: list[str], how: str, hot_keys: HotKeys
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which `rows` is skewed on `hot_keys`.

    Rows with a hot key are spread across salts, and their matches in `right` are replicated per salt.
    """
    if not hot_keys:
        return rows.join(right, keys, how)
    max_salt = when(hot_keys.matches, hot_keys.salts - 1).otherwise(0).cast("bigint")
    replicated = right.withColumn(SALT_COLUMN, explode(sequence(lit(0), max_salt)))
    # Set the partition count explicitly: duplicates compress so well that AQE would coalesce the salts.
    num_partitions = max(_get_shuffle_partitions(rows.sparkSession), hot_keys.pieces)
    salted = with_salt(rows, hot_keys).repartition(num_partitions, *keys, SALT_COLUMN)
    return salted.join(replicated, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def with_salt(rows: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Assign salts round-robin to rows with a hot key. All other rows get salt 0.

    Identical rows can be distinguished only by position. Sorting first makes the assignment
    deterministic across task retries, so no row is lost or duplicated. The leading hash in the
    sort key only makes the sort cheaper.
    """
    salt = when(
        hot_keys.matches, monotonically_increasing_id() % hot_keys.salts
    ).otherwise(0)
    return rows.sortWithinPartitions(
        xxhash64(*hot_keys.keys), *rows.columns
    ).withColumn(SALT_COLUMN, salt)


def skew_left_join(
    rows: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_hot_keys: HotKeys,
    right_hot_keys: HotKeys,
) -> DataFrame:
    """Perform a left join in which either side may have hot keys."""
    hot_parts = []
    if right_hot_keys:
        small = rows.filter(right_hot_keys.matches)
        skewed = right.filter(right_hot_keys.matches)
        hot_parts = [
            salted_join(skewed, small, keys, "inner", right_hot_keys),
            _anti_join(small, skewed, keys),
        ]
        rows = rows.filter(~right_hot_keys.matches)
        right = right.filter(~right_hot_keys.matches)
    return union_by_name(
        [salted_join(rows, right, keys, "left", left_hot_keys), *hot_parts]
    )


def skew_full_join(
    sides: Sequence[DataFrame],
    keys: list[str],
    hot_keys_by_side: Sequence[HotKeys | None],
) -> DataFrame:
    """Full outer join all sides on `keys`. `hot_keys_by_side` has one entry per side."""
    sides, hot_parts = list(sides), []
    for index, hot_keys in enumerate(hot_keys_by_side):
        if hot_keys:
            hot_sides = [side.filter(hot_keys.matches) for side in sides]
            skewed = hot_sides.pop(index)
            small = _plain_full_join(hot_sides, keys)
            hot_parts += [
                salted_join(skewed, small, keys, "left", hot_keys),
                _anti_join(small, skewed, keys),
            ]
            sides = [side.filter(~hot_keys.matches) for side in sides]
    return union_by_name([_plain_full_join(sides, keys), *hot_parts])


def fits_broadcast(table: DataFrame) -> bool:
    """Whether Spark finds the table to be within spark.sql.autoBroadcastJoinThreshold."""
    return (
        _estimate_size(table) <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def sum_known_sizes(*tables: DataFrame) -> int:
    """Sum the tables' estimated sizes in bytes, skipping tables whose size is unknown."""
    return sum(
        size for size in map(_estimate_size, tables) if size < _UNKNOWN_SIZE_THRESHOLD
    )


def _estimate_size(table: DataFrame) -> int:
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_parallelism(spark: SparkSession) -> int:
    num_tasks = max(
        _get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return min(max(num_tasks, _MIN_SHARES), _MAX_SHARES)


def _plain_full_join(sides: Sequence[DataFrame], keys: list[str]) -> DataFrame:
    return reduce(lambda left, right: left.join(right, keys, "full"), sides)


def _anti_join(rows: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    return rows.join(right.select(keys).distinct(), keys, "left_anti")
