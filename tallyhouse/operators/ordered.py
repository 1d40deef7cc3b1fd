"""Skew-tolerant window functions over ordered groups.

A standard window sorts each group in a single task, and one store can hold a third of a ledger.
Groups with hot keys are therefore range-partitioned into consecutive slices. The window runs
within each slice, and a broadcast table with one row per slice supplies the partial aggregates
of the other slices. All other groups use a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.operators.skew import HotKeys, find_hot_keys
from tallyhouse.sources.scratch import stage

_SLICE, _POSITION = "_slice", "_position"


@dataclass(frozen=True)
class _PartialAggregate:
    """An aggregate that can be computed per slice and then merged."""

    over_rows: Callable[[Column], Column]
    over_slice: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


_SUM = _PartialAggregate(
    F.sum, F.sum, lambda local, carry: coalesce(local + carry, local, carry)
)
_MAX = _PartialAggregate(F.max, F.max, greatest)
_LAST = _PartialAggregate(
    lambda value: last(value, ignorenulls=True),
    lambda value: max_by(value, when(value.isNotNull(), col(_POSITION))),
    coalesce,
)


@dataclass(frozen=True)
class Scan:
    """A window aggregate framed from a group's first row to `reach` rows after the current row."""

    value: Column
    fold: _PartialAggregate
    reach: int

    def over(self, window: WindowSpec) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, self.reach)
        return self.fold.over_rows(self.value).over(frame)


def running_sum(value: ColumnOrName) -> Scan:
    return Scan(as_column(value), _SUM, Window.currentRow)


def row_number() -> Scan:
    return running_sum(lit(1))


def last_non_null(value: ColumnOrName) -> Scan:
    """Return a scan for the last non-null value up to and including the current row."""
    return Scan(as_column(value), _LAST, Window.currentRow)


def previous_non_null(value: ColumnOrName) -> Scan:
    """Return a scan for the last non-null value before the current row."""
    return Scan(as_column(value), _LAST, -1)


def group_sum(value: ColumnOrName) -> Scan:
    return Scan(as_column(value), _SUM, Window.unboundedFollowing)


def group_max(value: ColumnOrName) -> Scan:
    return Scan(as_column(value), _MAX, Window.unboundedFollowing)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by key and sorted per group. Consecutive scans share one shuffle and sort."""

    group: tuple[str, ...]
    order: tuple[ColumnOrName, ...]
    whole: DataFrame
    sliced: DataFrame | None = None
    slice_count: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group_cols: Sequence[str],
        order_cols: Sequence[ColumnOrName],
        hot_keys: HotKeys | None = None,
    ) -> "OrderedGroups":
        """Split `df` into regular groups and range-partitioned hot groups.

        Pass `hot_keys` when they can be computed from a cheaper input than `df`.
        """
        hot_keys = find_hot_keys(df, group_cols) if hot_keys is None else hot_keys
        if not hot_keys:
            return cls(tuple(group_cols), tuple(order_cols), df)
        sliced = _slice(
            df.filter(hot_keys.matches), [*group_cols, *order_cols], hot_keys.pieces
        )
        return cls(
            tuple(group_cols),
            tuple(order_cols),
            df.filter(~hot_keys.matches),
            sliced,
            hot_keys.pieces,
        )

    def scan(self, **scans: Scan) -> "OrderedGroups":
        """Add one column per scan. Later calls can reference columns added by earlier ones."""
        window = Window.partitionBy(*self.group).orderBy(*self.order)
        unsliced = self.whole.withColumns(
            {name: scan.over(window) for name, scan in scans.items()}
        )
        sliced = None if self.sliced is None else self._scan_slices(scans)
        return replace(self, whole=unsliced, sliced=sliced)

    @property
    def rows(self) -> DataFrame:
        if self.sliced is None:
            return self.whole
        return self.whole.unionByName(self.sliced.drop(_SLICE, _POSITION))

    def _scan_slices(self, scans: dict[str, Scan]) -> DataFrame:
        slice_key = struct(*self.group, _SLICE)
        across_slices = Window.partitionBy(*self.group).orderBy(_SLICE)
        within_slice = Window.partitionBy(*self.group, _SLICE).orderBy(_POSITION)
        partial_aggs, carry_cols, result_cols = [], [], {}
        for name, scan in scans.items():
            spans_whole_group = scan.reach == Window.unboundedFollowing
            carry_scan = Scan(
                col(name), scan.fold, scan.reach if spans_whole_group else -1
            )
            partial_aggs.append(scan.fold.over_slice(scan.value).alias(name))
            carry_cols.append(carry_scan.over(across_slices).alias(name))
            local = col(name)
            carry = col("_carried")[name]
            result_cols[name] = (
                coalesce(carry, local)
                if spans_whole_group
                else scan.fold.merge(local, carry)
            )
        # Only the first and last group in a slice can cross its boundaries, so this table has at
        # most two rows per slice and is always safe to broadcast.
        carry_df = (
            self.sliced.groupBy(*self.group, _SLICE)
            .agg(*partial_aggs)
            .select(
                slice_key.alias("_place"),
                struct(*carry_cols).alias("_carried"),
                group_sum(lit(1)).over(across_slices).alias("_slices"),
            )
            .filter("_slices > 1")
        )
        # Set the partition count explicitly: duplicate rows compress so well that Spark would
        # otherwise coalesce their slices again.
        return (
            self.sliced.repartition(self.slice_count, _SLICE)
            .withColumns(
                {name: scan.over(within_slice) for name, scan in scans.items()}
            )
            .withColumn("_place", slice_key)
            .join(broadcast(carry_df), "_place", "left")
            .withColumns(result_cols)
            .drop(*carry_df.columns)
        )


def _slice(df: DataFrame, order_cols: list[ColumnOrName], count: int) -> DataFrame:
    """Range-partition the rows, adding each row's slice id and position in the sort order.

    Row ids break ties, so even identical rows can fall into different slices. The ids and the
    sampled range boundaries could change on a task retry, so both are materialized before use.
    """
    with_row_ids = stage(
        df.withColumn(_POSITION, monotonically_increasing_id()), "hot-rows"
    )
    sorted_df = (
        with_row_ids.repartitionByRange(count, *order_cols, _POSITION)
        .sortWithinPartitions(*order_cols, _POSITION)
        .withColumns(
            {_SLICE: spark_partition_id(), _POSITION: monotonically_increasing_id()}
        )
    )
    return stage(sorted_df, "hot-slices")
