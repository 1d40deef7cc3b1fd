"""Round sampling rates to copy counts that bring each source close to its target word count.

Every document gets floor(rate) copies. Eligibility for one more copy depends on a sampling
priority (`ticket`), which tends to be lower for larger fractional parts (Pareto order sampling).
Each source selects priorities in ascending order until the next would exceed the target, then
fills the remaining quota with later ones that still fit. The cutoff is found by radix selection
over aggregated sums, so no source is ever sorted in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    expr,
    floor,
    greatest,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.scratch import stage

_TICKET_BITS, _DIGIT_BITS = 48, 8
_CANDIDATES_PER_PASS = 256


def copies() -> Column:
    """Return a row's copy count from `rate`, `luck` (0 to 1) and its source's rounding columns."""
    is_selected = (_sampling_priority() < col("cut")) | array_contains(
        "closers", _sampling_priority()
    )
    return (floor("rate") + when(is_selected, 1).otherwise(0)).cast("int")


def with_rounding(units: DataFrame, sources: DataFrame, rate: Column) -> DataFrame:
    """Add the rounding columns `cut` and `closers` to `sources` (key, target).

    Priorities below `cut` are selected, as are those listed in `closers`.
    """

    def with_priority(source_df: DataFrame) -> DataFrame:
        joined = lookup_join(units, source_df, ["key"])
        return joined.withColumn("rate", rate).withColumn(
            "ticket", _sampling_priority()
        )

    def aggregate_by_source(df: DataFrame, *agg_exprs: str) -> DataFrame:
        return stage(df.groupBy(*sources.columns).agg(*map(expr, agg_exprs)), "mix-cut")

    state = aggregate_by_source(
        with_priority(sources), "target - sum(floor(rate) * size) AS gap", "0L AS cut"
    )
    for shift in range(_TICKET_BITS - _DIGIT_BITS, -1, -_DIGIT_BITS):
        in_range = f"ticket >= cut AND ticket < cut + {1 << shift + _DIGIT_BITS}"
        digit = expr(
            f"if({in_range}, shiftleft(shiftright(ticket, {shift}), {shift}), NULL)"
        )
        histogram = (
            with_priority(state)
            .groupBy(*state.columns, digit.alias("digit"))
            .agg(
                expr(f"sum(if({in_range}, size, 0)) AS words"),
                expr("min(ticket) < max(ticket) AS mixed"),
            )
        )
        cumulative_words = F.sum("words").over(
            Window.partitionBy("key").orderBy("digit")
        )
        state = aggregate_by_source(
            histogram.withColumn("fits", cumulative_words <= greatest("gap", lit(0.0))),
            "first(gap) - sum(if(fits, words, 0)) AS gap",
            f"coalesce(min(digit) FILTER (WHERE NOT fits), {1 << _TICKET_BITS}) AS cut",
            "min_by(mixed, digit) FILTER (WHERE NOT fits) AS unsettled",
        )
        if state.filter("unsettled").isEmpty():
            break

    eligible = with_priority(state).filter(
        "ticket >= cut AND size > 0 AND size < 2 * gap"
    )
    candidates = eligible.groupBy("key", "ticket").agg(F.sum("size").alias("words"))
    return stage(
        _fill_remaining_quota(state, stage(candidates, "mix-tickets")), "mix-plan"
    )


def _sampling_priority() -> Column:
    fraction = col("rate") - floor("rate")
    uniform = col("luck")
    numerator = uniform * (1 - fraction)
    priority = numerator / (numerator + fraction * (1 - uniform))
    return when(fraction > 1e-12, floor(priority * float((1 << _TICKET_BITS) - 1)))


def _fill_remaining_quota(state: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add `closers`: the priorities picked greedily, in order, to fill each source's quota.

    Each pass scans a bounded number of candidates that fit, until none are left. The remaining
    candidate with the fewest words is then also selected if it brings the total closer to the
    target.
    """

    def get_unselected(size_condition: str) -> DataFrame:
        joined = lookup_join(candidates, state.select("key", "gap", "closers"), ["key"])
        return joined.filter(
            f"words {size_condition} AND NOT array_contains(closers, ticket)"
        )

    greedy_fill_sql = """aggregate(coalesce(queue, array()), struct(gap, closers),
        (done, next) -> if(next.words > done.gap, done, named_struct(
            'gap', done.gap - next.words, 'closers', array_append(done.closers, next.ticket))))"""
    priority_rank = row_number().over(Window.partitionBy("key").orderBy("ticket"))
    state = state.withColumn("closers", array().cast("array<bigint>"))
    while not (within_quota := get_unselected("<= gap")).isEmpty():
        queues = (
            within_quota.withColumn("place", priority_rank)
            .filter(col("place") <= _CANDIDATES_PER_PASS)
            .groupBy("key")
            .agg(expr("array_sort(collect_list(struct(ticket, words))) AS queue"))
        )
        next_state = state.join(queues, "key", "left").withColumn(
            "done", expr(greedy_fill_sql)
        )
        next_state = next_state.selectExpr(
            "* EXCEPT (gap, closers, queue, done)", "done.*"
        )
        state = stage(next_state, "mix-gaps")
    smallest = min_by("ticket", struct("words", "ticket")).alias("last")
    final_state = state.join(
        get_unselected("< 2 * gap").groupBy("key").agg(smallest), "key", "left"
    )
    return final_state.withColumn(
        "closers", expr("array_compact(array_append(closers, last))")
    )
