"""Suggests matches for wallet credits and payouts that could not be joined on order number."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, expr, floor, row_number

from tallyhouse.functions.epochs import seconds_between
from tallyhouse.functions.wording import is_order_credit, has_order_number
from tallyhouse.operators.skew import HotKeys, find_hot_keys_by_side, salted_join
from tallyhouse.sources.books import ORDER_KEY

_TIME_BUCKET_KEY = ["folder_id", "amount", "span"]


def suggest_matches(
    income: DataFrame, wallet: DataFrame, max_hours: int = 72
) -> DataFrame:
    """Pair unmatched credits and payouts by store and amount, keeping only one-to-one matches.

    A credit is a candidate for a payout if it occurred 0 to `max_hours` hours after it. Timestamps
    are bucketed by that duration, so a row's candidates form a prefix of one bucket and a suffix
    of the adjacent one. A bucket's first two and last two timestamps are enough to tell whether
    such a range has zero, one or multiple rows. Only those timestamps are joined, so frequent
    amounts do not cause a join explosion.
    """
    credits = wallet.filter(is_order_credit()).selectExpr(
        *ORDER_KEY, "amount", "transaction_date AS time", "txn_seq"
    )
    payouts = income.selectExpr(
        *ORDER_KEY,
        "total_income AS amount",
        "fund_release_date AS time",
        "0L AS txn_seq",
    )
    credit_hot_keys, payout_hot_keys = find_hot_keys_by_side(
        [credits, payouts], ORDER_KEY
    )
    credit_boundaries = _get_bucket_boundary_times(
        _find_unmatched_rows(credits, payouts, credit_hot_keys), max_hours
    ).selectExpr(
        "folder_id",
        "amount",
        "explode(array(span - 1, span)) AS span",
        "entry AS credit",
    )
    payout_boundaries = _get_bucket_boundary_times(
        _find_unmatched_rows(payouts, credits, payout_hot_keys), max_hours
    ).selectExpr(*_TIME_BUCKET_KEY, "entry AS payout")
    candidates = credit_boundaries.join(payout_boundaries, _TIME_BUCKET_KEY).filter(
        f"credit.time BETWEEN payout.time AND payout.time + INTERVAL {max_hours:d} HOURS"
    )

    def count_candidates(side: str, other_side: str) -> Column:
        window = Window.partitionBy("folder_id", "amount", f"{side}.time")
        return F.sum(f"{other_side}.copies").over(window)

    is_one_to_one = (count_candidates("credit", "payout") == 1) & (
        count_candidates("payout", "credit") == 1
    )
    return (
        candidates.withColumn("unambiguous", is_one_to_one)
        .filter("unambiguous")
        .selectExpr(
            "credit.txn_seq",
            "folder_id",
            "amount",
            "credit.time AS transaction_date",
            "credit.order_number AS credit_order_number",
            "payout.order_number AS payout_order_number",
            "payout.time AS fund_release_date",
        )
    )


def _find_unmatched_rows(
    df: DataFrame, other_df: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    other_keys = other_df.filter(has_order_number()).select(ORDER_KEY).distinct()
    return salted_join(
        df.dropna(subset=["amount", "time"]),
        other_keys,
        ORDER_KEY,
        "left_anti",
        hot_keys,
    )


def _get_bucket_boundary_times(df: DataFrame, bucket_hours: int) -> DataFrame:
    """Return the first two and last two timestamps of each bucket, each with its row count."""
    seconds = seconds_between(expr("TIMESTAMP_NTZ '0001-01-01'"), "time")
    entry_sql = "struct(time, count(*) copies, min(txn_seq) txn_seq, min(order_number) order_number)"
    bucketed_times = (
        df.groupBy("folder_id", "amount", "time")
        .agg(expr(entry_sql).alias("entry"))
        .withColumn("span", floor(seconds / (bucket_hours * 3600)))
    )
    # Spark also applies the row_number limit before the shuffle, so large buckets do not cause skew.
    earliest, latest = (
        bucketed_times.withColumn(
            "n",
            row_number().over(Window.partitionBy(_TIME_BUCKET_KEY).orderBy(sort_order)),
        )
        .filter("n <= 2")
        .select(*_TIME_BUCKET_KEY, "entry")
        for sort_order in (asc("time"), desc("time"))
    )
    return earliest.union(latest).distinct()
