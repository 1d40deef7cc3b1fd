"""Approximate dashboard metrics from mergeable sketches that stay small for any store size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from tallyhouse.functions.epochs import seconds_between
from tallyhouse.operators.orders import filter_valid_lines
from tallyhouse.sources.books import with_months
from tallyhouse.sources.layouts import ORDERS

# Quantiles have a relative rank error of at most 1/1000.
_QUANTILE_ACCURACY = 1000
# 2^14 registers give distinct counts with a standard error below 1%.
_HLL_LG_CONFIG_K = 14


def estimate_settlement_lag(income: DataFrame) -> DataFrame:
    """Estimate each store's p50, p90 and p99 lag from order to payout, in seconds."""
    quantiles = percentile_approx("lag", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        income.withColumn(
            "lag", seconds_between("order_creation_time", "fund_release_date")
        )
        .filter("lag IS NOT NULL")
        .groupBy("folder_id")
        .agg(count("*").alias("payouts"), quantiles.alias("lags"))
        .selectExpr(
            "folder_id",
            "payouts",
            "lags[0] AS p50_seconds",
            "lags[1] AS p90_seconds",
            "lags[2] AS p99_seconds",
        )
    )


def estimate_distinct_buyers(order_lines: DataFrame) -> DataFrame:
    """Estimate distinct buyers per store-month, per store, per month and overall.

    One HyperLogLog sketch is built per store-month; the rollups are unions of those sketches.
    """
    sketch = hll_sketch_agg(xxhash64("buyer_username"), _HLL_LG_CONFIG_K)
    return (
        with_months(
            filter_valid_lines(order_lines).filter("buyer_username IS NOT NULL"), ORDERS
        )
        .groupBy("folder_id", "month_order")
        .agg(count("*").alias("line_count"), sketch.alias("sketch"))
        .cube("folder_id", "month_order")
        .agg(
            grouping_id().alias("level"),
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
        )
        .selectExpr(
            "array('store_month', 'store', 'month', 'all')[cast(level AS int)] AS scope",
            "coalesce(folder_id, 'ALL') AS folder_id",
            "coalesce(month_order, 'ALL') AS month_order",
            "line_count",
            "buyers",
        )
    )
