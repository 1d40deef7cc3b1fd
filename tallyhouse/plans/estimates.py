"""Queries for approximate aggregates and model predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.payout_forecast import forecast_payouts
from tallyhouse.models.release_delay import predict_release_delay
from tallyhouse.models.wallet_category import suggest_categories
from tallyhouse.operators import estimates
from tallyhouse.plans.context import Context

# Models are trained on data before this date and score data from this date onward.
TRAINING_CUTOFF = date(2025, 1, 1)


def approx_settlement_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each store's typical and worst-case settlement lag."""
    return estimates.estimate_settlement_lag(
        Context(spark, folder).read("income_released")
    )


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct buyers per store and month, with totals across stores and across months."""
    return estimates.estimate_distinct_buyers(
        Context(spark, folder).read("order_lines")
    )


def learned_wallet_category(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Suggest a rule, with a confidence score, for new and for unlabelled wallet movements."""
    ctx = Context(spark, folder)
    return suggest_categories(ctx.read("wallet_ledger"), ctx.labels, cutoff)


def learned_release_delay(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the days until each new order's funds are released, alongside the actual delay."""
    ctx = Context(spark, folder)
    return predict_release_delay(
        ctx.read("order_lines"), ctx.read("income_released"), cutoff
    )


def learned_payout_forecast(
    spark: SparkSession, folder: str, month: str = "202503"
) -> DataFrame:
    """Forecast each store's payouts for a month, alongside actual and previous-month payouts."""
    ctx = Context(spark, folder)
    return forecast_payouts(ctx.read("order_lines"), ctx.read("income_released"), month)
