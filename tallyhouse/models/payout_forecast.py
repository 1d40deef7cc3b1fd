"""Forecasts each store's monthly payouts using only data available at the start of the month."""

from datetime import date
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr

from tallyhouse.functions.money import total
from tallyhouse.functions.periods import month_date_bounds
from tallyhouse.functions.wording import has_order_number
from tallyhouse.operators.frames import union_by_name
from tallyhouse.sources.books import ORDER_KEY
from tallyhouse.sources.scratch import stage

# Unpaid orders are summed by age bucket, in days. The model learns a payout rate for each bucket.
_AGE_BUCKETS = list(pairwise([0, 7, 14, 21, 35, date.max.toordinal()]))
# Decay time constants, in days, for the two exponentially weighted averages of the sales rate.
_SALES_RATE_WINDOW_DAYS = (21, 90)
_FEATURES = [
    "previous",
    *(f"pace_{days}" for days in _SALES_RATE_WINDOW_DAYS),
    *(f"open_{lower}" for lower, _ in _AGE_BUCKETS),
]
# Coefficients shrink towards "same as last month", which is also the forecast with no history.
_PRIOR, _RIDGE = np.eye(len(_FEATURES))[0], 0.02
# A store-month's weight is halved at this many recent orders, or at this relative error.
_FEW_ORDERS, _USUAL_ERROR = 30, 0.15
_IRLS_ITERATIONS = 3


def forecast_payouts(
    order_lines: DataFrame, income: DataFrame, month: str
) -> DataFrame:
    """Return the previous, actual and forecast monthly totals for each store with a prior payout.

    A month's payouts come from orders that are open at its start and orders placed early in it.
    Their contributions are fitted on point-in-time features for all earlier months of all stores.
    """
    month_start = f"DATE '{month_date_bounds([month])[0]}'"
    monthly_payouts = stage(
        income.groupBy(
            "folder_id", expr("trunc(date(fund_release_date), 'month') AS start")
        ).agg(total("total_income").alias("paid")),
        "monthly-payouts",
    )
    sources = [
        _build_monthly_features(order_lines, income, month_start),
        monthly_payouts.selectExpr(
            "folder_id", "add_months(start, 1) AS start", "double(paid) AS previous"
        ),
        monthly_payouts.selectExpr("folder_id", "start", "double(paid) AS label"),
    ]
    sums = (
        expr(f"coalesce(sum({c}), 0) AS {c}") for c in [*_FEATURES, "orders", "label"]
    )
    store_months = stage(
        union_by_name(sources).groupBy("folder_id", "start").agg(*sums), "outlooks"
    )
    forecast = _linear_prediction(
        _fit(store_months.filter(f"start < {month_start}"))
    ).alias("forecast")
    return (
        monthly_payouts.groupBy("folder_id")
        .agg(
            total("paid", f"start = add_months({month_start}, -1)").alias(
                "previous_total"
            ),
            total("paid", f"start = {month_start}").alias("actual_total"),
            F.min("start").alias("first_paid"),
        )
        .filter(f"first_paid < {month_start}")
        .join(
            store_months.filter(f"start = {month_start}").select("folder_id", forecast),
            "folder_id",
            "left",
        )
        .withColumn("forecast_total", expr("greatest(forecast, 0D)"))
        .drop("first_paid", "forecast")
    )


def _linear_prediction(coefficients: np.ndarray) -> Column:
    return sum(
        value * col(name) for value, name in zip(coefficients.tolist(), _FEATURES)
    )


def _fit(store_months: DataFrame) -> np.ndarray:
    """Fit a ridge regression with Cauchy loss by iteratively reweighted least squares (IRLS).

    Each iteration runs one aggregation. Residuals are relative to the store-month's scale, so
    neither large stores nor heavily duplicated rows can dominate, and no outliers need dropping.
    """
    scale = sum(F.abs(name) for name in _FEATURES[:-1]) + 1
    products = (
        f"sum(weight * {a} * {b})" for a in _FEATURES for b in [*_FEATURES, "label"]
    )
    moments = expr(f"array({', '.join(products)})")
    coefficients = _PRIOR
    for _ in range(_IRLS_ITERATIONS):
        residual = (col("label") - _linear_prediction(coefficients)) / _USUAL_ERROR
        weight = (
            col("orders") / (col("orders") + _FEW_ORDERS) / (scale**2 + residual**2)
        )
        sums = np.array(
            store_months.withColumn("weight", weight).agg(moments).first()[0], float
        )
        sums = np.nan_to_num(sums).reshape(len(_FEATURES), -1)
        penalty = _RIDGE * np.eye(len(_FEATURES))
        coefficients = np.linalg.solve(
            sums[:, :-1] + penalty, sums[:, -1] + penalty @ _PRIOR
        )
    return coefficients


def _build_monthly_features(
    order_lines: DataFrame, income: DataFrame, month_start: str
) -> DataFrame:
    """Build each store's sales features as of the start of the forecast month and each prior month."""
    placed = order_lines.filter(f"order_creation_time < {month_start}").selectExpr(
        *ORDER_KEY,
        "date(order_creation_time) AS placed",
        "double(total_product_price) AS turnover",
    )
    released = income.filter(f"fund_release_date < {month_start}").selectExpr(
        *ORDER_KEY, "trunc(date(fund_release_date), 'month') AS released"
    )
    as_of_dates = f"sequence(add_months(trunc(placed, 'month'), 1), {month_start}, INTERVAL 1 MONTH)"
    is_unpaid = "(released IS NULL OR released >= start)"
    bucket_totals = (
        f"sum(if({is_unpaid} AND age > {lower} AND age <= {upper}, turnover, 0)) AS open_{lower}"
        for lower, upper in _AGE_BUCKETS
    )
    # Normalise a new store's sales rate by the days it has existed, not by the full window.
    sales_rates = (
        f"sum(turnover * exp(-age / {days})) / ({days} * (1 - exp(-max(age) / {days})))"
        f" * day(last_day(start)) AS pace_{days}"
        for days in _SALES_RATE_WINDOW_DAYS
    )
    recent_orders = f"sum(orders * exp(-age / {_SALES_RATE_WINDOW_DAYS[0]})) AS orders"
    turnover = F.sum("turnover").alias("turnover")
    return (
        union_by_name([placed, released])
        .filter(has_order_number())
        .groupBy(ORDER_KEY)
        .agg(
            F.min("placed").alias("placed"),
            F.min("released").alias("released"),
            turnover,
        )
        .filter("turnover IS NOT NULL")
        .groupBy("folder_id", "placed", "released")
        .agg(turnover, count("*").alias("orders"))
        .selectExpr("*", f"explode({as_of_dates}) AS start")
        .withColumn("age", datediff("start", "placed"))
        .groupBy("folder_id", "start")
        .agg(*map(expr, [*bucket_totals, *sales_rates, recent_orders]))
    )
