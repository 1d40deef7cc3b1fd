"""Payout checks and ratios computed from released income alone."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tallyhouse.functions.money import (
    TOTAL_TYPE,
    row_sum_sql,
    safe_divide,
    total,
    sum_columns,
)
from tallyhouse.functions.periods import Lookback, month_diff
from tallyhouse.functions.wording import has_order_number
from tallyhouse.operators.postings import POSTING_RULES
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.books import ORDER_KEY, with_months
from tallyhouse.sources.layouts import INCOME, CellFormat

_AMOUNT_COLUMNS = INCOME.names(CellFormat.GROUPED)
_POSTED_AMOUNT_COLUMNS = {name for rule in POSTING_RULES for name in rule.amounts}

# A payout's total should equal the sum of the amount columns that precede it in the export.
PAYOUT_COMPONENTS = _AMOUNT_COLUMNS[: _AMOUNT_COLUMNS.index("total_income")]
UNPOSTED_CHARGES = [
    name for name in PAYOUT_COMPONENTS if f"i_{name}" not in _POSTED_AMOUNT_COLUMNS
]
NET_SALES = ["original_product_price", "total_product_discount", "buyer_refund_amount"]
PLATFORM_FEES = [
    "ams_commission_fee",
    "administration_fee",
    "service_fee_incl_vat_11_percent",
    "program_fee",
]
# Rates that would overflow a bigint are clamped to this value instead of wrapping around.
_MAX_RATE = 2**63 - 1


def fee_ratios(income: DataFrame) -> DataFrame:
    """Compute each paid order's fees and payout as fractions of its net sales."""
    net_sales = row_sum_sql(NET_SALES)
    fees = f"-{row_sum_sql(PLATFORM_FEES)}"
    return _sum_by_order(
        income, net_sales=net_sales, fees=fees, payout="total_income"
    ).withColumns(
        {
            "fee_ratio": safe_divide("fees", "net_sales"),
            "payout_ratio": safe_divide("payout", "net_sales"),
        }
    )


def fee_rate_outliers(income: DataFrame, percent_of_median: int = 150) -> DataFrame:
    """Return orders whose administration fee rate exceeds a percentage of the store's median rate.

    Rates are integer basis points, so the exact lower median can be computed from a per-store
    histogram without sorting the orders.
    """
    fee_base = row_sum_sql([*NET_SALES, "seller_borne_voucher_discount"])
    exact_rate = "(fee * 10000) div nullif(fee_base, 0)"
    would_overflow = f"double(fee) * 10000 >= double(fee_base) * {_MAX_RATE}"
    rates = (
        _sum_by_order(income, fee_base=fee_base, fee="-administration_fee")
        .filter("fee_base > 0 AND fee > 0")
        .withColumn("rate_bp", expr(f"if({would_overflow}, {_MAX_RATE}, {exact_rate})"))
    )
    store_window = Window.partitionBy("folder_id")
    reaches_median = 2 * F.sum("count").over(store_window.orderBy("rate_bp")) >= F.sum(
        "count"
    ).over(store_window)
    medians = (
        rates.groupBy("folder_id", "rate_bp")
        .count()
        .withColumn("past_half", reaches_median)
        .filter("past_half")
        .groupBy("folder_id")
        .agg(F.min("rate_bp").alias("median_bp"))
    )
    is_outlier = f"rate_bp * 100.0 > median_bp * {percent_of_median:d}.0"
    return lookup_join(rates, medians, ["folder_id"], like=income).filter(is_outlier)


def income_footing(income: DataFrame) -> DataFrame:
    """Return payouts whose reported total is null or differs from the sum of their components."""
    component_sum = (
        f"cast({row_sum_sql(PAYOUT_COMPONENTS)} AS {TOTAL_TYPE}) AS component_sum"
    )
    return (
        income.selectExpr(
            *ORDER_KEY, "fund_release_date", "total_income", component_sum
        )
        .filter("total_income IS DISTINCT FROM component_sum")
        .withColumn("difference", expr("total_income - component_sum"))
    )


def unposted_charges(income: DataFrame) -> DataFrame:
    """Sum the charges not covered by any posting rule, per store and release month."""
    return (
        with_months(income.filter("fund_release_date IS NOT NULL"), INCOME)
        .filter(" OR ".join(f"{name} != 0" for name in UNPOSTED_CHARGES))
        .groupBy("folder_id", "month_income")
        .agg(count("*").alias("payouts"), *sum_columns(UNPOSTED_CHARGES))
        .withColumn("unposted_total", expr(row_sum_sql(UNPOSTED_CHARGES)))
    )


def settlement_cohorts(income: DataFrame, lookback: Lookback = Lookback()) -> DataFrame:
    """Aggregate payouts by store, order month and the number of months until release."""
    cohort_key = ["folder_id", "month_order"]
    months_later = month_diff("month_order", "month_income")
    cumulative_released = F.sum("released").over(
        Window.partitionBy(cohort_key).orderBy("months_later")
    )
    return (
        with_months(income.filter(has_order_number()), INCOME)
        .filter("order_creation_time IS NOT NULL AND fund_release_date IS NOT NULL")
        .groupBy(*cohort_key, months_later.alias("months_later"))
        .agg(count("*").alias("payouts"), total("total_income").alias("released"))
        .withColumn("released_so_far", cumulative_released)
        .withColumn("beyond_lookback", col("months_later") > lookback.steps)
    )


def _sum_by_order(income: DataFrame, **amounts: str) -> DataFrame:
    sums = [total(amount).alias(name) for name, amount in amounts.items()]
    return income.filter(has_order_number()).groupBy(ORDER_KEY).agg(*sums)
