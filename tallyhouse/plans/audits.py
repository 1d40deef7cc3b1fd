"""Audit queries for orders and payouts: totals, ratios and exceptions that need manual review."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.wording import has_order_number
from tallyhouse.operators import audits, matching, orders, payouts, products
from tallyhouse.plans.context import Context
from tallyhouse.sources.books import ORDER_KEY


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the turnover of each non-cancelled order."""
    return orders.order_totals(Context(spark, folder).read("order_lines"))


def order_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's numbered event history: creation, payouts and wallet movements."""
    return orders.order_timeline(Context(spark, folder).books())


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find order keys that are duplicated in a source and so duplicate sales in the journals."""
    return audits.duplicate_keys(Context(spark, folder).books())


def repeated_payouts(spark: SparkSession, folder: str) -> DataFrame:
    """List all payouts of orders with several, to tell additional payouts from duplicate loads."""
    income = _read_income(spark, folder).filter(has_order_number())
    rows = income.select(*ORDER_KEY, "fund_release_date", "total_income")
    return audits.find_duplicate_rows(rows, ORDER_KEY).withColumnRenamed(
        "key_rows", "payouts"
    )


def misfiled_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Find order numbers in multiple stores, which indicate exports saved to the wrong folder."""
    return audits.misfiled_orders(Context(spark, folder).books())


def payout_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders whose released income differs from the amount credited to the wallet."""
    ctx = Context(spark, folder)
    return audits.payout_mismatches(
        ctx.read("income_released"), ctx.read("wallet_ledger")
    )


def order_price_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders whose turnover differs from the price in their payout, leaving a receivable open."""
    ctx = Context(spark, folder)
    return audits.order_price_mismatches(
        ctx.read("order_lines"), ctx.read("income_released")
    )


def orphan_payouts(spark: SparkSession, folder: str) -> DataFrame:
    """Find payouts with no valid order in their store, and report the likely reason."""
    ctx = Context(spark, folder)
    return audits.orphan_payouts(ctx.read("order_lines"), ctx.read("income_released"))


def suggest_wallet_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest matches by amount and time for credits and payouts unmatched on order number."""
    ctx = Context(spark, folder)
    return matching.suggest_matches(
        ctx.read("income_released"), ctx.read("wallet_ledger")
    )


def receivables_aging(
    spark: SparkSession, folder: str, as_of: date = date(2025, 3, 31)
) -> DataFrame:
    """Return each store's turnover not yet credited to the wallet, grouped by age."""
    return audits.receivables_aging(Context(spark, folder).books(), as_of)


def fee_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Return each paid order's fee and payout ratios, using safe division for refunded orders."""
    return payouts.fee_ratios(_read_income(spark, folder))


def fee_rate_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders whose administration fee rate is far above their store's typical rate."""
    return payouts.fee_rate_outliers(_read_income(spark, folder))


def income_footing(spark: SparkSession, folder: str) -> DataFrame:
    """Find payouts whose stated total differs from the sum of their components."""
    return payouts.income_footing(_read_income(spark, folder))


def unposted_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the payout charges that no posting rule covers, per store and month."""
    return payouts.unposted_charges(_read_income(spark, folder))


def settlement_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of payouts over later months for each monthly order cohort."""
    return payouts.settlement_cohorts(_read_income(spark, folder))


def _read_income(spark: SparkSession, folder: str) -> DataFrame:
    return Context(spark, folder).read("income_released")


def product_proceeds(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales per product, store and month, with allocated fees and payouts."""
    order_lines, income, _ = Context(spark, folder).books()
    return products.product_proceeds(order_lines, income)
