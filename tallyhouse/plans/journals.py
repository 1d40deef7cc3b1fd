"""Queries for cross-month and monthly reconciliation, and for amounts carried forward."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.periods import Lookback
from tallyhouse.jobs import close
from tallyhouse.operators import carry, monthly, statements
from tallyhouse.operators.copies import explode_copies
from tallyhouse.operators.reconcile import INCOME_AMOUNT_COLUMNS, INCOME_TEXT_COLUMNS
from tallyhouse.plans.context import Context
from tallyhouse.settings import DEFAULT_CALENDAR, Calendar
from tallyhouse.sources.layouts import STORE_ATTRIBUTES

# Informational amount columns that are not included in the payout total.
_MEMO_AMOUNTS = INCOME_AMOUNT_COLUMNS[
    INCOME_AMOUNT_COLUMNS.index("i_total_income") + 1 :
]


def order_journal(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Reconcile orders, payouts and wallet movements per order, across months."""
    ctx = Context(spark, folder)
    return close.write_order_journal(ctx.warehouse, ctx.bookkeeping(calendar))


def order_journal_wide(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the order journal with wallet amounts pivoted by category, minus payout memo columns."""
    ctx = Context(spark, folder)
    table = close.write_wide_order_journal(
        ctx.warehouse, ctx.bookkeeping(calendar), ctx.labels
    )
    return table.drop(*INCOME_TEXT_COLUMNS, "i_order_creation_time", *_MEMO_AMOUNTS)


def source_completeness(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Check whether all three sources have data for each store and report month."""
    ctx = Context(spark, folder)
    scope = monthly.month_scope(ctx.books(), calendar.report_months)
    periods = monthly.build_store_months(ctx.stores, calendar.report_months)
    return monthly.source_completeness(scope, periods.drop(*STORE_ATTRIBUTES))


def monthly_journal(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Reconcile each store-month and flag every row as turnover, settled or receivable."""
    ctx = Context(spark, folder)
    close.write_monthly_journal(
        ctx.warehouse, ctx.bookkeeping(calendar).monthly_journal
    )
    return ctx.warehouse.table("monthly_journal").read().drop(*INCOME_TEXT_COLUMNS)


def reconciliation_summary(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Summarize sold, settled and receivable amounts per store, month and match status."""
    pipeline = Context(spark, folder).bookkeeping(calendar)
    return statements.reconciliation_summary(pipeline.monthly_journal.rows)


def carry_months(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each store's consecutive months without a withdrawal before each report month."""
    ctx = Context(spark, folder)
    periods = monthly.build_store_months(ctx.stores, calendar.report_months)
    return carry.carry_months(ctx.read("wallet_ledger"), periods, calendar.lookback)


def carry_months_by_30_days(spark: SparkSession, folder: str) -> DataFrame:
    """Run `carry_months` with a lookback in 30-day steps, which can skip February."""
    return carry_months(
        spark, folder, replace(DEFAULT_CALENDAR, lookback=Lookback(step_days=30))
    )


def collected_receivables(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return earlier receivables that were settled in each report month or refunded unpaid."""
    pipeline = Context(spark, folder).bookkeeping(calendar, without=INCOME_TEXT_COLUMNS)
    return explode_copies(pipeline.collected)


def released_pending(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return earlier wallet movements released by each month's withdrawal, with their payouts."""
    pipeline = Context(spark, folder).bookkeeping(calendar, without=INCOME_TEXT_COLUMNS)
    return carry.explode_by_basis(pipeline.released)
