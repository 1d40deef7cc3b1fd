"""Queries for debit and credit lines and the reports and statements aggregated from them."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import close
from tallyhouse.operators import controls, postings, statements
from tallyhouse.operators.accounts import classify_lines
from tallyhouse.operators.bookkeeping import FullBookkeeping, get_prunable_columns
from tallyhouse.operators.copies import explode_copies
from tallyhouse.operators.postings import (
    LINE_COLUMNS,
    apply_posting_rules,
    build_postable_rows,
)
from tallyhouse.operators.reconcile import (
    INCOME_AMOUNT_COLUMNS,
    INCOME_TEXT_COLUMNS,
    MONTH_SOURCE_COLUMNS,
)
from tallyhouse.operators.report import build_dashboard
from tallyhouse.plans.context import Context
from tallyhouse.settings import DEFAULT_CALENDAR, Calendar
from tallyhouse.sources.csv_export import CsvExport
from tallyhouse.sources.layouts import STORE_ATTRIBUTES
from tallyhouse.sources.scratch import scratch_path

_PRO_RATA_AMOUNTS = [
    name for name in INCOME_AMOUNT_COLUMNS if name.startswith("i_pro_rat")
]


def sales_postings(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return postings for gross sales and the contra entry for the portion still receivable."""
    rows = build_postable_rows(
        Context(spark, folder).bookkeeping(calendar).monthly_journal.rows
    )
    return apply_posting_rules(rows, postings.SALES_RULES).select(LINE_COLUMNS)


def settlement_postings(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return refund, subsidy, shipping and fee postings for orders settled in their order month."""
    rows = build_postable_rows(
        Context(spark, folder).bookkeeping(calendar).monthly_journal.rows
    )
    return apply_posting_rules(rows, postings.SETTLEMENT_RULES).select(LINE_COLUMNS)


def wallet_postings(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return withdrawal, advertising and other wallet postings, both current and carried forward."""
    ctx = Context(spark, folder)
    pipeline = ctx.bookkeeping(calendar, get_prunable_columns(postings.WALLET_RULES))
    rows = build_postable_rows(pipeline.reported, released=pipeline.released)
    return apply_posting_rules(rows, postings.WALLET_RULES, ctx.labels).select(
        LINE_COLUMNS
    )


def carried_postings(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return sales, refund and fee postings for earlier orders, booked in the collection month."""
    pipeline = Context(spark, folder).bookkeeping(
        calendar, get_prunable_columns(postings.CARRIED_RULES)
    )
    rows = build_postable_rows(collected=pipeline.collected, released=pipeline.released)
    return explode_copies(apply_posting_rules(rows, postings.CARRIED_RULES)).select(
        LINE_COLUMNS
    )


def journal_report(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return all posted lines with dates, flags and accounts, excluding the payout breakdown."""
    ctx = Context(spark, folder)
    pipeline = FullBookkeeping.of(ctx.bookkeeping(calendar))
    table = close.write_report(ctx.warehouse, pipeline, ctx.labels)
    return table.drop(
        *INCOME_TEXT_COLUMNS,
        *(name for name in INCOME_AMOUNT_COLUMNS if name != "i_total_income")
    )


def journal_dashboard(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Aggregate the posted journal by month columns, store and account classes."""
    ctx = Context(spark, folder)
    pipeline = ctx.bookkeeping(calendar, without=INCOME_TEXT_COLUMNS)
    table = close.write_dashboard(ctx.warehouse, pipeline, pipeline.lines(ctx.labels))
    return table.drop(*_PRO_RATA_AMOUNTS)


def complete_dashboard(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Build the dashboard including null month and store keys, so it reconciles to the journal."""
    ctx = Context(spark, folder)
    pipeline = ctx.bookkeeping(calendar, without=INCOME_TEXT_COLUMNS)
    return build_dashboard(
        pipeline.lines(ctx.labels),
        keep_null_keys=True,
        small_periods=pipeline.small_periods,
    )


def dashboard_export(
    spark: SparkSession,
    folder: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    destination: str | None = None,
) -> DataFrame:
    """Publish the dashboard as CSV files, overwriting the previous export, and read them back."""
    ctx = Context(spark, folder)
    pipeline = FullBookkeeping.of(
        ctx.bookkeeping(calendar, without=INCOME_TEXT_COLUMNS)
    )
    lines = pipeline.lines(ctx.labels)
    export = CsvExport(spark, destination or scratch_path(spark, "dashboard-export"))
    export.publish(
        build_dashboard(lines, small_periods=pipeline.small_periods), replace=True
    )
    return export.read().drop(*_PRO_RATA_AMOUNTS)


def account_hierarchy(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Roll up each store-month's lines along the four-level chart of accounts."""
    return statements.account_totals(
        _build_classified_lines(Context(spark, folder), calendar)
    )


def monthly_statement(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each store's monthly income and expense statement."""
    return statements.monthly_statement(
        _build_classified_lines(Context(spark, folder), calendar)
    )


def trial_balance(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Check whether each store-month's debits and credits balance, and report the difference."""
    return statements.trial_balance(
        _build_classified_lines(Context(spark, folder), calendar)
    )


def dashboard_tie_out(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the posted journal amount that the dashboard excludes, per account."""
    ctx = Context(spark, folder)
    required_columns = [*STORE_ATTRIBUTES, *MONTH_SOURCE_COLUMNS.values()]
    pipeline = ctx.bookkeeping(
        calendar, get_prunable_columns(postings.POSTING_RULES, keep=required_columns)
    )
    return statements.dashboard_tie_out(pipeline.lines(ctx.labels))


def receivables_rollforward(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the opening, new, cleared and closing receivables per store and month."""
    rules = [postings.RECEIVABLE_OPENED, postings.RECEIVABLE_CLEARED]
    pipeline = Context(spark, folder).bookkeeping(calendar, get_prunable_columns(rules))
    return statements.receivables_rollforward(
        apply_posting_rules(pipeline.postable, rules), pipeline.reported_periods
    )


def misposted_payouts(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Find orders whose payouts were posted more than once, partially or not at all."""
    pipeline = Context(spark, folder).bookkeeping(
        calendar, get_prunable_columns([], ["i_fund_release_date"])
    )
    return controls.find_misposted_payouts(
        pipeline.postable, pipeline.books.income, calendar.report_months
    )


def skipped_money(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the amounts of store-months with no journal due to an unknown store or empty source."""
    ctx = Context(spark, folder)
    return controls.skipped_money(ctx.books(), ctx.stores, calendar.report_months)


def _build_classified_lines(ctx: Context, calendar: Calendar) -> DataFrame:
    """Build all classified posted lines. Dates are not filled in, as no aggregate needs them."""
    pipeline = ctx.bookkeeping(calendar, get_prunable_columns(postings.POSTING_RULES))
    return classify_lines(apply_posting_rules(pipeline.postable, labels=ctx.labels))
