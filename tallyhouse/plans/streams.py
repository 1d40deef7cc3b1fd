"""Streaming queries. Each processes all available input, then returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.reconcile import INCOME_TEXT_COLUMNS
from tallyhouse.plans.context import Context
from tallyhouse.settings import DEFAULT_CALENDAR, Calendar
from tallyhouse.sources.layouts import ORDERS
from tallyhouse.streaming import exports, settlement, wallet


def stream_export_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest order exports as they arrive, keeping each order's lines from its latest export."""
    ctx = Context(spark, folder)
    files = ctx.stream("export_files")
    exports.start_order_exports_stream(
        ctx.warehouse, files, ctx.stores
    ).awaitTermination()
    return (
        ctx.warehouse.table("newest_order_lines")
        .read()
        .selectExpr(ORDERS.stored_columns)
    )


def stream_wallet_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate wallet movements that are redelivered by overlapping statements."""
    ctx = Context(spark, folder)
    ledger = ctx.stream("wallet_ledger")
    wallet.start_distinct_movements_stream(ctx.warehouse, ledger).awaitTermination()
    return ctx.warehouse.table("wallet_movements").read().drop("month_wallet")


def stream_wallet_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily inflows and outflows per store and wallet category."""
    ctx = Context(spark, folder)
    ledger = ctx.stream("wallet_ledger")
    wallet.start_daily_totals_stream(
        ctx.warehouse, ledger, ctx.labels
    ).awaitTermination()
    return ctx.warehouse.table("wallet_daily").read().drop("month_wallet")


def stream_unwithdrawn_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Track the balance each store has accumulated since its last withdrawal."""
    ctx = Context(spark, folder)
    ledger = ctx.stream("wallet_ledger")
    wallet.start_unwithdrawn_balances_stream(ctx.warehouse, ledger).awaitTermination()
    return ctx.warehouse.table("unwithdrawn_balances").read()


def stream_order_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Track whether each order's lines, payout and wallet credit have arrived."""
    ctx = Context(spark, folder)
    settlement.start_order_states_stream(
        ctx.warehouse, ctx.book_streams()
    ).awaitTermination()
    return ctx.warehouse.table("order_states").read().drop("first_month")


def stream_monthly_journal(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Update the monthly journal incrementally, recomputing store-months affected by new rows."""
    ctx = Context(spark, folder)
    settlement.start_monthly_journal_stream(
        ctx.warehouse, ctx.book_streams(), ctx.stores, calendar.report_months
    ).awaitTermination()
    return ctx.warehouse.table("monthly_journal").read().drop(*INCOME_TEXT_COLUMNS)
