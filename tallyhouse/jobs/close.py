"""Month-end close: writes the order journals, monthly journal, report and dashboard."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tallyhouse.concurrency import locked_cached_property
from tallyhouse.functions.money import total
from tallyhouse.jobs.merge import (
    collect_buckets,
    replace_periods,
    replace_stores,
    upsert,
)
from tallyhouse.jobs.runs import Run, warn_if_any_rows
from tallyhouse.operators.bookkeeping import BookkeepingPipeline
from tallyhouse.operators.categories import RuleBook
from tallyhouse.operators.copies import explode_copies
from tallyhouse.operators.frames import union_by_name, aggregate_metrics
from tallyhouse.operators.monthly import MonthlyJournal
from tallyhouse.operators.reconcile import build_wide_order_journal
from tallyhouse.operators.report import build_dashboard, journal_report
from tallyhouse.operators.skew import sum_known_sizes, lookup_join
from tallyhouse.settings import Calendar
from tallyhouse.sources.books import ORDER_KEY, PERIOD_KEY, Books
from tallyhouse.sources.layouts import LAYOUTS, Layout
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import BatchId, Table
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_ROW_COUNT_COLUMNS = {
    "order_journal": "order_journal_rows",
    "order_journal_wide": "wide_rows",
    "monthly_journal": "monthly_rows",
    "journal_report": "report_rows",
    "journal_dashboard": "dashboard_rows",
}
_VALUE_TOTAL_COLUMNS = {
    "journal_report": "report_total",
    "journal_dashboard": "dashboard_total",
}


@dataclass(frozen=True)
class Extent:
    """Controls which rows of the stored tables a close overwrites.

    If `stores` (a DataFrame of folder_id) is set, rows of all other stores are preserved. If
    `append` is set, orders that do not occur between the calendar's start and run dates are too.
    """

    stores: DataFrame | None = None
    append: bool = False

    def narrow(self, df: DataFrame) -> DataFrame:
        if self.stores is None:
            return df
        return lookup_join(df, self.stores, ["folder_id"], "left_semi").select(
            df.columns
        )

    def read(self, table: Table) -> DataFrame:
        """Read the rows of the selected stores, scanning only their buckets."""
        return self.narrow(
            table.read(self.stores and collect_buckets(table, self.stores))
        )

    def source(self, warehouse: Warehouse, layout: Layout) -> DataFrame:
        table = warehouse.table(layout.table)
        return self.read(table) if table.exists() else warehouse.source(layout)


@dataclass(frozen=True)
class StoredBookkeeping(BookkeepingPipeline):
    """A pipeline that posts from the stored journals to avoid recomputing earlier months.

    Tables are read lazily on first access. If the stored order journal is missing or `outdated`,
    it is recomputed from the sources instead.
    """

    warehouse: Warehouse = field(kw_only=True)
    extent: Extent = field(default=Extent(), kw_only=True)
    outdated: bool = field(default=False, kw_only=True)

    @locked_cached_property
    def order_journal(self) -> DataFrame:
        table = self.warehouse.table("order_journal")
        if self.outdated or not table.exists():
            return super().order_journal
        return self.extent.read(table)

    @locked_cached_property
    def order_dates(self) -> DataFrame:
        return self.order_journal

    @locked_cached_property
    def history(self) -> DataFrame:
        in_month_range = col("report_month").between(*self.calendar.months_in_reach)
        return self.extent.read(self.warehouse.table("monthly_journal")).filter(
            in_month_range
        )

    @locked_cached_property
    def reported(self) -> DataFrame:
        return self.history.filter(
            col("report_month").isin(*self.calendar.report_months)
        )

    @locked_cached_property
    def reported_periods(self) -> DataFrame:
        return stage(self.reported.select(PERIOD_KEY).distinct(), "reported-periods")


def close_months(
    warehouse: Warehouse,
    books: Books | None,
    stores: DataFrame,
    labels: RuleBook,
    calendar: Calendar,
    extent: Extent = Extent(),
) -> Run:
    """Rebuild both order journals, and the calendar's report months in the other three tables.

    Other months are unchanged; open items are carried forward from the stored months. Every write
    replaces whole slices, so the run is idempotent and can be restarted at any point. If `books`
    is None, the warehouse's source tables are used, pruned to the buckets selected by `extent`.
    """
    run = Run(warehouse, "close")
    run_close_tasks(run, books, stores, labels, calendar, extent=extent)
    return run.finish()


def run_close_tasks(
    run: Run,
    books: Books | None,
    stores: DataFrame,
    labels: RuleBook,
    calendar: Calendar,
    upstream_tasks: Iterable[str] = (),
    extent: Extent = Extent(),
) -> None:
    """Run the `close_months` tasks in an existing run, provided `upstream_tasks` succeeded."""
    warehouse = run.warehouse
    if books is None:
        books = warehouse.books()
        scoped_sources = (extent.source(warehouse, layout) for layout in LAYOUTS)
    else:
        scoped_sources = map(extent.narrow, books)
    pipeline_args = (Books(*scoped_sources), extent.narrow(stores), calendar)
    source_pipeline = BookkeepingPipeline(*pipeline_args, part_of=books)
    journal_tasks = {
        "order_journal": partial(
            write_order_journal, warehouse, source_pipeline, extent
        ),
        "order_journal_wide": partial(
            write_wide_order_journal, warehouse, source_pipeline, labels, extent
        ),
        "monthly_journal": lambda: write_monthly_journal(
            warehouse, source_pipeline.monthly_journal
        ),
    }
    run.perform(journal_tasks, upstream_tasks)

    is_stale = "order_journal" not in run.results
    stored_pipeline = StoredBookkeeping(
        *pipeline_args,
        part_of=books,
        warehouse=warehouse,
        extent=extent,
        outdated=is_stale,
    )
    # In append mode the calendar excludes older orders, so the order journal cannot be recomputed.
    report_deps = (
        ["monthly_journal", "order_journal"] if extent.append else ["monthly_journal"]
    )
    run.perform(
        {"journal_report": partial(write_report, warehouse, stored_pipeline, labels)},
        report_deps,
    )

    def run_dashboard_task() -> DataFrame:
        return write_dashboard(
            warehouse, stored_pipeline, extent.narrow(run.results["journal_report"])
        )

    run.perform({"journal_dashboard": run_dashboard_task}, needs=["journal_report"])


def write_order_journal(
    warehouse: Warehouse, work: BookkeepingPipeline, extent: Extent = Extent()
) -> DataFrame:
    """Overwrite the order journal, unless a source is empty, and return the table's rows."""
    table = warehouse.table("order_journal")
    return _replace_order_journal(table, work.order_journal, work, extent)


def write_wide_order_journal(
    warehouse: Warehouse,
    work: BookkeepingPipeline,
    labels: RuleBook,
    extent: Extent = Extent(),
) -> DataFrame:
    """Like `write_order_journal`, but for the wide journal with one wallet column per category."""
    journal_df = build_wide_order_journal(work.order_scope, work.stores, labels)
    return _replace_order_journal(
        warehouse.table("order_journal_wide"), journal_df, work, extent
    )


def write_monthly_journal(
    warehouse: Warehouse, journal: MonthlyJournal, batch_id: BatchId | None = None
) -> None:
    """Overwrite complete periods. Incomplete periods keep their rows and are recorded as skipped."""
    table = warehouse.table("monthly_journal")
    skipped_table = warehouse.table("skipped_periods")
    journal_df = table.arrange(journal.rows, journal.hot.crowded, journal.size)
    periods_df = journal.periods
    replace_periods(
        table, journal_df, periods_df.filter("complete"), batch_id, arranged=True
    )
    skipped_df = periods_df.filter("NOT complete").select(
        *PERIOD_KEY, "missing_sources"
    )
    replace_periods(skipped_table, skipped_df, periods_df, batch_id)
    warn_if_any_rows(skipped_df, "store-months skipped for an empty source")


def write_report(
    warehouse: Warehouse, work: BookkeepingPipeline, labels: RuleBook
) -> DataFrame:
    """Overwrite the report lines for the report months that have a monthly journal."""
    table = warehouse.table("journal_report")
    # Posting expands each row into several wider lines, so repartition for the write first.
    partitioned_df = table.arrange(
        explode_copies(work.dated, like=work.collected), work.hot_orders.crowded
    )
    replace_periods(
        table,
        journal_report(partitioned_df, labels),
        work.reported_periods,
        arranged=True,
    )
    return table.read(work.calendar.report_months)


def write_dashboard(
    warehouse: Warehouse, work: BookkeepingPipeline, report_df: DataFrame
) -> DataFrame:
    """Aggregate the report lines and overwrite the dashboard rows for the reported store-months."""
    table = warehouse.table("journal_dashboard")
    dashboard_df = build_dashboard(report_df, small_periods=work.small_periods)
    partitioned_df = table.arrange(
        dashboard_df, size=sum_known_sizes(*work.books) if work.small_periods else 0
    )
    replace_periods(table, partitioned_df, work.reported_periods, arranged=True)
    return table.read(work.calendar.report_months)


def summarize_close(
    warehouse: Warehouse, stores: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return each store's order journal row counts, and its report month row counts and totals."""
    metric_dfs = []
    for table_name, count_column in _ROW_COUNT_COLUMNS.items():
        table = warehouse.table(table_name)
        if table.exists():
            df = table.read(
                calendar.report_months if table.partition_by in PERIOD_KEY else None
            )
            aggs = [count("*").alias(count_column)]
            if table_name in _VALUE_TOTAL_COLUMNS:
                aggs.append(
                    total("value_total").alias(_VALUE_TOTAL_COLUMNS[table_name])
                )
            metric_dfs.append(df.groupBy("folder_id").agg(*aggs))
    count_columns = list(_ROW_COUNT_COLUMNS.values())
    amount_columns = list(_VALUE_TOTAL_COLUMNS.values())
    summary_df = aggregate_metrics(
        stores.select("folder_id"), metric_dfs, count_columns, amount_columns
    )
    return summary_df.withColumn("skipped", col("monthly_rows") == 0)


def compute_table_totals(warehouse: Warehouse) -> DataFrame:
    """Return row counts and amount totals for the five output tables, by store and report month.

    Tables without a report month use 'ALL'.
    """
    amount_dfs = [
        table.read().selectExpr(
            f"'{table_name}' AS table_name",
            "folder_id",
            (
                "report_month"
                if table.partition_by in PERIOD_KEY
                else "'ALL' AS report_month"
            ),
            f"{'value_total' if table_name in _VALUE_TOTAL_COLUMNS else 'o_total_product_price'} AS amount",
        )
        for table_name, table in warehouse.stored_tables().items()
        if table_name in _ROW_COUNT_COLUMNS
    ]
    return (
        union_by_name(amount_dfs)
        .groupBy("table_name", *PERIOD_KEY)
        .agg(count("*").alias("row_count"), total("amount").alias("amount_total"))
    )


def _replace_order_journal(
    table: Table, journal_df: DataFrame, work: BookkeepingPipeline, extent: Extent
) -> DataFrame:
    if empty_sources := work.order_scope.empty_sources:
        log.warning(
            "no %s rows in the date range; %s is unchanged",
            " or ".join(empty_sources),
            table.path,
        )
    elif extent.append:
        log.info(
            "%s: %d rows deleted, %d added",
            table.path,
            *upsert(table, journal_df, ORDER_KEY),
        )
    elif extent.stores is not None and table.exists():
        replace_stores(table, journal_df, extent.stores)
    else:
        skewed = work.order_scope.hot.crowded
        input_size = sum_known_sizes(*work.books)
        table.overwrite(table.arrange(journal_df, skewed, input_size), arranged=True)
    return table.read() if table.exists() else journal_df
