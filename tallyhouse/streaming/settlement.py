"""Streaming reconciliation of all three sources, tolerant of out-of-order rows."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.money import sum_or_null
from tallyhouse.functions.wording import is_order_credit, has_order_number
from tallyhouse.jobs.merge import merge_into_partitions
from tallyhouse.jobs.refresh import restate_periods
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.orders import SOURCES, merge_status
from tallyhouse.operators.stores import with_store_attributes
from tallyhouse.sources.books import ORDER_KEY, Books
from tallyhouse.sources.layouts import LAYOUTS, Layout
from tallyhouse.sources.tables import BatchId
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.feeds import split_sources, union_sources, start_feed

_TOTAL_COLUMNS = [f"{layout.kind}_total" for layout in LAYOUTS]


def start_order_states_stream(
    warehouse: Warehouse, streams: Books, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain order_states: whether each order's lines, payout and wallet credit have arrived.

    Orders are partitioned by the first month they were seen in, so a batch of recent activity
    does not rewrite the partitions of old orders.
    """

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        merge_into_partitions(
            warehouse.table("order_states"),
            batch_df,
            _combine_states,
            batch_id,
            ORDER_KEY,
        )

    credits_df = streams.wallet.filter(is_order_credit())
    event_dfs = [
        df.filter(has_order_number()).selectExpr(
            *ORDER_KEY,
            f"'{source}' AS merge_status",
            f"{layout.control_amount} AS {layout.kind}_total",
            f"{layout.month} AS first_month",
            *(["transaction_date AS credited_at"] if df is credits_df else []),
        )
        for df, layout, source in zip(
            streams._replace(wallet=credits_df), LAYOUTS, SOURCES
        )
    ]
    return start_feed(
        warehouse,
        "order_states",
        union_by_name(event_dfs),
        process_batch,
        trigger_interval,
        _combine_states,
    )


def start_monthly_journal_stream(
    warehouse: Warehouse,
    streams: Books,
    stores_df: DataFrame,
    report_months: Sequence[str],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append incoming rows to the source tables and restate the affected store-months.

    A single late withdrawal can change the flags of its whole month, so months are fully
    recomputed rather than updated incrementally.
    """

    def append_to_source_table(
        df: DataFrame, layout: Layout, batch_id: BatchId
    ) -> None:
        table = warehouse.table(layout.table)
        # Tables created by an export load have the store attributes; other tables drop them.
        table.append(
            with_store_attributes(df, stores_df) if table.exists() else df, batch_id
        )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        source_dfs = split_sources(batch_df)
        append_tasks = [
            partial(append_to_source_table, *pair, batch_id)
            for pair in zip(source_dfs, LAYOUTS)
        ]
        run_concurrently(warehouse.spark, append_tasks)
        restate_periods(warehouse, source_dfs, stores_df, report_months, batch_id)

    return start_feed(
        warehouse,
        "monthly_journal",
        union_sources(streams),
        process_batch,
        trigger_interval,
    )


def _combine_states(states: DataFrame) -> DataFrame:
    source_flags = [bool_or(col("merge_status").contains(source)) for source in SOURCES]
    return states.groupBy(ORDER_KEY).agg(
        merge_status(*source_flags).alias("merge_status"),
        *(sum_or_null(name).alias(name) for name in _TOTAL_COLUMNS),
        F.min("credited_at").alias("credited_at"),
        # min() over a string forces a sort aggregate; casting to int allows a hash aggregate.
        expr(
            "lpad(cast(min(cast(first_month AS int)) AS string), 6, '0') AS first_month"
        ),
    )
