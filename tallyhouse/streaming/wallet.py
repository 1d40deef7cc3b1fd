"""Streaming tables derived from the wallet ledger, tolerant of out-of-order movements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.money import total, sum_columns
from tallyhouse.functions.wording import is_withdrawal
from tallyhouse.jobs.merge import (
    collect_buckets,
    merge_into_partitions,
    collect_partitions,
)
from tallyhouse.operators.categories import RuleBook
from tallyhouse.operators.skew import lookup_join
from tallyhouse.operators.withdrawals import (
    LEDGER_ORDER,
    LEDGER_PLACE,
    WALLET_MONTH,
    dated,
)
from tallyhouse.sources.books import with_months
from tallyhouse.sources.layouts import WALLET
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import BatchId
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.feeds import start_feed

UNCATEGORIZED = "uncategorized"


def start_distinct_movements_stream(
    warehouse: Warehouse, ledger_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain wallet_movements, deduplicating movements however often or late they are resent."""
    table = warehouse.table("wallet_movements")

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if table.exists():
            batch_df = batch_df.subtract(
                table.read(collect_partitions(table, batch_df))
            )
        table.append(batch_df, batch_id)

    movements_df = with_months(ledger_df.drop("txn_seq"), WALLET)
    return start_feed(
        warehouse,
        "wallet_movements",
        movements_df,
        process_batch,
        trigger_interval,
        lambda df: df.distinct(),
    )


def start_daily_totals_stream(
    warehouse: Warehouse,
    ledger_df: DataFrame,
    label_rules: RuleBook,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain wallet_daily: money in and out per store, day and category."""

    def aggregate_daily_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(*WALLET_MONTH, "wallet_day", "category").agg(
            F.sum("movements").alias("movements"),
            *sum_columns(["money_in", "money_out"]),
        )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        merge_into_partitions(
            warehouse.table("wallet_daily"), batch_df, aggregate_daily_totals, batch_id
        )

    movements_df = label_rules.categorize(
        with_months(dated(ledger_df), WALLET)
    ).selectExpr(
        *WALLET_MONTH,
        "cast(transaction_date AS date) AS wallet_day",
        f"if(rule_no IS NULL, '{UNCATEGORIZED}', database_label) AS category",
        "1L AS movements",
        "greatest(amount, 0) AS money_in",
        "least(amount, 0) AS money_out",
    )
    return start_feed(
        warehouse,
        "wallet_daily",
        movements_df,
        process_batch,
        trigger_interval,
        aggregate_daily_totals,
    )


def start_unwithdrawn_balances_stream(
    warehouse: Warehouse, ledger_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain unwithdrawn_balances: each store's latest withdrawal and the amount pending since.

    A late withdrawal can fall anywhere among the pending movements, so they are retained in
    open_movements. The latest withdrawal only moves forward, so earlier movements are evicted.
    """
    open_table = warehouse.table("open_movements")
    balances_table = warehouse.table("unwithdrawn_balances")

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        buckets = collect_buckets(open_table, batch_df)
        if not open_table.has_applied(batch_id):
            existing_df = (
                open_table.read(buckets) if open_table.exists() else batch_df.limit(0)
            )
            withdrawals_by_store = (
                existing_df.unionByName(batch_df)
                .filter("is_withdrawal")
                .groupBy("folder_id")
            )
            cutoffs_df = stage(
                withdrawals_by_store.agg(expr(f"max({LEDGER_PLACE}) AS cutoff")),
                "cutoffs",
            )
            is_closed = f"({LEDGER_PLACE} < cutoff)"
            partitions = collect_partitions(
                open_table,
                lookup_join(existing_df, cutoffs_df, ["folder_id"]).filter(is_closed),
            )
            combined_df = (
                open_table.read(partitions).unionByName(batch_df)
                if partitions
                else batch_df
            )
            combined_df = lookup_join(combined_df, cutoffs_df, ["folder_id"], "left")
            open_df = combined_df.filter(f"{is_closed} IS NOT TRUE").drop("cutoff")
            open_table.overwrite_partitions(open_df, partitions, batch_id)
        changed_buckets = (
            buckets
            if balances_table.exists()
            and balances_table.buckets() == open_table.buckets()
            else None
        )
        balances_table.overwrite_partitions(
            _aggregate_balances(open_table.read(changed_buckets)), changed_buckets
        )

    movements_df = with_months(dated(ledger_df), WALLET).select(
        *WALLET_MONTH, *LEDGER_ORDER, "amount", is_withdrawal().alias("is_withdrawal")
    )
    return start_feed(
        warehouse, "unwithdrawn_balances", movements_df, process_batch, trigger_interval
    )


def _aggregate_balances(open_movements_df: DataFrame) -> DataFrame:
    return open_movements_df.groupBy("folder_id").agg(
        expr("max(txn_seq) FILTER (WHERE is_withdrawal) AS withdrawal_txn_seq"),
        expr("max(transaction_date) FILTER (WHERE is_withdrawal) AS withdrawn_at"),
        expr("count_if(NOT is_withdrawal) AS pending_rows"),
        total("amount", where="NOT is_withdrawal").alias("pending_amount"),
    )
