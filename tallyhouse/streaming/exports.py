"""Streaming ingestion of order exports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, upper
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.jobs.merge import merge_into_partitions
from tallyhouse.operators.manifest import filter_by_kind
from tallyhouse.operators.skew import find_hot_keys, salted_join
from tallyhouse.operators.validation import ExportTree
from tallyhouse.sources.layouts import ORDERS, Dialect
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import BatchId
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.feeds import start_feed


def start_order_exports_stream(
    warehouse: Warehouse,
    files_df: DataFrame,
    stores_df: DataFrame,
    trigger_interval: str | None = None,
    dialect: Dialect = Dialect(),
) -> StreamingQuery:
    """Start a stream that upserts the latest export per order and day into newest_order_lines.

    Each line records its source file, so a late-arriving older file never overwrites newer data.
    """

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        exports = ExportTree(batch_df, stores_df, None, dialect).check(ORDERS)
        warehouse.table("rejected_files").append(exports.rejected, batch)
        lines_df = stage(exports.records(), "arrived-lines")
        merge_into_partitions(
            warehouse.table("newest_order_lines"), lines_df, from_newest_file, batch
        )

    return start_feed(
        warehouse,
        "order_exports",
        filter_by_kind(files_df, ORDERS.kind),
        process_batch,
        trigger_interval,
    )


def from_newest_file(lines: DataFrame) -> DataFrame:
    """Return the latest file's lines per merge key and day. Lines with null keys are all kept."""
    key_cols = {f"_{name}": upper(name) for name in ORDERS.merge_key}
    key_cols["_day"] = col(ORDERS.dated_by).cast("date")
    keyed_df = lines.withColumns(key_cols)
    newest_first = "struct(TIMESTAMP_NTZ '1970-01-01' - modified_at, file_path)"
    latest_files_df = keyed_df.groupBy(*key_cols).agg(
        expr(f"min_by(file_path, {newest_first}) AS _winner")
    )
    return (
        salted_join(
            keyed_df,
            latest_files_df,
            list(key_cols),
            "left",
            find_hot_keys(keyed_df, list(key_cols)),
        )
        .filter("_winner IS NULL OR _winner = file_path")
        .drop("_winner", *key_cols)
    )
