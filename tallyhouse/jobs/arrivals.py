"""Scheduled incremental load: each run processes only export files not seen by an earlier run."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, lit

from tallyhouse.functions.money import total
from tallyhouse.jobs.deliveries import DeliveryTracker
from tallyhouse.jobs.ingest import merge_deliveries
from tallyhouse.jobs.runs import Run
from tallyhouse.operators.frames import union_by_name, aggregate_metrics
from tallyhouse.operators.stores import explode_per_store
from tallyhouse.operators.validation import CheckedExports, ExportTree
from tallyhouse.operators.verdicts import is_accepted
from tallyhouse.sources.layouts import KINDS, LAYOUTS, Layout
from tallyhouse.sources.warehouse import Warehouse


def load_new_exports(warehouse: Warehouse, tree: ExportTree) -> DataFrame:
    """Merge all new exports, with no file limit, and return load metrics per kind and store.

    Unlike an incremental `ingest`, this does not retry rejected files: they stay in quarantine
    until a new version arrives. If one kind fails, the others finish before the error is raised.
    An interrupted run is completed first, as a separate batch, and is included in the metrics.
    """
    run = Run(warehouse, "load_arrivals")
    run.perform(
        {
            layout.table: partial(_load_new_exports_for_layout, warehouse, tree, layout)
            for layout in LAYOUTS
        }
    )
    run.finish().raise_if_failed()
    keys_df = explode_per_store(tree.stores, "kind", KINDS).select("kind", "folder_id")
    count_columns = [
        "files_taken",
        "files_rejected",
        "rows_before",
        "rows_added",
        "rows_after",
    ]
    return aggregate_metrics(
        keys_df, list(run.results.values()), count_columns, ["amount_after"]
    ).selectExpr(
        "kind",
        "folder_id",
        "files_taken",
        "files_rejected",
        "rows_before + rows_added - rows_after AS rows_deleted",
        "rows_added",
        "rows_after",
        "amount_after",
    )


def _load_new_exports_for_layout(
    warehouse: Warehouse, tree: ExportTree, layout: Layout
) -> DataFrame:
    """Load the new exports of one kind and return its load metrics per store."""
    tracker = DeliveryTracker(warehouse, layout)
    before_df = warehouse.source(layout)
    exports = tracker.take(replace(tree, files_per_folder=None))
    if tracker.open_numbers():
        _update_quarantine(warehouse, exports)
    merged_df = merge_deliveries(warehouse, exports)
    tracker.close(exports.verdicts)

    def count_by_store(df: DataFrame, alias: str, *extra_aggs) -> DataFrame:
        return df.groupBy("folder_id").agg(count("*").alias(alias), *extra_aggs)

    rejected_count = count_if(~is_accepted()).alias("files_rejected")
    control_total = total(layout.control_amount).alias("amount_after")
    metric_dfs = [
        count_by_store(exports.verdicts, "files_taken", rejected_count),
        count_by_store(before_df, "rows_before"),
        merged_df.selectExpr("folder_id", "data_rows AS rows_added"),
        count_by_store(warehouse.source(layout), "rows_after", control_total),
    ]
    return union_by_name(metric_dfs).withColumn("kind", lit(layout.kind))


def _update_quarantine(warehouse: Warehouse, exports: CheckedExports) -> None:
    """Quarantine rejected files and remove entries superseded by a newly validated version."""
    table = warehouse.table("rejected_files")
    kind = exports.layout.kind
    rejected_df = exports.rejected
    if table.exists():
        still_quarantined_df = table.read([kind]).join(
            exports.verdicts, "file_path", "left_anti"
        )
        rejected_df = still_quarantined_df.unionByName(rejected_df)
    table.overwrite_partitions(rejected_df, [kind])
