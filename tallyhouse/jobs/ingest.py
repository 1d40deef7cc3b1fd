"""Loads export files and pasted sheets into the warehouse's source tables."""

import logging
from collections.abc import Callable
from dataclasses import replace
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.money import total
from tallyhouse.jobs.deliveries import DeliveryTracker
from tallyhouse.jobs.merge import upsert
from tallyhouse.jobs.runs import Run, warn_if_any_rows
from tallyhouse.operators import mirror
from tallyhouse.operators.frames import union_by_name, aggregate_metrics
from tallyhouse.operators.manifest import EXPORT_FOLDER_KEY
from tallyhouse.operators.previews import compute_merge_effects
from tallyhouse.operators.sheets import validate_sheets
from tallyhouse.operators.skew import sum_known_sizes, lookup_join
from tallyhouse.operators.stores import explode_per_store, with_store_attributes
from tallyhouse.operators.validation import (
    FILE_VERSION_KEY,
    CheckedExports,
    ExportTree,
    join_on_file_version,
)
from tallyhouse.operators.verdicts import is_accepted
from tallyhouse.sources import footers
from tallyhouse.sources.books import Books, conform_to_layout, with_months
from tallyhouse.sources.layouts import KINDS, LAYOUTS, Layout
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import BatchId, Table
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_FEED = "exports"


class WriteMode(StrEnum):
    """How the selected exports are written to a source table.

    REPLACE overwrites the whole table. MERGE replaces the existing rows that have matching keys.
    INCREMENTAL merges only files that no earlier incremental run has loaded, so its cost scales
    with the new data; their rows replace matching rows from earlier files rather than adding to them.
    """

    REPLACE = "replace"
    MERGE = "merge"
    INCREMENTAL = "incremental"


def ingest(
    warehouse: Warehouse,
    tree: ExportTree,
    remote_files: DataFrame | None = None,
    mode: WriteMode | str = WriteMode.REPLACE,
) -> Run:
    """Plan the mirror sync and load all three export kinds. Idempotent and safe to restart."""
    run = Run(warehouse, "ingest")
    tasks = build_load_tasks(warehouse, tree, WriteMode(mode))
    if remote_files is not None:
        tasks["mirror_plan"] = partial(plan_mirror_sync, warehouse, tree, remote_files)
    run.perform(tasks)
    return finalize_load(run, mode)


def build_load_tasks(
    warehouse: Warehouse, tree: ExportTree, mode: WriteMode
) -> dict[str, Callable]:
    """Return one `load_exports` task per export kind, keyed by target table name."""
    load = partial(load_exports, warehouse, tree, mode=mode)
    return {layout.table: partial(load, layout) for layout in LAYOUTS}


def finalize_load(run: Run, mode: WriteMode | str) -> Run:
    """Finish a run of the tasks from `build_load_tasks`, closing its deliveries if incremental.

    Deliveries are closed last, and only if every task succeeded, so a restart replays the same files
    first. Rejected files are never marked as loaded: they stay quarantined until fixed or removed.
    """

    def close_deliveries() -> None:
        for layout in LAYOUTS:
            DeliveryTracker(run.warehouse, layout).close(
                run.results[layout.table].accepted
            )

    if mode == WriteMode.INCREMENTAL:
        run.perform(
            {"loaded_files": close_deliveries},
            needs=[outcome.task for outcome in run.outcomes],
        )
    return run.finish()


def preview_merge(books: Books, tree: ExportTree) -> DataFrame:
    """Return the effect that merging the exports would have on each source table, as a dry run."""

    def preview_source(existing_df: DataFrame, layout: Layout) -> DataFrame:
        return compute_merge_effects(existing_df, tree.check(layout).records(), layout)

    tasks = [partial(preview_source, *pair) for pair in zip(books, LAYOUTS)]
    return union_by_name(run_concurrently(tree.files.sparkSession, tasks))


def summarize_ingest(run: Run, stores: DataFrame) -> DataFrame:
    """Return selected and rejected file counts, row counts and amount totals per store and kind."""
    file_aggs = [
        count("*").alias("files_picked"),
        count_if(~is_accepted()).alias("files_rejected"),
    ]
    metric_dfs = []
    for layout in LAYOUTS:
        source_df = run.warehouse.source(layout).withColumn("kind", lit(layout.kind))
        amount_total = total(layout.control_amount).alias("amount_total")
        metric_dfs.append(
            source_df.groupBy(EXPORT_FOLDER_KEY).agg(
                count("*").alias("rows_loaded"), amount_total
            )
        )
        if exports := run.results.get(layout.table):
            metric_dfs.append(
                exports.verdicts.groupBy(EXPORT_FOLDER_KEY).agg(*file_aggs)
            )
    folders = explode_per_store(stores, "kind", KINDS).select(EXPORT_FOLDER_KEY)
    count_cols = ["files_picked", "files_rejected", "rows_loaded"]
    return aggregate_metrics(folders, metric_dfs, count_cols, ["amount_total"])


def plan_mirror_sync(
    warehouse: Warehouse, tree: ExportTree, remote_files: DataFrame
) -> None:
    """Write the plan of uploads and downloads needed to sync the export tree with its mirror."""
    comparison = stage(
        mirror.compare_with_mirror(tree.files, remote_files, tree.stores), "mirror"
    )
    warehouse.table("mirror_plan").overwrite(mirror.build_sync_plan(comparison))
    log.info("mirror: %s", mirror.count_sync_actions(comparison).first().asDict())


def validate_exports(
    warehouse: Warehouse, tree: ExportTree, layout: Layout
) -> CheckedExports:
    """Validate one export kind and overwrite its quarantine partition with the rejected files."""
    return _quarantine_rejected_files(warehouse, tree.check(layout))


def load_exports(
    warehouse: Warehouse,
    tree: ExportTree,
    layout: Layout,
    mode: WriteMode | str = WriteMode.REPLACE,
) -> CheckedExports:
    """Validate one export kind and write its accepted rows."""
    if mode == WriteMode.INCREMENTAL:
        exports = _quarantine_rejected_files(
            warehouse, DeliveryTracker(warehouse, layout).take(tree)
        )
        merge_deliveries(warehouse, exports)
    else:
        exports = validate_exports(warehouse, tree, layout)
        exports = write_exports(warehouse, exports, WriteMode(mode))
    return exports


def merge_deliveries(warehouse: Warehouse, exports: CheckedExports) -> DataFrame:
    """Merge the exports from `DeliveryTracker.take` one delivery at a time.

    Skips files already merged by a run that stopped before closing its delivery. Returns the files
    merged by this call.
    """
    files_to_merge = exports.accepted
    open_deliveries = DeliveryTracker(warehouse, exports.layout).open_numbers()
    if open_deliveries and (
        merged_files := _read_merged_files(warehouse, exports.layout)
    ):
        files_to_merge = stage(
            join_on_file_version(files_to_merge, merged_files, "left_anti"), "due-files"
        )
    for number in open_deliveries:
        delivery = exports.only(files_to_merge.filter(col("delivery") == number))
        write_exports(warehouse, delivery, WriteMode.INCREMENTAL)
    return files_to_merge


def write_exports(
    warehouse: Warehouse, exports: CheckedExports, mode: WriteMode
) -> CheckedExports:
    """Overwrite the source table with the accepted rows, or upsert them as one batch.

    The table is unchanged if no file was accepted, or if its last merge was of these same files.
    Rows with a null key never match existing rows, so they are inserted only the first time their
    file is merged. Returns the exports, with `typed` populated after a merge.
    """
    layout = exports.layout
    table = warehouse.table(layout.table)
    batch = BatchId(_FEED, exports.fingerprint)
    if exports.fingerprint is None:
        log.warning(
            "no %s export is to be loaded; %s is unchanged", layout.kind, layout.table
        )
    elif mode is WriteMode.REPLACE:
        DeliveryTracker(warehouse, layout).forget()
        _update_file_manifest(warehouse, exports, batch, adding=False)
        table.overwrite(exports.records().selectExpr(layout.stored_columns), batch)
    elif not table.has_applied(batch):
        rows = typed_df = stage(
            exports.records(_get_max_txn_seq(table, layout)), "typed-exports"
        )
        merged_files = _update_file_manifest(warehouse, exports, batch, adding=True)
        if merged_files and mode is WriteMode.MERGE:
            reloaded_files = merged_files.intersect(
                exports.accepted.select(FILE_VERSION_KEY)
            )
            key_not_null = " AND ".join(
                f"{c} IS NOT NULL" for c in [*layout.merge_key, layout.dated_by]
            )
            reload_flags = reloaded_files.selectExpr("file_path", "true AS again")
            rows = lookup_join(rows, reload_flags, ["file_path"], "left")
            rows = rows.filter(f"again IS NULL OR {key_not_null}")
        rows = rows.selectExpr(layout.stored_columns)
        counts = upsert(
            table, rows, layout.merge_key, layout.dated_by, batch=batch, staged=True
        )
        log.info("%s: %d rows deleted, %d added", layout.table, *counts)
        return replace(exports, typed=typed_df)
    return exports


def append_sheets(
    warehouse: Warehouse,
    sheet_rows: DataFrame,
    layout: Layout,
    stores: DataFrame | None = None,
) -> None:
    """Append the pasted exports of one kind without checking keys, and quarantine invalid sheets.

    `stores` is required if the table includes the store attribute columns.
    """
    table = warehouse.table(layout.table)
    sheets = validate_sheets(sheet_rows, layout)
    warehouse.table("rejected_sheets").overwrite_partitions(
        sheets.rejected, [layout.kind]
    )
    warn_if_any_rows(sheets.rejected, "rejected sheets")
    rows = sheets.records(_get_max_txn_seq(table, layout))
    table.append(rows if stores is None else with_store_attributes(rows, stores))


def adopt_table(warehouse: Warehouse, rows: DataFrame, layout: Layout) -> None:
    """Initialize a source table from already typed rows, such as those from a legacy system."""
    DeliveryTracker(warehouse, layout).forget()
    table = warehouse.table(layout.table)
    typed_df = with_months(conform_to_layout(rows, layout), layout)
    table.overwrite(table.arrange(typed_df, size=sum_known_sizes(rows)), arranged=True)


def bootstrap_source_tables(warehouse: Warehouse, books: Books) -> None:
    tasks = [partial(adopt_table, warehouse, *pair) for pair in zip(books, LAYOUTS)]
    run_concurrently(warehouse.spark, tasks)


def _quarantine_rejected_files(
    warehouse: Warehouse, exports: CheckedExports
) -> CheckedExports:
    warehouse.table("rejected_files").overwrite_partitions(
        exports.rejected, [exports.layout.kind]
    )
    return exports


def _read_merged_files(warehouse: Warehouse, layout: Layout) -> DataFrame | None:
    """Return the files already loaded into the source table, or None if there are none."""
    manifest_table = warehouse.table("merged_files")
    current_batch_id = warehouse.table(layout.table).last_batch(_FEED)
    if current_batch_id is None or not manifest_table.exists():
        return None
    return (
        manifest_table.read([layout.kind])
        .filter(col("batch") == current_batch_id)
        .select(FILE_VERSION_KEY)
    )


def _update_file_manifest(
    warehouse: Warehouse, exports: CheckedExports, batch: BatchId, adding: bool
) -> DataFrame | None:
    """Record the files the source table will contain after this batch; return its current files.

    Both lists are stored, keyed by batch ID. The source table's last commit determines which applies.
    """
    manifest_table = warehouse.table("merged_files")
    kind = exports.layout.kind
    current_batch_id = warehouse.table(exports.layout.table).last_batch(batch.feed)
    files_by_batch = {batch.id: exports.accepted.select(FILE_VERSION_KEY)}
    if current_batch_id != batch.id and (
        merged_files := _read_merged_files(warehouse, exports.layout)
    ):
        files_by_batch[current_batch_id] = merged_files
        if adding:
            files_by_batch[batch.id] = (
                files_by_batch[batch.id].union(merged_files).distinct()
            )
    manifest_df = union_by_name(
        [
            df.withColumn("batch", lit(batch_id))
            for batch_id, df in files_by_batch.items()
        ]
    )
    manifest_table.overwrite_partitions(
        manifest_df.withColumn("kind", lit(kind)), [kind], arranged=True
    )
    return files_by_batch.get(current_batch_id)


def _get_max_txn_seq(table: Table, layout: Layout) -> int:
    if not (layout.sequenced and table.exists()):
        return 0
    return footers.get_column_max(table, "txn_seq") or 0
