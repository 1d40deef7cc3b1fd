"""Validating export files and loading them into typed tables."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.concurrency import run_concurrently
from tallyhouse.jobs import ingest
from tallyhouse.jobs.arrivals import load_new_exports
from tallyhouse.jobs.ingest import WriteMode
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.overlaps import find_overlap_groups
from tallyhouse.operators.validation import VERDICT_COLUMNS, CheckedExports, ExportTree
from tallyhouse.plans.context import Context
from tallyhouse.settings import MAX_FILES_PER_FOLDER
from tallyhouse.sources.layouts import INCOME, LAYOUTS, ORDERS, WALLET, Layout


def ingest_run(
    spark: SparkSession,
    folder: str,
    files_per_folder: int = MAX_FILES_PER_FOLDER,
    mode: WriteMode | str = WriteMode.REPLACE,
) -> DataFrame:
    """Compare local and remote files, load all three export kinds, and summarize by store and kind."""
    ctx = Context(spark, folder)
    tree = replace(ctx.exports, files_per_folder=files_per_folder)
    run = ingest.ingest(ctx.warehouse, tree, ctx.read("remote_files"), mode)
    run.raise_if_failed()
    return ingest.summarize_ingest(run, ctx.stores)


def incremental_ingest(
    spark: SparkSession, folder: str, first_run_at: str = "2025-04-15"
) -> DataFrame:
    """Run two incremental loads: exports modified before `first_run_at`, then the rest."""
    ctx = Context(spark, folder)
    ingest.bootstrap_source_tables(ctx.warehouse, ctx.books())
    before_first_run = col("modified_at") < lit(first_run_at).cast("timestamp_ntz")
    trees = (
        replace(ctx.exports, files=ctx.exports.files.filter(before_first_run)),
        ctx.exports,
    )
    return union_by_name(
        [
            load_new_exports(ctx.warehouse, tree).select(
                lit(run_no).alias("run_no"), "*"
            )
            for run_no, tree in enumerate(trees, 1)
        ]
    )


def export_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation result for each selected export. Rejected files are quarantined."""
    ctx = Context(spark, folder)
    validated = _validate_all(ctx, ctx.exports)
    return union_by_name(
        [exports.verdicts.select(VERDICT_COLUMNS) for exports in validated]
    )


def rejected_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Return each quarantined export with the header, cell or decode error that rejected it."""
    ctx = Context(spark, folder)
    _validate_all(ctx, ctx.all_exports)
    return ctx.warehouse.table("rejected_files").read()


def header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return missing, unknown and duplicate headers per export file and sheet."""
    tree = Context(spark, folder).exports
    validated = run_concurrently(
        spark, [partial(tree.check, layout) for layout in LAYOUTS]
    )
    return union_by_name([exports.header_problems() for exports in validated])


def overlapping_export_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of exports that share orders and would double-count them if loaded together."""
    return find_overlap_groups(Context(spark, folder).exports.check(ORDERS))


def load_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the order table with all stores' accepted order exports and return it."""
    return _load(Context(spark, folder), ORDERS)


def load_income(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the income table with all stores' accepted payout exports and return it."""
    return _load(Context(spark, folder), INCOME)


def load_wallet(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the wallet table with all stores' accepted statements and return it."""
    return _load(Context(spark, folder), WALLET)


def merge_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the deletes, inserts and updates a merge would make to the sources, per store-month."""
    ctx = Context(spark, folder)
    return ingest.preview_merge(ctx.books(), ctx.all_exports)


def upsert_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert order exports, replacing all lines of each re-exported order, and return the table."""
    return _merge_exports(Context(spark, folder), ORDERS)


def upsert_income(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert payout exports keyed on store, order and release date, and return the table."""
    return _merge_exports(Context(spark, folder), INCOME)


def upsert_wallet(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert statements keyed on their five text columns and the date, and return the ledger."""
    return _merge_exports(Context(spark, folder), WALLET)


def _validate_all(ctx: Context, tree: ExportTree) -> list[CheckedExports]:
    validate = partial(ingest.validate_exports, ctx.warehouse, tree)
    return run_concurrently(
        ctx.spark, [partial(validate, layout) for layout in LAYOUTS]
    )


def _load(ctx: Context, layout: Layout) -> DataFrame:
    ingest.load_exports(ctx.warehouse, ctx.exports, layout)
    return ctx.warehouse.source(layout).drop("txn_seq")


def _merge_exports(ctx: Context, layout: Layout) -> DataFrame:
    import_table = partial(
        ingest.adopt_table, ctx.warehouse, ctx.read(layout.table), layout
    )
    validate = partial(ingest.validate_exports, ctx.warehouse, ctx.exports, layout)
    _, exports = run_concurrently(ctx.spark, [import_table, validate])
    ingest.write_exports(ctx.warehouse, exports, WriteMode.MERGE)
    return ctx.warehouse.source(layout).selectExpr("folder_id", *layout.names())
