"""Queries that inspect the store configuration, the export tree and its mirror before ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from tallyhouse.functions import epochs
from tallyhouse.jobs.ingest import plan_mirror_sync
from tallyhouse.jobs.runs import warn_if_any_rows
from tallyhouse.operators import manifest, mirror, stores
from tallyhouse.operators.grids import get_decoded_rows, decode_listed_files
from tallyhouse.plans.context import Context
from tallyhouse.settings import MAX_FILES_PER_FOLDER
from tallyhouse.sources import decoding
from tallyhouse.sources.file_tree import with_file_size
from tallyhouse.sources.scratch import stage


def store_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return the configured stores. Later settings slots override earlier ones."""
    warn_if_any_rows(
        invalid_store_slots(spark, folder).select("slot_no"), "invalid settings slots"
    )
    return Context(spark, folder).stores


def invalid_store_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the settings slots skipped because of malformed JSON, including the raw JSON."""
    return stores.find_invalid_slots(Context(spark, folder).read("store_config"))


def export_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List the loadable exports of every configured store, ranked newest first per folder."""
    ctx = Context(spark, folder)
    return manifest.export_manifest(ctx.read("export_files"), ctx.stores)


def latest_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest export per store and kind, including folders that have none."""
    ctx = Context(spark, folder)
    return manifest.latest_exports(ctx.read("export_files"), ctx.stores)


def ignored_files(
    spark: SparkSession,
    folder: str,
    files_per_folder: int | None = MAX_FILES_PER_FOLDER,
) -> DataFrame:
    """List the files that a load skips because of their location, name or the per-folder limit."""
    ctx = Context(spark, folder)
    return manifest.ignored_files(
        ctx.read("export_files"), ctx.stores, files_per_folder
    )


def mirror_sync_plan(spark: SparkSession, folder: str) -> DataFrame:
    """List the uploads and downloads needed to sync the export tree with its mirror."""
    ctx = Context(spark, folder)
    plan_mirror_sync(ctx.warehouse, ctx.exports, ctx.read("remote_files"))
    return ctx.warehouse.table("mirror_plan").read()


def mirror_sync_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count local files, remote files, uploads and downloads per non-empty export folder."""
    ctx = Context(spark, folder)
    files = ctx.read("export_files")
    remote_files = ctx.read("remote_files")
    comparison = mirror.compare_with_mirror(files, remote_files, ctx.stores)
    return mirror.count_sync_actions(comparison, "folder_path")


def epoch_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Format the mirror's modification times as UTC strings, rejecting epochs of unknown unit."""
    return (
        Context(spark, folder)
        .read("remote_files")
        .select(
            "file_id",
            coalesce(epochs.infer_epoch_unit("modified_epoch"), lit("rejected")).alias(
                "unit"
            ),
            epochs.epoch_to_text("modified_epoch").alias("utc_text"),
        )
    )


def workbook_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every workbook sheet into rows of string cells. Unreadable files are logged."""
    return _decode_files(Context(spark, folder), decoding.WORKBOOK)


def csv_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every CSV export into numbered rows of string cells. Undecodable files are logged."""
    rows = _decode_files(Context(spark, folder), decoding.CSV)
    return rows.select("file_path", "row_no", "cells")


def _decode_files(ctx: Context, extension: str) -> DataFrame:
    files = decoding.filter_by_extension(ctx.read("export_files"), extension)
    listing = stage(
        with_file_size(files).select("file_path", "size_bytes"), "export-listing"
    )
    grid = decode_listed_files(files, listing)
    warn_if_any_rows(
        decoding.get_decode_status(grid).dropna(), "files that cannot be decoded"
    )
    return get_decoded_rows(grid)
