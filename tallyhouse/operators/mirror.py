"""Compares the local export tree with its cloud mirror, by folder and file name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, lit, when

from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.manifest import EXPORT_ROOT, with_path_parts
from tallyhouse.operators.skew import lookup_join
from tallyhouse.operators.stores import explode_per_store
from tallyhouse.sources.layouts import KINDS


def compare_with_mirror(
    files: DataFrame, remote_files: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return one row per configured folder and file name, with its sync direction, if any.

    A file moved into a local subfolder counts as archived: it is neither uploaded, nor downloaded
    again.
    """
    folders = explode_per_store(stores, "kind", KINDS).select(
        concat_ws("/", lit(EXPORT_ROOT), "kind", "folder_id").alias("folder_path")
    )
    local = (
        with_path_parts(files.select("file_path"))
        .filter("subfolders >= 0")
        .selectExpr(
            "concat_ws('/', root, kind, folder_id) folder_path",
            "file_name",
            "subfolders",
        )
    )
    remote = remote_files.filter("NOT trashed").select(
        "folder_path", "file_name", "file_id"
    )
    direction = when(col("local_files") == 0, "download").when(
        (col("remote_files") == 0) & (col("subfolders") == 0), "upload"
    )
    all_files = union_by_name([local, remote])
    return (
        all_files.groupBy("folder_path", "file_name")
        .agg(
            count("subfolders").alias("local_files"),
            count("file_id").alias("remote_files"),
            F.min("subfolders").alias("subfolders"),
        )
        .transform(lookup_join, folders, ["folder_path"], "left_semi", like=all_files)
        .withColumn("direction", direction)
        .drop("subfolders")
    )


def build_sync_plan(comparison: DataFrame) -> DataFrame:
    transfers = comparison.filter("direction IS NOT NULL")
    return transfers.select("folder_path", "file_name", "direction")


def count_sync_actions(comparison: DataFrame, *group_cols: str) -> DataFrame:
    """Count local files, remote files, uploads and downloads."""
    return comparison.groupBy(*group_cols).agg(
        expr("coalesce(sum(local_files), 0) AS local_files"),
        expr("coalesce(sum(remote_files), 0) AS remote_files"),
        expr("count_if(direction = 'upload') AS uploads"),
        expr("count_if(direction = 'download') AS downloads"),
    )
