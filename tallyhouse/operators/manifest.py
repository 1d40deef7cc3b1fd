"""Finds the loadable files under raw/KIND/FOLDER_ID/NAME and ranks them by recency."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    lit,
    when,
)

from tallyhouse.functions.columns import string_array
from tallyhouse.functions.money import coalesce_zero
from tallyhouse.operators.ordered import OrderedGroups, row_number
from tallyhouse.operators.skew import find_hot_keys, lookup_join
from tallyhouse.operators.stores import explode_per_store
from tallyhouse.sources.file_tree import with_file_size
from tallyhouse.sources.layouts import KINDS

EXPORT_ROOT = "raw"
EXPORT_FOLDER_KEY = ["folder_id", "kind"]
MANIFEST_COLUMNS = [
    "file_path",
    "kind",
    "folder_id",
    "file_name",
    "modified_at",
    "size_bytes",
]

_LOADABLE_NAME_PATTERN = r"(?s)\A[^.].*\.(xlsx|csv|xls)\z"


def with_path_parts(files: DataFrame) -> DataFrame:
    """Parse file_path into root, kind, folder_id, file_name and the subfolder depth."""
    return files.selectExpr("*", "split(file_path, '/') AS _parts").selectExpr(
        "* EXCEPT (_parts)",
        "get(_parts, 0) AS root",
        "if(size(_parts) > 2, _parts[1], NULL) AS kind",
        "if(size(_parts) > 3, _parts[2], NULL) AS folder_id",
        "element_at(_parts, -1) AS file_name",
        "size(_parts) - 4 AS subfolders",
    )


def filter_by_kind(files: DataFrame, kind: str) -> DataFrame:
    return files.filter(col("file_path").startswith(f"{EXPORT_ROOT}/{kind}/"))


def list_store_folders(stores: DataFrame) -> DataFrame:
    """Return the folder_path of each export kind for every store whose id is a valid folder name."""
    valid_stores = stores.filter(~col("folder_id").rlike(r"\A\.{0,2}\z|[/\x00]"))
    path = concat_ws("/", lit(EXPORT_ROOT), "kind", "folder_id").alias("folder_path")
    return valid_stores.withColumn("kind", explode(string_array(KINDS))).select(path)


def filter_loadable_exports(files: DataFrame) -> DataFrame:
    """Return metadata, without content, for files with a valid export path and name."""
    loadable = with_path_parts(with_file_size(files)).filter(
        _path_rejection_reason().isNull()
    )
    return loadable.select(MANIFEST_COLUMNS)


def ignored_files(
    files: DataFrame, stores: DataFrame, files_per_folder: int | None
) -> DataFrame:
    """Return the files a load would skip, with the reason, given an optional per-folder limit."""
    known_stores = stores.select("folder_id", lit(True).alias("known"))
    reason = coalesce(
        _path_rejection_reason(), when(col("known").isNull(), "unknown_store")
    )
    columns = ["file_path", "kind", "folder_id", "modified_at"]
    unloadable = (
        lookup_join(with_path_parts(files), known_stores, ["folder_id"], "left")
        .select(*columns, reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )
    if files_per_folder is None:
        return unloadable
    over_limit = export_manifest(files, stores).filter(
        col("recency") > files_per_folder
    )
    return unloadable.union(over_limit.select(*columns, lit("beyond_limit")))


def export_manifest(files: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the exports of configured stores, ranked by recency per folder (1 is the newest)."""
    hot_keys = find_hot_keys(with_path_parts(files), EXPORT_FOLDER_KEY)
    folders = OrderedGroups.of(
        filter_loadable_exports(files), EXPORT_FOLDER_KEY, _newest_first(), hot_keys
    )
    ranked = folders.scan(recency=row_number()).rows
    configured = lookup_join(
        ranked, stores, ["folder_id"], "left_semi", with_path_parts(files)
    )
    return configured.select(*MANIFEST_COLUMNS, col("recency").cast("int"))


def select_newest_exports(exports: DataFrame, count: int) -> DataFrame:
    """Return the newest `count` files per folder.

    Spark applies the limit to each input partition before the shuffle.
    """
    rank = F.row_number().over(
        Window.partitionBy(EXPORT_FOLDER_KEY).orderBy(_newest_first())
    )
    return exports.withColumn("_rank", rank).filter(col("_rank") <= count).drop("_rank")


def latest_exports(files: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the file count and the newest file, if any, per store and kind."""
    exports = filter_loadable_exports(files)
    counts = exports.groupBy(EXPORT_FOLDER_KEY).count()
    newest = select_newest_exports(exports, 1)
    return (
        explode_per_store(stores, "kind", KINDS)
        .join(counts, EXPORT_FOLDER_KEY, "left")
        .join(newest, EXPORT_FOLDER_KEY, "left")
        .select(
            *EXPORT_FOLDER_KEY,
            coalesce_zero("count").alias("file_count"),
            "file_path",
            "modified_at",
        )
    )


def _newest_first() -> list[Column]:
    return [desc("modified_at"), asc("file_path")]


def _path_rejection_reason() -> Column:
    file_name = col("file_name")
    return (
        when((col("root") != EXPORT_ROOT) | (col("subfolders") < 0), "outside_tree")
        .when(~col("kind").isin(*KINDS), "unknown_kind")
        .when(col("subfolders") > 0, "subfolder")
        .when(file_name.startswith("."), "hidden")
        .when(~file_name.rlike(_LOADABLE_NAME_PATTERN), "file_type")
    )
