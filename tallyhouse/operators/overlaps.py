"""Groups order exports that share orders, directly or transitively."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from tallyhouse.functions.wording import has_order_number
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.validation import CheckedExports
from tallyhouse.sources.scratch import stage

_ORDER_DAY_KEY = ["folder_id", "number", "day"]


def find_overlap_groups(exports: CheckedExports) -> DataFrame:
    """Return each accepted file with its overlap group and count of orders shared with other files.

    For each order, edges connect its files only to the one with the smallest path, rather than
    pairwise. The groups are the connected components of the resulting graph.
    """
    file_keys = (
        exports.records()
        .filter(has_order_number() & col("order_creation_time").isNotNull())
        .selectExpr(
            "folder_id", "upper(order_number)", "date(order_creation_time)", "file_path"
        )
        .toDF(*_ORDER_DAY_KEY, "file_path")
    )
    file_keys = stage(file_keys.distinct(), "keys-per-file")
    files_per_key = file_keys.groupBy(_ORDER_DAY_KEY).agg(
        F.min("file_path").alias("first"), count("*").alias("files")
    )
    edges = file_keys.join(
        stage(files_per_key.filter("files > 1"), "shared-keys"), _ORDER_DAY_KEY, "left"
    )
    edges = stage(edges.groupBy("file_path", "first").count(), "file-links")

    components = find_connected_components(edges.select("file_path", "first")).toDF(
        "file_path", "root"
    )
    non_root_counts = components.groupBy(col("root").alias("group_path")).agg(
        count("*").alias("others")
    )
    key_counts = edges.groupBy("file_path").agg(
        expr("sum(count) AS key_count"),
        expr("sum(if(first IS NULL, 0, count)) AS shared_keys"),
    )
    return (
        exports.accepted.join(key_counts, "file_path", "left")
        .join(components, "file_path", "left")
        .withColumn("group_path", coalesce("root", "file_path"))
        .join(non_root_counts, "group_path", "left")
        .selectExpr(
            "file_path",
            "group_path",
            "1 + coalesce(others, 0) AS group_files",
            "coalesce(key_count, 0) AS key_count",
            "coalesce(shared_keys, 0) AS shared_keys",
        )
    )
