"""Merge dry runs: compute the effects of a merge without writing to any table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, to_json, upper, when, xxhash64

from tallyhouse.functions.money import total, sum_columns
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.keys import KeySet
from tallyhouse.sources.layouts import Layout
from tallyhouse.sources.scratch import stage

_ROW_COUNT_COLUMNS = ["rows_deleted", "rows_added"]


def compute_merge_effects(
    existing: DataFrame, incoming: DataFrame, layout: Layout
) -> DataFrame:
    """Return deleted and added row counts and the net amount change per store, month and effect.

    The effect for a merge key is 'new' if it has no existing rows, 'same' if its row count and all
    column values are unchanged, and 'changed' otherwise. Rows with a null key column are 'unkeyed'
    and replace nothing. The comparison ignores a row's position in its export or ledger.
    """
    key = layout.merge_key
    month = layout.month
    amount = layout.control_amount
    content = struct(
        "folder_id", *(name for name in layout.names() if name != "row_index")
    )
    checksum = xxhash64(to_json(content)).cast("decimal(20,0)").alias("checksum")
    columns = [*key, layout.dated_by, month, amount, checksum]
    incoming = stage(incoming.select(columns), "arriving-keys")
    replaced = KeySet.ignoring_case(incoming, key, layout.dated_by).among(
        existing.select(columns)
    )
    has_null_key_sql = " OR ".join(
        f"{name} IS NULL" for name in [*key, layout.dated_by]
    )
    key_stats = (
        union_by_name(
            [
                incoming.selectExpr("*", "1 AS sign"),
                replaced.selectExpr("*", "-1 AS sign"),
            ]
        )
        .groupBy(*map(upper, key), col(layout.dated_by).cast("date"), month)
        .agg(
            expr("min(folder_id) FILTER (WHERE sign > 0) AS folder_id"),
            expr(f"bool_or({has_null_key_sql}) AS unkeyed"),
            expr("count_if(sign < 0) AS rows_deleted"),
            expr("count_if(sign > 0) AS rows_added"),
            expr("sum(sign * checksum) = 0 AS alike"),
            total(f"sign * {amount}").alias("amount_change"),
        )
    )
    effect = (
        when(col("unkeyed"), "unkeyed")
        .when(col("rows_deleted") == 0, "new")
        .when(expr("rows_deleted = rows_added AND alike"), "same")
        .otherwise("changed")
    )
    return (
        key_stats.withColumns(
            {"kind": lit(layout.kind), "month": col(month), "effect": effect}
        )
        .groupBy("kind", "folder_id", "month", "effect")
        .agg(
            *(F.sum(name).alias(name) for name in _ROW_COUNT_COLUMNS),
            *sum_columns(["amount_change"]),
        )
    )
