"""Helpers for combining DataFrames."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import TOTAL_TYPE


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate_metrics(
    keys_df: DataFrame,
    metric_dfs: Sequence[DataFrame],
    count_columns: Sequence[str],
    amount_columns: Sequence[str],
) -> DataFrame:
    """Sum the count and amount columns of `metric_dfs` per key in `keys_df`, defaulting to 0."""
    zeros = [f"0L AS {name}" for name in count_columns]
    zeros += [f"cast(0 AS {TOTAL_TYPE}) AS {name}" for name in amount_columns]
    return (
        union_by_name([keys_df.selectExpr("*", *zeros), *metric_dfs])
        .groupBy(keys_df.columns)
        .agg(*(F.sum(name).alias(name) for name in (*count_columns, *amount_columns)))
        .join(keys_df, keys_df.columns, "left_semi")
    )
