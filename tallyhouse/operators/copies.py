"""Represents identical rows as a single row with a count in the `copies` column.

An order with n identical wallet credits is collected n * n times. Counting those rows instead of
materializing them keeps every report that only sums them linear in n.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, least, lit

COPIES_COLUMN = "copies"
# Rows with more copies than this are split into chunks that are exploded by different tasks.
_COPIES_PER_CHUNK = 1024


def with_default_copies(df: DataFrame) -> DataFrame:
    """Add a `copies` column set to 1 if the DataFrame does not have one."""
    return (
        df
        if COPIES_COLUMN in df.columns
        else df.selectExpr("*", f"1L AS {COPIES_COLUMN}")
    )


def explode_copies(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Expand each row into one row per copy, for row-level output.

    If any row has a large count, the work is repartitioned across all tasks. For that check, `like`
    can supply a DataFrame that has the same counts as `df` but is cheaper to scan.
    """
    if (
        not (df if like is None else like)
        .filter(col(COPIES_COLUMN) > _COPIES_PER_CHUNK)
        .isEmpty()
    ):
        remaining = expr(f"explode(sequence({COPIES_COLUMN}, 1, -{_COPIES_PER_CHUNK}))")
        df = df.withColumn(COPIES_COLUMN, remaining).withColumn(
            COPIES_COLUMN, least(COPIES_COLUMN, lit(_COPIES_PER_CHUNK))
        )
        df = df.repartition(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
    return df.withColumn(
        COPIES_COLUMN, expr(f"explode(sequence(1, {COPIES_COLUMN}))")
    ).drop(COPIES_COLUMN)


def weight_by_copies(df: DataFrame, amount_columns: Iterable[str]) -> DataFrame:
    """Multiply each amount column by the row's `copies` so that it can be summed directly."""
    return with_default_copies(df).withColumns(
        {name: expr(weighted_amount_sql(name)) for name in amount_columns}
    )


def weighted_amount_sql(amount: str) -> str:
    """Return a SQL expression for the amount multiplied by the row's `copies`."""
    # Decimal multiplication is slow, and nearly every row has a count of 1.
    return f"if({COPIES_COLUMN} = 1, {amount}, {amount} * {COPIES_COLUMN})"


def count_copies(condition: str = "true") -> Column:
    """Return an aggregate that sums `copies` over the rows matching the SQL condition."""
    return expr(f"sum(if({condition}, {COPIES_COLUMN}, 0))")
