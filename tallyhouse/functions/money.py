"""Expressions for monetary amounts, which are always decimals so totals do not depend on row order.

Arguments are column names or SQL expressions. Journals have dozens of amount columns, and passing
each expression to Spark as a single SQL string makes their plans several times faster to build.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_divide, when

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"


def coalesce_zero(value: str) -> Column:
    return expr(f"coalesce({value}, 0)")


def total(amount: str, where: str | None = None) -> Column:
    """Sum the amounts in rows matching `where`, returning 0 if there are none."""
    sum_sql = (
        f"sum({amount})" if where is None else f"sum({amount}) FILTER (WHERE {where})"
    )
    return expr(f"cast(coalesce({sum_sql}, 0) AS {TOTAL_TYPE})")


def sum_or_null(amount: str) -> Column:
    """Sum the amounts across rows, returning null if there are no non-null values."""
    return expr(f"cast(sum({amount}) AS {TOTAL_TYPE})")


def sum_columns(column_names: Iterable[str]) -> list[Column]:
    """Return a `total` aggregate for each column, aliased to the column's name."""
    return [total(name).alias(name) for name in column_names]


def row_sum_sql(column_names: Iterable[str]) -> str:
    """Return SQL for the row-wise sum of the given columns, treating nulls as 0."""
    return f"({' + '.join(f'coalesce(`{name}`, 0)' for name in column_names)})"


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two values without ever returning infinity or NaN.

    0/0 returns 0. Any other division by 0, or input that is not a finite number, returns null.
    """
    dividend, divisor = (
        _finite_or_null(expr(value).try_cast("double"))
        for value in (numerator, denominator)
    )
    return when((dividend == 0) & (divisor == 0), 0.0).otherwise(
        _finite_or_null(try_divide(dividend, divisor))
    )


def _finite_or_null(value: Column) -> Column:
    # Spark sorts NaN above infinity, so one comparison rules out both.
    return when(F.abs(value) < float("inf"), value)
