"""Small helpers for building expressions."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, expr

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return expr(value) if isinstance(value, str) else value


def flag(condition: str) -> Column:
    """Return 1 if the SQL condition is true, and 0 if it is false or null."""
    return expr(f"if({condition}, 1, 0)")


def with_pushdown_barrier(value: ColumnOrName) -> Column:
    """Wrap an expensive expression in a one-row explode so Spark cannot inline it into filters."""
    return explode(array(as_column(value)))


def sql_text(text: str) -> str:
    """Return the text as a SQL string literal, hex-encoded if it might need escaping."""
    if re.fullmatch(r"[\w .,:()/%-]*", text):
        return f"'{text}'"
    return f"cast(X'{text.encode().hex()}' AS string)"


def string_array(values: Iterable[str]) -> Column:
    return expr(f"cast(array({', '.join(map(sql_text, values))}) AS array<string>)")
