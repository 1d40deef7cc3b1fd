"""Validation rules for files and pasted sheets. A verdict always applies to the whole export."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from tallyhouse.operators.headers import first_invalid_number_column
from tallyhouse.sources.layouts import Layout

ACCEPTED = "accepted"


class RejectionRule(NamedTuple):
    """A verdict and a SQL expression for the rejection reason, which is null if the export passes."""

    verdict: str
    reason: str


MISSING_COLUMN = RejectionRule(
    "missing_column",
    "if(size(missing) > 0, 'no header ' || array_join(missing, '; '), NULL)",
)
BAD_NUMBER = RejectionRule(
    "bad_number", "bad_cell.name || ' in row ' || string(bad_cell.row_no)"
)


def validate_rows(
    data_rows: DataFrame, export_key: list[str], layout: Layout
) -> DataFrame:
    """Return each export's row count, last row number and first invalid numeric cell, if any."""
    return (
        data_rows.withColumn("name", first_invalid_number_column(layout))
        .groupBy(export_key)
        .agg(
            count("*").alias("data_rows"),
            F.max("row_no").alias("last_row"),
            expr(
                "min(struct(row_no, name)) FILTER (WHERE name IS NOT NULL) AS bad_cell"
            ),
        )
    )


def with_verdict(exports: DataFrame, *rules: RejectionRule) -> DataFrame:
    """Add the verdict and reason of the first rule each export fails, or mark it as accepted."""
    verdicts = [when(expr(reason).isNotNull(), verdict) for verdict, reason in rules]
    return exports.withColumns(
        {
            "verdict": coalesce(*verdicts, lit(ACCEPTED)),
            "reason": coalesce(*(expr(rule.reason) for rule in rules)),
        }
    )


def is_accepted() -> Column:
    return col("verdict") == ACCEPTED
