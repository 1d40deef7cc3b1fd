"""The three source tables that every journal is built from."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from tallyhouse.functions.epochs import to_utc_ntz
from tallyhouse.functions.periods import month_of
from tallyhouse.sources.layouts import LAYOUTS, CellFormat, Layout

ORDER_KEY = ["folder_id", "order_number"]
# The same key reordered for sort-merge joins. With the store first, most comparisons would tie.
ORDER_NUMBER_FIRST_KEY = ["order_number", "folder_id"]
PERIOD_KEY = ["folder_id", "report_month"]


class Books(NamedTuple):
    """Order lines, released income and the wallet ledger, each with its month columns."""

    order_lines: DataFrame
    income: DataFrame
    wallet: DataFrame

    @classmethod
    def of(
        cls, order_lines: DataFrame, income: DataFrame, wallet: DataFrame
    ) -> "Books":
        return cls(*map(with_months, (order_lines, income, wallet), LAYOUTS))


def conform_to_layout(rows: DataFrame, layout: Layout) -> DataFrame:
    """Cast rows from an external system to the layout's schema.

    Floating-point amounts become decimals, and time-zone-aware timestamps become timestamp_ntz in
    UTC. A ledger without txn_seq is numbered in read order.
    """
    dtypes = dict(rows.dtypes)
    tz_columns = [
        name
        for name in layout.names(CellFormat.TIME)
        if dtypes.get(name) == "timestamp"
    ]
    column_exprs = {name: to_utc_ntz(name) for name in tz_columns}
    if layout.sequenced and "txn_seq" not in dtypes:
        column_exprs["txn_seq"] = monotonically_increasing_id()
    casts = (
        f"cast({name} AS {sql_type}) AS {name}"
        for name, sql_type in layout.types.items()
    )
    return rows.withColumns(column_exprs).selectExpr(*casts)


def with_months(rows: DataFrame, layout: Layout) -> DataFrame:
    """Prepend the layout's missing month columns. Existing ones are kept for partition pruning."""
    existing = rows.columns
    months = [
        month_of(time_col).alias(name)
        for name, time_col in layout.months
        if name not in existing
    ]
    return rows.select(*months, "*") if months else rows
