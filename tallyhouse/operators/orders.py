"""Order-level turnover totals and payment timelines."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, concat_ws, count, expr, get, when

from tallyhouse.functions.columns import string_array
from tallyhouse.functions.money import TOTAL_TYPE, sum_or_null
from tallyhouse.functions.wording import CANCELLED_STATUS, has_order_number
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.ordered import OrderedGroups, row_number
from tallyhouse.operators.skew import find_hot_keys_by_side
from tallyhouse.sources.books import ORDER_KEY, Books

SOURCES = ("ORDER", "INCOME", "WALLET")
# The order line columns that `order_totals` reads.
SALE_COLUMNS = [
    *ORDER_KEY,
    "order_status",
    "order_creation_time",
    "total_product_price",
]


def order_day() -> Column:
    return col("order_creation_time").cast("date")


def is_valid_line() -> Column:
    """Check that a line has an order number, a creation time and a status other than cancelled."""
    not_cancelled = (
        f"order_status IS NOT NULL AND upper(order_status) != '{CANCELLED_STATUS}'"
    )
    return has_order_number() & expr(
        f"order_creation_time IS NOT NULL AND {not_cancelled}"
    )


def filter_valid_lines(order_lines: DataFrame) -> DataFrame:
    return order_lines.filter(is_valid_line())


def order_totals(order_lines: DataFrame) -> DataFrame:
    """Aggregate valid order lines into a line count and turnover per order and day."""
    return (
        filter_valid_lines(order_lines)
        .groupBy(*ORDER_KEY, order_day().alias("order_day"))
        .agg(
            count("*").alias("line_count"),
            sum_or_null("total_product_price").alias("total_product_price"),
        )
    )


def merge_status(*presence_flags: Column) -> Column:
    """Return a comma-separated list of the sources whose flag is true, e.g. 'ORDER,WALLET'."""
    return concat_ws(
        ",",
        *(when(is_present, name) for is_present, name in zip(presence_flags, SOURCES)),
    )


def order_timeline(books: Books) -> DataFrame:
    """Return each order's creation, payout and wallet events, numbered chronologically."""
    lines, income, wallet = (df.filter(has_order_number()) for df in books)
    placed_orders = lines.groupBy(*ORDER_KEY, "order_creation_time").agg(
        sum_or_null("total_product_price").alias("turnover")
    )

    def to_events(
        df: DataFrame, source: str, time_col: str, amount_col: str, *extra_cols: str
    ) -> DataFrame:
        return df.selectExpr(
            *ORDER_KEY,
            f"{SOURCES.index(source)} AS source",
            f"{time_col} AS event_time",
            f"cast({amount_col} AS {TOTAL_TYPE}) AS amount",
            *extra_cols,
        )

    events = union_by_name(
        [
            to_events(placed_orders, "ORDER", "order_creation_time", "turnover"),
            to_events(income, "INCOME", "fund_release_date", "total_income"),
            to_events(wallet, "WALLET", "transaction_date", "amount", "description"),
        ]
    )
    hot_keys = reduce(or_, find_hot_keys_by_side([lines, income, wallet], ORDER_KEY))
    sort_order = [
        asc_nulls_last(name)
        for name in ("event_time", "source", "amount", "description")
    ]
    numbered = OrderedGroups.of(events, ORDER_KEY, sort_order, hot_keys).scan(
        step_no=row_number()
    )
    return numbered.rows.select(
        *ORDER_KEY,
        col("step_no").cast("int"),
        get(string_array(SOURCES), "source").alias("source"),
        "event_time",
        "amount",
        "description",
    )
