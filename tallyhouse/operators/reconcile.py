"""Reconcile orders, payouts and wallet transactions. Columns are prefixed o_, i_ and w_ by source.

Join keys must match exactly, and each match produces a row: an order with two payouts appears twice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.money import sum_or_null
from tallyhouse.functions.periods import month_of, in_date_range
from tallyhouse.functions.wording import is_order_credit, has_order_number
from tallyhouse.operators.categories import RuleBook
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.keys import KeySet
from tallyhouse.operators.orders import merge_status, order_day
from tallyhouse.operators.skew import HotKeys, skew_full_join, find_hot_keys_by_side
from tallyhouse.operators.stores import with_store_attributes
from tallyhouse.operators.wallet_pivot import pivot_wallet_with_total_check
from tallyhouse.operators.withdrawals import dedupe_withdrawals
from tallyhouse.sources.books import ORDER_NUMBER_FIRST_KEY, ORDER_KEY, Books
from tallyhouse.sources.layouts import (
    INCOME,
    KINDS,
    STORE_ATTRIBUTES,
    WALLET,
    CellFormat,
    Layout,
)

# Maps each journal month column to the timestamp column it is derived from.
MONTH_SOURCE_COLUMNS = {
    "month_order": "o_order_creation_time",
    "month_income": "i_fund_release_date",
    "month_wallet": "w_transaction_date",
}
MONTH_COLUMNS = list(MONTH_SOURCE_COLUMNS)


def get_journal_column_names(layout: Layout, *formats: CellFormat) -> list[str]:
    """Return the prefixed journal names of a source's non-key columns, optionally filtered by format."""
    return [
        f"{layout.kind[0]}_{name}"
        for name in layout.names(*formats)
        if name not in ORDER_KEY
    ]


INCOME_COLUMNS = get_journal_column_names(INCOME)
INCOME_AMOUNT_COLUMNS = get_journal_column_names(INCOME, CellFormat.GROUPED)
INCOME_TEXT_COLUMNS = get_journal_column_names(INCOME, CellFormat.TEXT)
WALLET_COLUMNS = get_journal_column_names(WALLET)

_ORDER_LEADING_COLUMNS = [
    *MONTH_COLUMNS,
    *STORE_ATTRIBUTES,
    "o_order_creation_time",
    *ORDER_KEY,
    "o_order_status",
    "o_total_product_price",
]
ORDER_JOURNAL_COLUMNS = [
    *_ORDER_LEADING_COLUMNS,
    "merge_helper",
    *INCOME_COLUMNS,
    *WALLET_COLUMNS,
    "merge_status",
]


class HotOrders(NamedTuple):
    """Hot order keys in the income and wallet sources.

    Order lines need none because they are aggregated before any join.
    """

    income: HotKeys
    wallet: HotKeys

    @classmethod
    def of(cls, income: DataFrame, wallet: DataFrame) -> "HotOrders":
        return cls(*find_hot_keys_by_side([income, wallet], ORDER_KEY))

    @property
    def either(self) -> HotKeys:
        """Order keys that are hot in either source, and therefore in a journal."""
        return self.income | self.wallet

    @property
    def crowded(self) -> Column | None:
        """Predicate matching the rows of hot orders, or None if there are no hot orders."""
        return self.either.matches if self.either else None


# Supplies the hot orders, so that a caller can compute them once for several journals.
HotOrdersProvider = Callable[[], HotOrders]


@dataclass(frozen=True)
class OrderScope:
    """Input to the order journals: rows of any status that have an order number and are in a date range.

    A journal with a missing source would report every order as unmatched. If a source has no rows
    in scope, it is therefore listed in `empty_sources` and all DataFrames in the scope are empty.
    """

    order_lines: DataFrame
    income: DataFrame
    wallet: DataFrame
    hot: HotOrders
    empty_sources: tuple[str, ...]

    @classmethod
    def of(
        cls,
        books: Books,
        first_day: date,
        last_day: date,
        get_hot_orders: HotOrdersProvider | None = None,
        full_books: Books | None = None,
        candidates: DataFrame | None = None,
    ) -> "OrderScope":
        """Build the scope for a date range.

        If `books` is a subset of `full_books`, the latter determines whether a source is empty.
        Pass the wallet's `stage_duplicate_candidates` result as `candidates` if it is already
        available for this range.
        """

        def filter_to_scope(source_books: Books) -> list[DataFrame]:
            time_cols = (
                "order_creation_time",
                "order_creation_time",
                "transaction_date",
            )
            return [
                df.filter(
                    has_order_number() & in_date_range(time_col, first_day, last_day)
                )
                for df, time_col in zip(source_books, time_cols)
            ]

        sources = filter_to_scope(books)
        get_hot_orders = get_hot_orders or partial(HotOrders.of, *sources[1:])
        actions = [
            get_hot_orders,
            *(
                df.isEmpty
                for df in (filter_to_scope(full_books) if full_books else sources)
            ),
        ]
        hot_orders, *empty_flags = run_concurrently(books.wallet.sparkSession, actions)
        empty_kinds = tuple(
            kind for kind, is_empty in zip(KINDS, empty_flags) if is_empty
        )
        lines, income, wallet = (df.limit(0) if empty_kinds else df for df in sources)
        candidates = (
            None
            if empty_kinds or candidates is None
            else filter_to_scope(books._replace(wallet=candidates))[-1]
        )
        return cls(
            lines,
            income,
            dedupe_withdrawals(wallet, candidates),
            hot_orders,
            empty_kinds,
        )

    def only(self, order_keys: KeySet) -> "OrderScope":
        lines, income, wallet = map(
            order_keys.among, (self.order_lines, self.income, self.wallet)
        )
        return replace(self, order_lines=lines, income=income, wallet=wallet)

    @property
    def orders(self) -> DataFrame:
        return self.order_lines.groupBy(
            *ORDER_KEY,
            _order_day_timestamp(),
            col("order_status").alias("o_order_status"),
        ).agg(sum_or_null("total_product_price").alias("o_total_product_price"))

    @property
    def dates(self) -> DataFrame:
        """Each order's timestamps as they appear in the order journals, computed without a join."""
        return union_by_name(
            [
                self.order_lines.select(*ORDER_KEY, _order_day_timestamp()),
                select_with_journal_names(
                    self.income, ["i_fund_release_date"], ORDER_KEY
                ),
                select_with_journal_names(
                    self.wallet, ["w_transaction_date"], ORDER_KEY
                ),
            ]
        )


def order_journal(scope: OrderScope, stores: DataFrame) -> DataFrame:
    """Join each order to its payouts and wallet credits across all months."""
    income = select_with_journal_names(scope.income, INCOME_COLUMNS, ORDER_KEY)
    credits, wallet_only = split_credits(
        select_with_journal_names(scope.wallet, WALLET_COLUMNS, ORDER_KEY)
    )
    joined = full_join_sources(
        scope.orders, income, credits, ORDER_NUMBER_FIRST_KEY, scope.hot
    )
    journal = with_journal_months(union_by_name([joined, wallet_only]))
    return with_store_attributes(journal, stores, like=scope.dates).selectExpr(
        ORDER_JOURNAL_COLUMNS
    )


def build_wide_order_journal(
    scope: OrderScope, stores: DataFrame, rules: RuleBook
) -> DataFrame:
    """Like `order_journal`, but pivot wallet transactions into columns and fill null amounts with 0."""
    pivoted = pivot_wallet_with_total_check(scope.wallet, rules)
    wallet_columns = [f"w_{name}" for name in pivoted.columns if name not in ORDER_KEY]
    income = select_with_journal_names(scope.income, INCOME_COLUMNS, ORDER_KEY)
    wallet = select_with_journal_names(pivoted, wallet_columns, ORDER_KEY)
    # The pivoted wallet has one row per order, so it has no hot keys.
    hot_orders = scope.hot._replace(wallet=HotKeys(tuple(ORDER_KEY)))
    journal = with_journal_months(
        full_join_sources(
            scope.orders, income, wallet, ORDER_NUMBER_FIRST_KEY, hot_orders
        )
    )
    columns = [
        *_ORDER_LEADING_COLUMNS,
        *INCOME_COLUMNS,
        *wallet_columns,
        "merge_status",
    ]
    return (
        with_store_attributes(journal, stores, like=scope.dates)
        .selectExpr(columns)
        .fillna(0)
    )


def select_with_journal_names(
    df: DataFrame, names: Sequence[str], passthrough: Sequence[str]
) -> DataFrame:
    """Select the `passthrough` columns unchanged, plus source columns aliased to their journal `names`."""
    return df.selectExpr(
        *passthrough, *(f"`{name.partition('_')[2]}` AS `{name}`" for name in names)
    )


def split_credits(wallet: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split wallet transactions into joinable order credits and wallet-only journal rows.

    Fees and corrections keep their own row even when they reference an order. They can never
    match, so they bypass the join, as do the many rows with a placeholder order number.
    """
    is_credit = is_order_credit("w_description")
    is_joinable = is_credit & has_order_number()
    wallet_only_columns = {
        "merge_helper": is_credit.cast("int"),
        "merge_status": lit("WALLET"),
    }
    return wallet.filter(is_joinable), wallet.filter(~is_joinable).withColumns(
        wallet_only_columns
    )


def full_join_sources(
    orders: DataFrame,
    income: DataFrame,
    wallet: DataFrame,
    keys: list[str],
    hot_orders: HotOrders,
) -> DataFrame:
    """Full outer join the three sources, with merge_status listing those present in each row."""
    # Income is by far the widest side. Joining it last shuffles it once instead of twice.
    sides = {"_ordered": orders, "_credited": wallet, "_released": income}
    flagged_sides = [df.withColumn(flag, lit(True)) for flag, df in sides.items()]
    status = merge_status(col("_ordered"), col("_released"), col("_credited"))
    return (
        skew_full_join(
            flagged_sides, keys, [None, hot_orders.wallet, hot_orders.income]
        )
        .withColumns({"merge_helper": lit(1), "merge_status": status})
        .drop(*sides)
    )


def with_journal_months(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            month_col: month_of(time_col)
            for month_col, time_col in MONTH_SOURCE_COLUMNS.items()
        }
    )


def _order_day_timestamp() -> Column:
    return order_day().cast("timestamp_ntz").alias("o_order_creation_time")
