"""Builds the monthly journal by reconciling each store-month independently, as of month end."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, when

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.columns import flag
from tallyhouse.functions.periods import month_date_bounds, month_of, in_date_range
from tallyhouse.functions.wording import has_order_number
from tallyhouse.operators import reconcile
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.orders import SALE_COLUMNS, order_totals, filter_valid_lines
from tallyhouse.operators.reconcile import (
    INCOME_COLUMNS,
    WALLET_COLUMNS,
    HotOrders,
    select_with_journal_names,
)
from tallyhouse.operators.skew import sum_known_sizes, lookup_join, salted_join
from tallyhouse.operators.stores import explode_per_store
from tallyhouse.operators.withdrawals import flag_withdrawn_movements
from tallyhouse.sources.books import (
    ORDER_NUMBER_FIRST_KEY,
    ORDER_KEY,
    PERIOD_KEY,
    Books,
)
from tallyhouse.sources.layouts import KINDS, LAYOUTS, STORE_ATTRIBUTES
from tallyhouse.sources.scratch import stage

WALLET_FLAGS = [
    "wp_has_been_withdrawn",
    "wp_this_month_order",
    "wp_described_as_income",
]
# Flags for turnover, settled and receivable rows, respectively.
SHEET_FLAGS = ["sheet_omset", "sheet_wp", "sheet_piutang"]

MONTHLY_JOURNAL_COLUMNS = [
    *reconcile.MONTH_COLUMNS,
    "report_month",
    *STORE_ATTRIBUTES,
    "o_order_creation_time",
    *ORDER_KEY,
    "o_total_product_price",
    "merge_helper",
    *INCOME_COLUMNS,
    *WALLET_COLUMNS,
    *WALLET_FLAGS,
    "merge_status",
    *SHEET_FLAGS,
]

ORDER_MONTH_KEY = [*ORDER_NUMBER_FIRST_KEY, "report_month"]
_COUNT_COLUMNS = {kind: f"{kind}_count" for kind in KINDS}


class MonthlyJournal(NamedTuple):
    """Journal rows, plus every requested store-month with `complete` and `missing_sources`.

    `size` is the size of the source data, in bytes.
    """

    rows: DataFrame
    periods: DataFrame
    hot: HotOrders
    size: int = 0


def build_store_months(stores: DataFrame, months: Sequence[str]) -> DataFrame:
    return explode_per_store(stores, "report_month", months)


def month_scope(books: Books, months: Sequence[str]) -> Books:
    """Filter each source to the rows in scope for these months' journals and add report_month.

    A payout is included only if its order is from the same month. Later payouts are carried
    forward. The month filter prunes partitions, and the timestamp filter prunes row groups.
    """
    eligible_sources = (
        filter_valid_lines(books.order_lines),
        books.income.filter(has_order_number()).filter("month_order = month_income"),
        books.wallet,
    )
    first_day, last_day = month_date_bounds(months)
    return Books(
        *(
            df.filter(in_date_range(layout.dated_by, first_day, last_day))
            .filter(col(layout.month).isin(*months))
            .selectExpr("*", f"{layout.month} AS report_month")
            for df, layout in zip(eligible_sources, LAYOUTS)
        )
    )


def stage_scope(scope: Books) -> Books:
    """Materialize a scope filtered from a much larger input, since a journal reads it repeatedly."""
    projected = scope._replace(
        order_lines=scope.order_lines.select(*SALE_COLUMNS, "report_month")
    )
    staging_tasks = [partial(stage, df, "month-scope") for df in projected]
    return Books(*run_concurrently(scope.wallet.sparkSession, staging_tasks))


def source_completeness(scope: Books, periods: DataFrame) -> DataFrame:
    """Count the orders, payouts and wallet movements per period, and list any missing sources."""
    return _count_sources(
        [_build_journal_orders(scope), scope.income, scope.wallet], periods
    )


def monthly_journal(
    scope: Books,
    periods: DataFrame,
    hot_orders_provider: reconcile.HotOrdersProvider | None = None,
    rivals: DataFrame | None = None,
) -> MonthlyJournal:
    """Reconcile the store-months that have rows in all three sources.

    If the output of `stage_duplicate_candidates` is already available, pass its rows for this
    scope as `rivals`.
    """
    setup_tasks = [
        partial(_check_period_completeness, scope, periods),
        partial(_flag_wallet_movements, scope, rivals),
        hot_orders_provider
        or partial(HotOrders.of, scope.income, scope.wallet.filter(has_order_number())),
    ]
    periods, wallet, hot_orders = run_concurrently(periods.sparkSession, setup_tasks)
    complete_periods = periods.filter("complete").select(*PERIOD_KEY, *STORE_ATTRIBUTES)
    source_keys = union_by_name([df.select(PERIOD_KEY) for df in scope])
    journal_df = lookup_join(
        _reconcile_sources(scope, wallet, hot_orders),
        complete_periods,
        PERIOD_KEY,
        like=source_keys,
    )
    journal_df = journal_df.selectExpr(MONTHLY_JOURNAL_COLUMNS)
    return MonthlyJournal(journal_df, periods, hot_orders, sum_known_sizes(*scope))


def _check_period_completeness(scope: Books, periods: DataFrame) -> DataFrame:
    """Like `source_completeness`, but omit the counts to avoid shuffling the orders."""
    return stage(
        _count_sources(scope, periods).drop(*_COUNT_COLUMNS.values()), "periods"
    )


def _flag_wallet_movements(scope: Books, rivals: DataFrame | None) -> DataFrame:
    passthrough_cols = [*ORDER_MONTH_KEY, "wp_has_been_withdrawn"]
    flagged = flag_withdrawn_movements(scope.wallet, rivals)
    return stage(
        select_with_journal_names(flagged, WALLET_COLUMNS, passthrough_cols),
        "flagged-wallet",
    )


def _reconcile_sources(
    scope: Books, wallet: DataFrame, hot_orders: HotOrders
) -> DataFrame:
    """Join the three sources within each store-month and add the settlement flags."""
    orders = _build_journal_orders(scope)
    income = select_with_journal_names(scope.income, INCOME_COLUMNS, ORDER_MONTH_KEY)
    credits, other_movements = reconcile.split_credits(wallet)
    joined = reconcile.full_join_sources(
        orders, income, credits, ORDER_MONTH_KEY, hot_orders
    )
    # Fees and corrections remain separate rows, flagged if their order is from the same month.
    order_keys = orders.selectExpr(*ORDER_MONTH_KEY, "true AS _known_order").distinct()
    fees = salted_join(
        other_movements.filter(has_order_number()),
        order_keys,
        ORDER_MONTH_KEY,
        "left",
        hot_orders.wallet,
    )
    reconciled = union_by_name(
        [joined, fees, other_movements.filter(~has_order_number())]
    )
    return _with_settlement_flags(reconcile.with_journal_months(reconciled))


def _with_settlement_flags(df: DataFrame) -> DataFrame:
    """Add the turnover, settled and receivable flags to reconciled rows.

    An order is settled once its credit has been withdrawn, or when it was refunded in full. Nulls
    from a missing join side count as not settled, so an unpaid order is flagged as receivable.
    """
    has_order = "o_order_creation_time IS NOT NULL"
    is_settled = "(wp_has_been_withdrawn = 1 OR i_total_income = 0)"
    in_wallet = col("wp_has_been_withdrawn").isNotNull()
    return df.withColumns(
        {
            "wp_this_month_order": when(
                in_wallet, flag(f"{has_order} OR _known_order")
            ),
            "wp_described_as_income": when(in_wallet, col("merge_helper")),
            "sheet_omset": flag(has_order),
            "sheet_wp": flag(f"{has_order} AND {is_settled}"),
            "sheet_piutang": flag(f"merge_helper = 1 AND {is_settled} IS NOT TRUE"),
        }
    )


def _build_journal_orders(scope: Books) -> DataFrame:
    return order_totals(scope.order_lines).select(
        *ORDER_KEY,
        month_of("order_day").alias("report_month"),
        col("order_day").cast("timestamp_ntz").alias("o_order_creation_time"),
        col("total_product_price").alias("o_total_product_price"),
    )


def _count_sources(sources: Sequence[DataFrame], periods: DataFrame) -> DataFrame:
    tagged = [
        df.selectExpr(*PERIOD_KEY, f"'{kind}' AS kind")
        for df, kind in zip(sources, KINDS)
    ]
    counts = [
        expr(f"count_if(kind = '{kind}') AS {name}")
        for kind, name in _COUNT_COLUMNS.items()
    ]
    empty_kinds = [
        expr(f"if({name} = 0, '{kind}', NULL)") for kind, name in _COUNT_COLUMNS.items()
    ]
    missing_sources = concat_ws(",", *empty_kinds)
    return (
        periods.join(
            union_by_name(tagged).groupBy(PERIOD_KEY).agg(*counts), PERIOD_KEY, "left"
        )
        .fillna(0, list(_COUNT_COLUMNS.values()))
        .withColumns(
            {"complete": missing_sources == "", "missing_sources": missing_sources}
        )
    )
