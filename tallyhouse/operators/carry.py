"""Carries open items forward from earlier months into the month that settles them.

Each month's journal depends only on that month, so no recursion is needed. A small bridge table of
(report month, earlier wallet month) pairs per store covers all months in one join. Results use the
columns of the input monthly journal, so pruning its columns also reduces the work done here.
All arrays hold months, so their size is bounded by the calendar regardless of store or order size.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, count, explode, expr, lit

from tallyhouse.functions.periods import Lookback, shift_month
from tallyhouse.functions.wording import is_withdrawal, has_order_number
from tallyhouse.operators.copies import COPIES_COLUMN
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.monthly import ORDER_MONTH_KEY, SHEET_FLAGS, WALLET_FLAGS
from tallyhouse.operators.reconcile import (
    INCOME_COLUMNS,
    HotOrders,
    select_with_journal_names,
)
from tallyhouse.operators.skew import skew_left_join, lookup_join, salted_join
from tallyhouse.operators.withdrawals import WALLET_MONTH, summarize_monthly_activity
from tallyhouse.sources.books import ORDER_NUMBER_FIRST_KEY, PERIOD_KEY
from tallyhouse.sources.scratch import stage

# SQL predicate: whether a released movement also settles its payout's sales and fees.
HAS_PAYOUT_SQL = "wp_described_as_income = 1 AND month_income IS NOT NULL"


def carry_months(
    wallet: DataFrame, periods: DataFrame, lookback: Lookback
) -> DataFrame:
    """Return the wallet months whose open items are carried forward into each period.

    The balance accumulates over a streak of active months with no withdrawal. The month before
    the streak (`edge_month`) may also have left a balance.
    """
    activity = (
        summarize_monthly_activity(wallet)
        .groupBy("folder_id")
        .agg(expr("sort_array(collect_list((month_wallet, withdrawals))) AS active"))
    )
    streak_sql = f"""aggregate(
        filter(active, m -> {lookback.covers("m.month_wallet")}),
        cast(array() AS array<string>),
        (streak, m) -> if(m.withdrawals > 0, array(), array_append(streak, m.month_wallet))
    )"""
    return (
        periods.join(activity, "folder_id", "left")
        .selectExpr(*PERIOD_KEY, f"coalesce({streak_sql}, array()) AS streak_months")
        .withColumns(
            {
                "edge_month": shift_month("get(streak_months, 0)", -1),
                "previous_month": shift_month("report_month", -1),
            }
        )
        .selectExpr(
            "* EXCEPT (previous_month)",
            "array_compact(array(edge_month) || streak_months || array(report_month))"
            " AS collect_months",
            "array(coalesce(edge_month, previous_month)) || streak_months AS release_months",
        )
    )


def find_collected_receivables(
    monthly_journal: DataFrame,
    order_journal: DataFrame,
    carry_df: DataFrame,
    hot_orders: HotOrders,
    lookback: Lookback,
) -> DataFrame:
    """Return order journal rows for earlier receivables, in the report months that collect them.

    An order is collected by a wallet credit that is no longer receivable, and inherits its flags.
    A month with any collection also includes orders that were fully refunded, in that month or
    later, without ever reaching the wallet. A row collected several times by identical credits is
    returned once, with the count in `copies`.
    """
    receivables = (
        monthly_journal.filter("sheet_piutang = 1 AND month_order IS NOT NULL")
        .groupBy(ORDER_NUMBER_FIRST_KEY)
        .agg(collect_set("month_order").alias("open_months"))
    )
    was_open = f"exists(open_months, opened -> {lookback.covers('opened')})"
    credit_rows = monthly_journal.filter(
        "wp_described_as_income = 1 AND sheet_piutang = 0"
    )
    # Pre-aggregate credits that match on all relevant columns into one row with a count.
    credits = (
        credit_rows.filter(has_order_number())
        .groupBy(*ORDER_NUMBER_FIRST_KEY, "month_wallet", *WALLET_FLAGS, *SHEET_FLAGS)
        .agg(count("*").alias(COPIES_COLUMN))
        .transform(
            lookup_join,
            _explode_carry_months(carry_df, "collect_months"),
            WALLET_MONTH,
            like=credit_rows,
        )
        .drop("month_wallet")
        .join(receivables, ORDER_NUMBER_FIRST_KEY)
        .filter(was_open)
    )
    # One pass over the order journal handles both cases: credits join to their order's payouts,
    # while receivables, which have no report month yet, join to the order's refunds.
    paid_in_window = lookback.covers_or_is("month_income")
    is_refund = "i_total_income = 0 AND month_wallet IS NULL"
    paid = order_journal.filter("i_fund_release_date IS NOT NULL")
    paid = paid.drop(*set(paid.columns) - set(monthly_journal.columns))
    matched = stage(
        salted_join(
            paid,
            union_by_name([credits, receivables]),
            ORDER_NUMBER_FIRST_KEY,
            "inner",
            hot_orders.either,
        )
        .filter(f"if(report_month IS NULL, {is_refund}, {paid_in_window})")
        .selectExpr(
            *monthly_journal.columns, "edge_month", "open_months", COPIES_COLUMN
        ),
        "receivables",
    )
    settled = matched.filter("report_month IS NOT NULL")
    collection_months = settled.groupBy("folder_id").agg(
        collect_set("report_month").alias("months")
    )
    refunds = (
        lookup_join(
            matched.filter("report_month IS NULL"), collection_months, ["folder_id"]
        )
        .withColumns({"report_month": explode("months"), "sheet_piutang": lit(1)})
        .filter(f"month_income >= report_month AND {was_open}")
    )
    credited_keys = settled.select(ORDER_MONTH_KEY).distinct()
    refunds = salted_join(
        refunds, credited_keys, ORDER_MONTH_KEY, "left_anti", hot_orders.income
    )
    # Credits that reached the wallet in the edge month were collected by that month's withdrawal.
    collected = settled.filter("(month_wallet = edge_month) IS NOT TRUE")
    return union_by_name([collected, refunds.fillna(1, [COPIES_COLUMN])]).selectExpr(
        *monthly_journal.columns, COPIES_COLUMN
    )


def find_released_movements(
    monthly_journal: DataFrame,
    income: DataFrame,
    carry_df: DataFrame,
    hot_orders: HotOrders,
) -> DataFrame:
    """Return pending wallet movements, assigned to the month in which they were withdrawn.

    The original month's journal may lack the payout, so it is looked up again in all of `income`.
    """
    withdrawal_periods = (
        monthly_journal.filter(is_withdrawal("w_description"))
        .select(PERIOD_KEY)
        .distinct()
    )
    bridge = _explode_carry_months(
        carry_df.join(withdrawal_periods, PERIOD_KEY, "left_semi"), "release_months"
    )
    month_columns = ["month_order", "month_income"]
    pending = (
        monthly_journal.filter("wp_has_been_withdrawn = 0")
        .drop("report_month", *month_columns, *INCOME_COLUMNS)
        .transform(lookup_join, bridge, WALLET_MONTH)
    )
    columns = monthly_journal.columns
    income_columns = [name for name in INCOME_COLUMNS if name in columns]
    payouts = select_with_journal_names(
        income, income_columns, [*ORDER_NUMBER_FIRST_KEY, *month_columns]
    )
    return skew_left_join(
        pending, payouts, ORDER_NUMBER_FIRST_KEY, hot_orders.either, hot_orders.income
    ).selectExpr(columns)


def explode_by_basis(released: DataFrame) -> DataFrame:
    """Emit a 'wallet' basis row per released movement, plus an 'income' row if it has a payout."""
    bases = f"if({HAS_PAYOUT_SQL}, array('wallet', 'income'), array('wallet'))"
    return released.selectExpr(f"explode({bases}) AS basis", "*")


def _explode_carry_months(carry_df: DataFrame, months_col: str) -> DataFrame:
    return carry_df.select(
        *PERIOD_KEY, "edge_month", explode(months_col).alias("month_wallet")
    )
