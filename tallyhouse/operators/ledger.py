"""Per-store wallet ledger: running totals, balance breaks, cash flow and FIFO allocation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lag, last, lit, struct, when

from tallyhouse.functions.money import TOTAL_TYPE, coalesce_zero, total
from tallyhouse.functions.wording import is_order_credit, is_withdrawal
from tallyhouse.operators import ordered
from tallyhouse.operators.ordered import OrderedGroups
from tallyhouse.operators.skew import find_hot_keys
from tallyhouse.operators.withdrawals import (
    LEDGER_ORDER,
    LEDGER_PLACE,
    WALLET_MONTH,
    dated,
    dedupe_withdrawals,
)
from tallyhouse.sources.books import with_months
from tallyhouse.sources.layouts import WALLET

_STORE_KEY = ["folder_id"]


def ledger_statement(wallet: DataFrame) -> DataFrame:
    """Return each dated movement with its line number (newest first) and running total."""
    movements = dated(wallet).select(
        *_STORE_KEY, *LEDGER_ORDER, "description", "amount"
    )
    history = OrderedGroups.of(movements, _STORE_KEY, LEDGER_ORDER).scan(
        from_oldest=ordered.row_number(),
        lines=ordered.group_sum(lit(1)),
        running_total=ordered.running_sum(coalesce_zero("amount")),
    )
    return history.rows.selectExpr(
        "txn_seq",
        "folder_id",
        "lines - from_oldest + 1 AS line_no",
        "transaction_date",
        "description",
        "amount",
        f"cast(running_total AS {TOTAL_TYPE}) AS running_total",
    )


def balance_breaks(wallet: DataFrame) -> DataFrame:
    """Return movements whose reported balance differs from the previous balance plus the amount."""
    movements = dated(wallet).select(
        *_STORE_KEY, *LEDGER_ORDER, "amount", "ending_balance"
    )
    history = OrderedGroups.of(movements, _STORE_KEY, LEDGER_ORDER).scan(
        before=ordered.previous_non_null(struct("txn_seq", "ending_balance"))
    )
    return (
        history.rows.selectExpr(
            "txn_seq",
            "folder_id",
            "transaction_date",
            "before.txn_seq AS previous_txn_seq",
            "ending_balance",
            f"cast(before.ending_balance + amount AS {TOTAL_TYPE}) AS expected_balance",
        )
        .withColumn("gap", expr("ending_balance - expected_balance"))
        .filter("gap != 0")
    )


def cash_flow_statement(wallet: DataFrame) -> DataFrame:
    """Summarize cash flow per store and active month, after deduplicating withdrawals.

    The closing balance is the latest balance reported up to the end of the month, and the opening
    balance is the previous active month's closing balance. `unexplained` is the part of the
    balance change that the month's movements do not account for.
    """
    flow_category = (
        when(is_withdrawal(), "withdrawals")
        .when(is_order_credit(), "order_income")
        .when(col("amount") > 0, "other_in")
        .otherwise("other_out")
    )
    flow_columns = ["order_income", "other_in", "other_out", "withdrawals"]
    latest_balance = f"max_by(ending_balance, {LEDGER_PLACE}) FILTER (WHERE ending_balance IS NOT NULL)"
    monthly_totals = (
        with_months(dedupe_withdrawals(wallet), WALLET)
        .withColumn("flow", flow_category)
        .groupBy(WALLET_MONTH)
        .agg(
            *(total("amount", f"flow = '{name}'").alias(name) for name in flow_columns),
            expr(f"{latest_balance} AS reported"),
        )
    )
    # The window runs over one row per store-month, so high-volume stores do not cause skew.
    store_window = Window.partitionBy(_STORE_KEY).orderBy("month_wallet")
    return (
        monthly_totals.withColumn(
            "closing_balance", last("reported", ignorenulls=True).over(store_window)
        )
        .withColumn("opening_balance", lag("closing_balance").over(store_window))
        .selectExpr(
            *WALLET_MONTH,
            "opening_balance",
            *flow_columns,
            "closing_balance",
            f"closing_balance - opening_balance - {' - '.join(flow_columns)} AS unexplained",
        )
    )


def allocate_withdrawals(wallet: DataFrame) -> DataFrame:
    """Allocate credits to debits in first-in, first-out (FIFO) order.

    Separate running totals turn credits and debits into two sequences of contiguous intervals.
    Every credit-debit overlap starts where one of the two intervals starts, so a single sweep over
    the start offsets, forward-filling the current credit and debit, finds all overlaps without a
    range join.
    """
    hot_keys = find_hot_keys(dated(wallet), _STORE_KEY)
    movements = (
        dedupe_withdrawals(wallet.filter("amount != 0"))
        .withColumn("is_withdrawal", is_withdrawal())
        .select(*_STORE_KEY, *LEDGER_ORDER, "order_number", "amount", "is_withdrawal")
    )
    running_totals = OrderedGroups.of(
        movements, _STORE_KEY, LEDGER_ORDER, hot_keys
    ).scan(
        credited=ordered.running_sum(expr("greatest(amount, 0)")),
        debited=ordered.running_sum(expr("greatest(-amount, 0)")),
    )
    intervals = running_totals.rows.selectExpr(
        "folder_id",
        "txn_seq",
        "if(amount > 0, credited, debited) - abs(amount) AS begins",
        "if(amount > 0, struct(txn_seq, order_number, credited AS ends), NULL) AS own_credit",
        "if(amount < 0, struct(txn_seq, is_withdrawal, debited AS ends), NULL) AS own_debit",
    )
    forward_filled = OrderedGroups.of(
        intervals, _STORE_KEY, ["begins", "txn_seq"], hot_keys
    ).scan(
        credit=ordered.last_non_null("own_credit"),
        debit=ordered.last_non_null("own_debit"),
    )
    return forward_filled.rows.filter(
        "credit.ends > begins AND debit.ends > begins"
    ).selectExpr(
        "credit.txn_seq AS credit_txn_seq",
        "debit.txn_seq AS debit_txn_seq",
        "folder_id",
        "credit.order_number",
        f"cast(least(credit.ends, debit.ends) - begins AS {TOTAL_TYPE}) AS allocated",
        "debit.is_withdrawal",
    )
