"""Wallet ledger queries: withdrawals, running balances and categories."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import categories, ledger, wallet_pivot, withdrawals
from tallyhouse.operators.categories import LABELS, MatchMode
from tallyhouse.plans.context import Context


def dedupe_withdrawals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the movements that have a date, with duplicate withdrawals removed."""
    return withdrawals.dedupe_withdrawals(_read_wallet(spark, folder))


def withdrawal_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each movement had been withdrawn by the end of its month."""
    return withdrawals.flag_withdrawn_movements(_read_wallet(spark, folder)).select(
        "txn_seq",
        *withdrawals.WALLET_MONTH,
        "transaction_date",
        "amount",
        "wp_has_been_withdrawn"
    )


def withdrawal_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store-month's last withdrawal and whether the remaining balance reconciles."""
    return withdrawals.withdrawal_cutoffs(
        withdrawals.flag_withdrawn_movements(_read_wallet(spark, folder))
    )


def wallet_month_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether and how often each store withdrew money in each active month."""
    return withdrawals.summarize_monthly_activity(_read_wallet(spark, folder))


def ledger_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's full wallet history, numbered newest first, with a running total."""
    return ledger.ledger_statement(_read_wallet(spark, folder))


def balance_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find discontinuities in reported balances, which indicate missing or duplicate movements."""
    return ledger.balance_breaks(_read_wallet(spark, folder))


def cash_flow_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Build each store's monthly cash flow statement, including any unexplained balance change."""
    return ledger.cash_flow_statement(_read_wallet(spark, folder))


def withdrawal_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate credits to withdrawals and charges in FIFO order."""
    return ledger.allocate_withdrawals(_read_wallet(spark, folder))


def wallet_taxonomy(spark: SparkSession, folder: str) -> DataFrame:
    """Give each movement the three labels of the first rule whose words are all in its description."""
    labelled = Context(spark, folder).labels.categorize(_read_wallet(spark, folder))
    return labelled.select("txn_seq", "rule_no", *LABELS)


def categorize_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Label each movement using the first rule whose whole phrase occurs in its description."""
    labelled = Context(spark, folder).labels.categorize(
        _read_wallet(spark, folder), match=MatchMode.STRICT
    )
    return labelled.selectExpr("txn_seq", "rule_no", "simple_label AS label")


def rule_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each rule matches and is applied, to reveal unused and shadowed rules."""
    ctx = Context(spark, folder)
    return categories.rule_coverage(ctx.read("wallet_ledger"), ctx.read("wallet_rules"))


def uncategorized_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the descriptions that match no rule, as candidates for new rules."""
    ctx = Context(spark, folder)
    return categories.uncategorized_descriptions(ctx.read("wallet_ledger"), ctx.labels)


def wallet_by_order(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot to one row per order and one column per category. Warn if the total changes."""
    ctx = Context(spark, folder)
    return wallet_pivot.pivot_wallet_with_total_check(
        ctx.read("wallet_ledger"), ctx.labels
    )


def wallet_pivot_dynamic(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot to one row per order and one column per observed category or unmatched description."""
    ctx = Context(spark, folder)
    return wallet_pivot.pivot_wallet_dynamic(ctx.read("wallet_ledger"), ctx.labels)


def pivot_control_total(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's wallet total before and after the per-order pivot."""
    ctx = Context(spark, folder)
    wallet = ctx.read("wallet_ledger")
    return wallet_pivot.compute_control_totals(
        wallet, wallet_pivot.wallet_by_order(wallet, ctx.labels)
    )


def _read_wallet(spark: SparkSession, folder: str) -> DataFrame:
    return Context(spark, folder).read("wallet_ledger")
