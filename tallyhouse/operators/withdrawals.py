"""Deduplicate wallet withdrawals and flag the movements they transferred to the bank.

Movements are ordered by transaction_date, then txn_seq. Deduplication identifies withdrawals by
transaction type; all other logic identifies them by description.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    min_by,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import flag
from tallyhouse.functions.money import total
from tallyhouse.functions.wording import WITHDRAWAL_TYPE, is_withdrawal
from tallyhouse.operators.ordered import OrderedGroups, group_max, running_sum
from tallyhouse.operators.skew import find_hot_keys, lookup_join
from tallyhouse.sources.books import with_months
from tallyhouse.sources.layouts import WALLET
from tallyhouse.sources.scratch import stage

LEDGER_ORDER = ["transaction_date", "txn_seq"]
# SQL sort key that orders a store's movements from oldest to newest.
LEDGER_PLACE = f"struct({', '.join(LEDGER_ORDER)})"
WALLET_MONTH = ["folder_id", "month_wallet"]
# SQL expressions: whether a row has the withdrawal type, and the hash of its deduplication key.
_BY_TYPE = f"transaction_type <=> '{WITHDRAWAL_TYPE}'"
_MARK = "xxhash64(folder_id, date(transaction_date), amount) AS mark"


def dated(wallet: DataFrame) -> DataFrame:
    return wallet.filter("transaction_date IS NOT NULL")


def stage_duplicate_candidates(wallet: DataFrame) -> DataFrame:
    """Materialize the withdrawals and the few rows that share their deduplication key hash.

    This takes two scans. Callers that deduplicate several subsets of one ledger should compute the
    candidates once and apply the same filters to them as to the ledger.
    """
    hashed = dated(wallet).selectExpr("*", _MARK)
    withdrawal_hashes = stage(
        hashed.filter(_BY_TYPE).select("mark").distinct(), "withdrawal-marks"
    )
    return stage(
        lookup_join(hashed, withdrawal_hashes, ["mark"], "left_semi").drop("mark"),
        "rivals",
    )


def dedupe_withdrawals(
    wallet: DataFrame, candidates: DataFrame | None = None
) -> DataFrame:
    """Drop undated rows and withdrawals that duplicate an earlier row's store, day and amount.

    Uses an aggregation instead of a window so that duplicates are combined before the shuffle and
    only withdrawals are shuffled as full rows. The aggregation requires a sort, so its input is
    limited to rows that share a key hash with a withdrawal. Pass those rows as `candidates` if
    they are already computed.
    """
    wallet = dated(wallet)
    dedupe_key = ["folder_id", "day", "amount"]
    keyed_rows = (wallet if candidates is None else candidates).selectExpr(
        "folder_id",
        "date(transaction_date) AS day",
        "amount",
        f"{LEDGER_PLACE} AS place",
        f"if({_BY_TYPE}, struct(*), NULL) AS withdrawal",
    )
    if candidates is None:
        hashed = keyed_rows.withColumn("mark", xxhash64(*dedupe_key))
        withdrawal_hashes = wallet.filter(_BY_TYPE).selectExpr(_MARK)
        keyed_rows = lookup_join(
            hashed, withdrawal_hashes.distinct(), ["mark"], "left_semi"
        )
    withdrawals = (
        keyed_rows.groupBy(dedupe_key)
        .agg(min_by("withdrawal", "place").alias("kept"))
        .filter("kept IS NOT NULL")
        .select("kept.*")
    )
    return wallet.filter(f"NOT {_BY_TYPE}").unionByName(withdrawals)


def flag_withdrawn_movements(
    wallet: DataFrame, candidates: DataFrame | None = None
) -> DataFrame:
    """Deduplicate the movements and add `wp_has_been_withdrawn` as of each movement's month end.

    The month's last withdrawal (`cutoff`) covers all movements up to and including itself. If it
    leaves a positive balance that exactly equals the sum of the immediately preceding movements,
    those remain pending, and `left_from` is the sort key of the oldest one. The backward search
    for that range stops at a null amount.
    """
    wallet = with_months(dated(wallet), WALLET)
    candidates = candidates and with_months(candidates, WALLET)
    before_cutoff = f"{LEDGER_PLACE} < cutoff.place"
    matches_balance = f"{before_cutoff} AND cutoff.balance > 0 AND _sum = cutoff.balance AND _unknown = 0"
    cutoff_struct = expr(f"struct({LEDGER_PLACE} AS place, ending_balance AS balance)")
    newest_first = [desc(name) for name in LEDGER_ORDER]
    hot_keys = find_hot_keys(wallet, WALLET_MONTH)
    monthly_groups = (
        OrderedGroups.of(
            dedupe_withdrawals(wallet, candidates), WALLET_MONTH, newest_first, hot_keys
        )
        .scan(cutoff=group_max(when(is_withdrawal(), cutoff_struct)))
        .scan(
            _sum=running_sum(f"if({before_cutoff}, amount, NULL)"),
            _unknown=running_sum(flag(f"{before_cutoff} AND amount IS NULL")),
        )
        .scan(left_from=group_max(f"if({matches_balance}, {LEDGER_PLACE}, NULL)"))
    )
    in_remaining_balance = f"{before_cutoff} AND {LEDGER_PLACE} >= left_from"
    withdrawn_flag = flag(
        f"{LEDGER_PLACE} <= cutoff.place AND ({in_remaining_balance}) IS NOT TRUE"
    )
    return monthly_groups.rows.withColumn("wp_has_been_withdrawn", withdrawn_flag).drop(
        "_sum", "_unknown"
    )


def withdrawal_cutoffs(flagged: DataFrame) -> DataFrame:
    """Summarize each store-month's last withdrawal and outcome from `flag_withdrawn_movements`."""
    outcome = (
        when(col("cutoff").isNull(), "none")
        .when(col("left_from").isNotNull(), "partial")
        .when(col("cutoff.balance") > 0, "unmatched")
        .otherwise("full")
    )
    return flagged.groupBy(
        *WALLET_MONTH,
        col("cutoff.place.txn_seq").alias("cutoff_txn_seq"),
        col("cutoff.balance").alias("cutoff_balance"),
        outcome.alias("outcome"),
    ).agg(
        expr("count_if(wp_has_been_withdrawn = 1) AS withdrawn_rows"),
        expr("count_if(wp_has_been_withdrawn = 0) AS pending_rows"),
        total("amount", where="wp_has_been_withdrawn = 0").alias("pending_amount"),
    )


def summarize_monthly_activity(wallet: DataFrame) -> DataFrame:
    """Count movements and withdrawals per store and active month, without deduplicating."""
    return (
        with_months(dated(wallet), WALLET)
        .groupBy(WALLET_MONTH)
        .agg(
            count("*").alias("movements"),
            count_if(is_withdrawal()).alias("withdrawals"),
        )
        .withColumn("penarikan_dana_flag", expr("if(withdrawals > 0, 'Yes', 'No')"))
    )
