"""Test that a run of all posting rules reuses intermediate results without changing its output."""

from datetime import date, datetime
from decimal import Decimal
from unittest.mock import patch

from tallyhouse.operators import withdrawals
from tallyhouse.operators.bookkeeping import FullBookkeeping, get_prunable_columns
from tallyhouse.operators.withdrawals import (
    dedupe_withdrawals,
    stage_duplicate_candidates,
)
from tallyhouse.plans import accounting
from tallyhouse.plans.context import Context
from tallyhouse.settings import Calendar
from tests.support.plans import recorded_scans
from tests.support.tables import (
    assert_same_rows,
    run_sql_definition,
    make_input_df,
    collect_rows,
)


def test_report_finds_duplicate_withdrawals_once(spark, tangled):
    with recorded_scans() as scans:
        report_df = accounting.journal_report(spark, tangled)
    assert sum("wallet_ledger" in path for path in scans) <= 9
    assert_same_rows(report_df, run_sql_definition("journal_report", tangled))


def test_export_finds_duplicate_withdrawals_once_with_hot_keys_and_no_broadcast(
    outgrown, tangled
):
    with patch.object(
        withdrawals, "lookup_join", wraps=withdrawals.lookup_join
    ) as lookup_spy:
        exported_df = accounting.dashboard_export(outgrown, tangled)
    assert lookup_spy.call_count == 1
    assert_same_rows(exported_df, run_sql_definition("journal_dashboard", tangled))


def test_staged_candidates_dedupe_filtered_ledger_with_nulls_and_duplicates(spark):
    columns = ["txn_seq", "folder_id", "transaction_date", "transaction_type", "amount"]
    noon = datetime(2024, 3, 1, 12)
    amount = Decimal(-5)
    entries = [
        (1, "S", noon, None, amount),
        (2, "S", noon, "Penarikan Dana", amount),
        (2, "S", noon, "Penarikan Dana", amount),
        (3, None, noon, "Penarikan Dana", None),
        (4, None, noon, "Penarikan Dana", None),
        (5, "S", None, "Penarikan Dana", amount),
        (6, "S", noon, "", None),
    ]
    ledger_df = make_input_df(
        spark, "wallet_ledger", [dict(zip(columns, entry)) for entry in entries]
    )
    candidates_df = stage_duplicate_candidates(ledger_df)
    for predicate, expected_seqs in {
        "true": [1, 3, 6],
        "txn_seq % 2 = 0": [2, 4, 6],
        "false": [],
    }.items():
        deduped_rows = collect_rows(
            dedupe_withdrawals(
                ledger_df.filter(predicate), candidates_df.filter(predicate)
            )
        )
        assert sorted(row["txn_seq"] for row in deduped_rows) == expected_seqs
        assert_same_rows(deduped_rows, dedupe_withdrawals(ledger_df.filter(predicate)))


def test_journals_can_cover_different_date_ranges(spark, tangled):
    calendar = Calendar(
        date(2024, 2, 15), date(2025, 4, 30), ("202401", "202402", "202404")
    )
    baseline = Context(spark, tangled).bookkeeping(calendar, get_prunable_columns([]))
    full = FullBookkeeping.of(baseline)
    assert not full.history.isEmpty()
    assert_same_rows(full.history, baseline.history)
    assert_same_rows(full.order_scope.wallet, baseline.order_scope.wallet)
