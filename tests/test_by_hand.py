"""Tests for audit and listing queries on small inputs with nulls, ties, placeholders and boundaries.

All expected results are calculated by hand.
"""

from datetime import date, datetime, timedelta

import pytest

from tallyhouse.operators import controls
from tallyhouse.operators.postings import build_postable_rows
from tallyhouse.operators.previews import compute_merge_effects
from tallyhouse.plans.catalog import build_catalog
from tallyhouse.sources.books import with_months
from tallyhouse.sources.layouts import INCOME, ORDERS
from tests.support.exports import make_export_file, make_store_slots
from tests.support.tables import make_input_df, write_inputs

CREDIT = "Penghasilan dari Pesanan"
WITHDRAWAL = "Penarikan Dana"
JAN, FEB, MAR = (datetime(2024, month, 15) for month in (1, 2, 3))


def make_order_line(number, price=None, time=JAN, status="Selesai", store="A") -> dict:
    order = {"folder_id": store, "order_number": number, "order_creation_time": time}
    return order | {"order_status": status, "total_product_price": price}


def make_payout(number, total=None, time=JAN, placed=JAN, **amounts) -> dict:
    order = {"folder_id": "A", "order_number": number, "order_creation_time": placed}
    return order | {"total_income": total, "fund_release_date": time} | amounts


def make_wallet_movement(
    amount, description=CREDIT, number="-", time=JAN, **overrides
) -> dict:
    entry = {"folder_id": "A", "order_number": number, "transaction_date": time}
    return entry | {"description": description, "amount": amount} | overrides


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(
        query: str, *columns: str, lines=(), income=(), wallet=(), **tables
    ) -> list[tuple]:
        ledger = [row | {"txn_seq": n} for n, row in enumerate(wallet)]
        sources = {
            "order_lines": [*lines],
            "income_released": [*income],
            "wallet_ledger": ledger,
        }
        folder = write_inputs(
            tmp_path / query, store_config=make_store_slots("A"), **sources, **tables
        )
        rows = build_catalog()[query](spark, folder).select(*columns or "*").collect()
        return sorted(rows, key=lambda row: [(value is None, value) for value in row])

    return run_query


def test_exports_are_ranked_by_time_then_path(answer):
    modified_days = {
        "b.csv": 2,
        "_a.xls": 2,
        "c.xlsx": 1,
        ".d.csv": 9,
        "e.CSV": 9,
        "old/f.csv": 9,
    }
    files = [
        make_export_file(f"raw/order/A/{name}", b"x" * day, day)
        for name, day in modified_days.items()
    ]
    files.append(make_export_file("raw/order/a/g.csv", b"", 9))
    manifest = answer(
        "export_manifest", "recency", "file_name", "size_bytes", export_files=files
    )
    assert manifest == [(1, "_a.xls", 2), (2, "b.csv", 2), (3, "c.xlsx", 1)]
    latest = answer(
        "latest_exports", "kind", "file_count", "file_path", export_files=files
    )
    assert latest == [
        ("income", 0, None),
        ("order", 3, "raw/order/A/_a.xls"),
        ("wallet", 0, None),
    ]
    reasons = answer("ignored_files", "reason", export_files=files)
    assert reasons == [("file_type",), ("hidden",), ("subfolder",), ("unknown_store",)]


def test_mirror_sync_matches_on_exact_file_name(answer):
    local = [
        make_export_file(f"raw/order/A/{n}", b"")
        for n in ("both", "binned", "Case", "old/moved")
    ]
    remote = [
        {
            "file_id": n,
            "folder_path": "raw/order/A",
            "file_name": name,
            "trashed": name == "binned",
        }
        for n, name in enumerate(["both", "binned", "case", "case", "moved"])
    ]
    tables = {"export_files": local, "remote_files": remote}
    plan = answer("mirror_sync_plan", "file_name", "direction", **tables)
    assert plan == [("Case", "upload"), ("binned", "upload"), ("case", "download")]
    assert answer("mirror_sync_counts", "uploads", "downloads", **tables) == [(2, 1)]


def test_sheet_cells_are_unpivoted_with_column_headers(answer):
    sheet_cells = [
        (1, 1, ["No.", "", "No."]),
        (1, 2, ["N/A", " ", "", "beyond"]),
        (2, 2, ["headless"]),
    ]
    rows = [
        {"sheet_id": s, "row_no": n, "kind": "order", "cells": cells}
        for s, n, cells in sheet_cells
    ]
    expected = [
        (1, 2, 1, "No.", "N/A"),
        (1, 2, 2, None, " "),
        (1, 2, 4, None, "beyond"),
    ]
    assert answer("sheet_records", sheet_rows=rows) == expected


def test_ledger_is_ordered_by_time_then_txn_seq(answer):
    entries = [
        (7, 20, FEB),
        (10, 10, JAN),
        (5, 16, JAN),
        (None, None, JAN),
        (99, 0, None),
    ]
    wallet = [
        make_wallet_movement(amount, time=time, ending_balance=balance)
        for amount, balance, time in entries
    ]
    statement = answer(
        "ledger_statement", "line_no", "txn_seq", "running_total", wallet=wallet
    )
    assert statement == [(1, 0, 22), (2, 3, 15), (3, 2, 15), (4, 1, 10)]
    assert answer("balance_breaks", wallet=wallet) == [(2, "A", JAN, 1, 16, 15, 1)]


def test_debits_are_allocated_to_credits_in_fifo_order(answer):
    wallet = [
        make_wallet_movement(-4, "iklan"),
        make_wallet_movement(10, number="K1"),
        make_wallet_movement(0),
        make_wallet_movement(None),
        make_wallet_movement(5, number="K2"),
    ]
    wallet += [
        make_wallet_movement(-6, WITHDRAWAL),
        make_wallet_movement(-9, WITHDRAWAL),
    ]
    assert answer("withdrawal_allocation", wallet=wallet) == [
        (1, 0, "A", "K1", 4, False),
        (1, 5, "A", "K1", 6, True),
        (4, 6, "A", "K2", 5, True),
    ]


def test_reports_shadowed_rules_and_uncategorized_descriptions(answer):
    phrases = enumerate(["dana masuk", "masuk ke dana", "unused"], start=1)
    rules = [
        {"rule_no": n, "phrase": phrase, "simple_label": "x"} for n, phrase in phrases
    ]
    wallet = [
        make_wallet_movement(1, "DANA MASUK"),
        make_wallet_movement(2, "masuk ke dana"),
        make_wallet_movement(4, None),
        make_wallet_movement(None, "7"),
    ]
    wallet += [
        make_wallet_movement(8, "Tip  no1", time=FEB),
        make_wallet_movement(16, "tip 22", folder_id="B"),
    ]
    assert answer("rule_coverage", wallet=wallet, wallet_rules=rules) == [
        (1, 1, 1, 2, 2, 3, False),
        (2, 1, 1, 1, 0, 0, True),
        (3, 0, 0, 0, 0, 0, False),
    ]
    uncategorized = answer(
        "uncategorized_descriptions", wallet=wallet, wallet_rules=rules
    )
    assert uncategorized == [("", 1, 1, 0, JAN, JAN), ("tip", 2, 2, 24, JAN, FEB)]


def test_order_with_duplicate_keys_in_every_source(answer):
    sources = {
        "lines": [
            make_order_line("K1", 1),
            make_order_line("K1", 2),
            make_order_line("K1", time=None),
            make_order_line("-"),
            make_order_line("K2", 9),
        ],
        "income": [
            make_payout("K1", 3),
            make_payout("K1", 3),
            make_payout("-"),
            make_payout("-"),
        ],
        "wallet": [
            make_wallet_movement(-1, "fee", "K1"),
            make_wallet_movement(3, number="k1", folder_id="B"),
        ],
    }
    assert answer(
        "order_timeline", "order_number", "step_no", "source", "amount", **sources
    )[:5] == [
        ("K1", 1, "ORDER", 3),
        ("K1", 2, "INCOME", 3),
        ("K1", 3, "INCOME", 3),
        ("K1", 4, "WALLET", -1),
        ("K1", 5, "ORDER", None),
    ]
    assert answer("duplicate_keys", **sources) == [("A", "K1", 2, 2, 0, 4)]
    assert answer("repeated_payouts", **sources) == [("A", "K1", JAN, 3, 2)] * 2
    assert answer("misfiled_orders", **sources) == [("K1", 2, ["A", "B"], 7)]


def test_reconciles_payouts_with_wallet_credits(answer):
    income = [
        make_payout("K1", 5),
        make_payout("K2", 5),
        make_payout("K3", 0),
        make_payout("K5", 5),
        make_payout("-", 5),
    ]
    wallet = [
        make_wallet_movement(4, number="K1"),
        make_wallet_movement(5, "fee", "K2"),
    ]
    wallet += [
        make_wallet_movement(2, number="K4"),
        make_wallet_movement(5, number="K5"),
    ]
    assert answer("payout_mismatches", income=income, wallet=wallet) == [
        ("A", "K1", 5, 4, -1, "amount"),
        ("A", "K2", 5, 0, -5, "no_credit"),
        ("A", "K4", 0, 2, 2, "no_payout"),
    ]


def test_reconciles_payouts_with_orders(answer):
    lines = [
        make_order_line("K1", 10),
        make_order_line("K1"),
        make_order_line("K2", 5, status="BATAL"),
        make_order_line(" k3"),
        make_order_line("K6", 7),
    ]
    lines.append(make_order_line("K4", store="B"))
    prices = {"original_product_price": 9, "total_product_discount": -2}
    income = [make_payout(f"K{n}", n, **prices) for n in range(1, 7)]
    mismatches = answer("order_price_mismatches", lines=lines, income=income)
    assert mismatches == [("A", "K1", 2, 1, 10, 7, -3)]
    orphans = answer(
        "orphan_payouts", "income_total", "reason", lines=lines, income=income
    )
    assert orphans == [
        (2, "invalid_order"),
        (3, "spelling"),
        (4, "other_store"),
        (5, "unknown"),
    ]


def test_receivables_are_aged_as_of_end_of_reporting_day(answer):
    as_of = datetime(2025, 3, 31, 23)
    lines = [
        make_order_line(f"K{age}", age, as_of - timedelta(age))
        for age in (-1, 0, 5, 6, 30, 31, 365, 366)
    ]
    credit_times = {"K5": as_of, "K30": as_of + timedelta(hours=1), "K31": None}
    wallet = [
        make_wallet_movement(1, number=number, time=time)
        for number, time in credit_times.items()
    ]
    income = [make_payout("K6", 0), make_payout("K0", 1)]
    assert answer("receivables_aging", lines=lines, income=income, wallet=wallet) == [
        ("A", "0-30", 2, 30, date(2025, 3, 1)),
        ("A", "31-60", 1, 31, date(2025, 2, 28)),
        ("A", "366+", 1, 366, date(2024, 3, 30)),
        ("A", "91-365", 1, 365, date(2024, 3, 31)),
    ]


def test_fee_ratios_and_outliers(answer):
    fees = enumerate([9, 10, 10, 15, 16, 20])
    price = {"original_product_price": 100}
    income = [
        make_payout(f"K{n}", 50, administration_fee=-fee, **price) for n, fee in fees
    ]
    income.append(make_payout("K9", None, program_fee=-3))
    assert answer("fee_ratios", income=income)[-2:] == [
        ("A", "K5", 100, 20, 50, 0.2, 0.5),
        ("A", "K9", 0, 3, 0, None, 0.0),
    ]
    outliers = answer(
        "fee_rate_outliers", "order_number", "rate_bp", "median_bp", income=income
    )
    assert outliers == [("K4", 1600, 1000), ("K5", 2000, 1000)]


def test_reports_income_total_mismatches_and_unposted_charges(answer):
    income = [
        make_payout("K1", 8, original_product_price=10, premium_fee=-2, compensation=5)
    ]
    income += [
        make_payout("K2", 0, campaign_fee=-1),
        make_payout("-", None, credit_card_fee=0),
    ]
    income.append(make_payout("K3", -4, time=None, premium_fee=-4))
    mismatches = answer(
        "income_footing", "order_number", "component_sum", "difference", income=income
    )
    assert mismatches == [("-", 0, None), ("K2", -1, 1)]
    assert answer("unposted_charges", income=income) == [
        ("A", "202401", 2, -2, 0, -1, 0, -3)
    ]


def test_proceeds_are_prorated_by_line_price_or_split_equally(answer):
    sales = [
        ("K1", 30, "a"),
        ("K1", 10, None),
        ("K2", -1, "a"),
        ("K2", None, None),
        ("K3", 7, "a"),
    ]
    lines = [
        make_order_line(*sale) | {"sku_reference_number": sku, "quantity": 1}
        for *sale, sku in sales
    ]
    income = [make_payout("K1", 32, program_fee=-8), make_payout("K2", 6)]
    assert answer("product_proceeds", lines=lines, income=income) == [
        ("A", "202401", "", 2, 2, 0, 10, 0, 2.0, 11.0),
        ("A", "202401", "a", 3, 3, 0, 36, 7, 6.0, 27.0),
    ]


def test_settlement_cohorts_use_calendar_month_offsets(answer):
    release_dates = [
        datetime(2023, 12, 31),
        datetime(2025, 1, 31),
        datetime(2025, 2, 1),
        None,
    ]
    income = [
        make_payout("K1", 2**n, time) for n, time in enumerate(release_dates)
    ] + [make_payout("-", 99)]
    assert answer("settlement_cohorts", income=income) == [
        ("A", "202401", -1, 1, 1, 1, False),
        ("A", "202401", 12, 1, 2, 3, False),
        ("A", "202401", 13, 1, 4, 7, True),
    ]


def test_skipped_amounts_include_payouts_for_earlier_orders(answer):
    sources = {
        "lines": [
            make_order_line("K1", 10),
            make_order_line("K2", 20, FEB),
            make_order_line("K3", 30, store="B"),
        ],
        "income": [
            make_payout("K0", 1),
            make_payout("K1", 9, FEB),
            make_payout("K2", 18, MAR, FEB),
        ],
        "wallet": [make_wallet_movement(1), make_wallet_movement(9, time=FEB)],
    }
    assert answer("skipped_money", **sources) == [
        ("A", "202402", "empty_source", 20, 9, 9),
        ("A", "202403", "empty_source", 0, 18, 0),
        ("B", "202401", "unknown_store", 30, 0, 0),
    ]


def test_double_posted_payout_does_not_mask_unposted_payout(spark):
    def make_income_df(*rows: dict):
        return with_months(make_input_df(spark, INCOME.table, [*rows]), INCOME)

    first = make_payout("K1", 5)
    second = make_payout("K1", 7, FEB)
    journal_column_names = {
        name: f"i_{name}" for name in ("fund_release_date", "total_income")
    }
    collected_df = make_income_df(first, first).withColumnsRenamed(journal_column_names)
    posted_df = build_postable_rows(
        collected=collected_df.selectExpr("*", "0 AS sheet_wp")
    )
    misposted_df = controls.find_misposted_payouts(
        posted_df, make_income_df(first, second), ["202401", "202402"]
    )
    assert misposted_df.collect() == [
        ("A", "K1", 2, 2, 12, 10, "partly_posted_and_again")
    ]


def test_merge_reports_status_only_update_as_changed(spark):
    existing = [
        make_order_line("K1", 1),
        make_order_line("K2", 2),
        make_order_line("K2", 3),
    ]
    incoming = [
        make_order_line("K1", 1, status="Batal"),
        make_order_line("K2", 3),
        make_order_line("K2", 2),
    ]
    dfs = (
        with_months(make_input_df(spark, ORDERS.table, rows), ORDERS)
        for rows in (existing, incoming)
    )
    effects_df = compute_merge_effects(*dfs, ORDERS).select(
        "effect", "rows_added", "amount_change"
    )
    assert sorted(effects_df.collect()) == [("changed", 1, 0), ("same", 2, 0)]


def test_cash_flow_statement(answer):
    wallet = [
        make_wallet_movement(7, None),
        make_wallet_movement(100, time=FEB, ending_balance=150),
        make_wallet_movement(
            -30, f"{CREDIT}: {WITHDRAWAL}", time=FEB, ending_balance=120
        ),
        make_wallet_movement(
            -30, WITHDRAWAL, time=FEB, ending_balance=90, transaction_type=WITHDRAWAL
        ),
        make_wallet_movement(None, time=FEB),
        make_wallet_movement(-5, "Iklan", time=MAR),
        make_wallet_movement(
            20, "KOMPENSASI KEHILANGAN", time=datetime(2024, 6, 1), ending_balance=139
        ),
        make_wallet_movement(1000, time=None, ending_balance=1),
    ]
    flow_columns = "order_income", "other_in", "other_out", "withdrawals"
    columns = (
        "month_wallet",
        "opening_balance",
        *flow_columns,
        "closing_balance",
        "unexplained",
    )
    assert answer("cash_flow_statement", *columns, wallet=wallet) == [
        ("202401", None, 0, 7, 0, 0, None, None),
        ("202402", None, 100, 0, 0, -30, 120, None),
        ("202403", 120, 0, 0, -5, 0, 120, 5),
        ("202406", 120, 20, 0, 0, 0, 139, -1),
    ]
