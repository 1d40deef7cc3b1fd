"""End-to-end tests for one store over two months, with hand-computed flags and postings."""

from datetime import datetime

import pytest

from tallyhouse.functions.periods import Lookback
from tallyhouse.operators.carry import carry_months
from tallyhouse.operators.categories import CategoryRule, RuleBook
from tallyhouse.operators.monthly import SHEET_FLAGS
from tallyhouse.operators.report import build_dashboard
from tallyhouse.operators.withdrawals import (
    dedupe_withdrawals,
    flag_withdrawn_movements,
)
from tallyhouse.plans.catalog import build_catalog
from tallyhouse.plans.context import Context
from tallyhouse.settings import DEFAULT_CALENDAR
from tallyhouse.sources.scratch import stage
from tests.support.exports import make_store_slots
from tests.support.tables import make_input_df, write_inputs

CREDIT = "Penghasilan dari Pesanan"
ADS = "Isi Ulang Saldo Iklan"
WITHDRAWAL = "Penarikan Dana"
LABELS = RuleBook(
    [
        CategoryRule(1, "isi ulang saldo iklan", "Saldo Iklan"),
        CategoryRule(2, "penarikan dana", "Penarikan Dana"),
        CategoryRule(
            3,
            "penghasilan dari pesanan",
            "Penghasilan Dari Pesanan",
            None,
            "order_income",
        ),
    ]
)

# (order number, order date, line prices, payout date, refunded). The fee is 5%.
ORDERS = [
    ("AA", "01-02", [60000, 40000], "01-08", False),
    ("BB", "01-05", [50000], "01-12", False),
    ("CC", "01-20", [70000], "01-25", False),
    ("DD", "01-28", [30000], "02-02", False),
    ("EE", "01-06", [20000], None, False),
    ("FF", "01-07", [10000], "01-13", True),
    ("GG", "01-29", [15000], "02-04", True),
    ("HH", "02-03", [40000], "02-08", False),
]
# (transaction date, description, amount, ending balance, order number)
LEDGER = [
    ("01-08", CREDIT, 95000, 95000, "AA"),
    ("01-10", ADS, -10000, 85000, "-"),
    ("01-12", CREDIT, 47500, 132500, "BB"),
    ("01-15", WITHDRAWAL, -85000, 47500, "-"),
    ("01-25", CREDIT, 66500, 114000, "CC"),
    ("01-27", ADS, -4000, 110000, "-"),
    ("02-02", CREDIT, 28500, 138500, "DD"),
    ("02-08", CREDIT, 38000, 176500, "HH"),
    ("02-10", WITHDRAWAL, -176500, 0, "-"),
]


def make_date(month_day: str) -> datetime:
    return datetime.fromisoformat(f"2024-{month_day}")


def make_wallet_movements(entries: list[tuple]) -> list[dict]:
    columns = ["description", "amount", "ending_balance", "order_number"]
    return [
        {
            "txn_seq": n,
            "folder_id": "A",
            "transaction_date": make_date(day),
            "transaction_type": values[0],
        }
        | dict(zip(columns, values))
        for n, (day, *values) in enumerate(entries)
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    order_lines, payouts = [], []
    for order_number, order_date, prices, payout_date, is_refunded in ORDERS:
        order = {
            "folder_id": "A",
            "order_number": order_number,
            "order_creation_time": make_date(order_date),
        }
        status, total_price = "Selesai" if payout_date else "Batal", sum(prices)
        order_lines += [
            order | {"order_status": status, "total_product_price": p} for p in prices
        ]
        if payout_date:
            refund, fee = (-total_price, 0) if is_refunded else (0, -total_price // 20)
            amounts = {
                "original_product_price": total_price,
                "total_income": total_price + refund + fee,
            }
            amounts |= {"buyer_refund_amount": refund, "administration_fee": fee}
            payouts.append(
                order | amounts | {"fund_release_date": make_date(payout_date)}
            )
    return write_inputs(
        tmp_path_factory.mktemp("example"),
        order_lines=order_lines,
        income_released=payouts,
        wallet_ledger=make_wallet_movements(LEDGER),
        store_config=make_store_slots("A"),
        wallet_rules=[rule._asdict() for rule in LABELS.rules],
    )


@pytest.fixture(scope="module")
def work(spark, folder):
    return Context(spark, folder).bookkeeping(DEFAULT_CALENDAR)


@pytest.fixture(scope="module")
def lines(work):
    return stage(work.lines(LABELS), "example")


def test_orders_are_flagged_as_sold_settled_or_receivable(work):
    january_df = work.history.filter("report_month = '202401' AND order_number != '-'")
    flags_df = january_df.select("order_number", "merge_status", *SHEET_FLAGS)
    assert sorted(flags_df.collect()) == [
        ("AA", "ORDER,INCOME,WALLET", 1, 1, 0),
        ("BB", "ORDER,INCOME,WALLET", 1, 0, 1),
        ("CC", "ORDER,INCOME,WALLET", 1, 0, 1),
        ("DD", "ORDER", 1, 0, 1),
        ("FF", "ORDER,INCOME", 1, 1, 0),
        ("GG", "ORDER", 1, 0, 1),
    ]


def test_posting_rules_produce_expected_totals(lines):
    totals_df = lines.groupBy("report_month", "sort_index").sum(
        "value_withdrawn", "value_pending"
    )
    assert sorted(totals_df.collect()) == [
        ("202401", 1, 110000, 165000),
        ("202401", 2, -10000, 0),
        ("202401", 6, -5000, 0),
        ("202401", 9, -95000, 0),
        ("202401", 10, 0, -165000),
        ("202402", 1, 40000, 0),
        ("202402", 6, -2000, 0),
        ("202402", 9, -176500, 0),
        ("202402", 11, 30000, 135000),
        ("202402", 12, 0, -15000),
        ("202402", 16, -1500, -6000),
        ("202402", 19, 0, -4000),
    ]


@pytest.mark.parametrize(
    "keep_null_keys, totals", [(False, [95000, 180500]), (True, [0, 0])]
)
def test_dashboard_balances_only_when_null_month_keys_are_kept(
    lines, keep_null_keys, totals
):
    totals_df = (
        build_dashboard(lines, keep_null_keys)
        .groupBy("report_month")
        .sum("value_total")
    )
    assert [total for _, total in sorted(totals_df.collect())] == totals


@pytest.mark.parametrize(
    "amounts, balance, withdrawn",
    [
        ([10, 20, 30], 0, [1, 1, 1]),
        ([10, 20, 30], 50, [1, 0, 0]),
        ([10, 20, 30], 45, [1, 1, 1]),
        ([-5, 5, 30], 30, [1, 1, 0]),
        ([20, None, 30], 50, [1, 1, 1]),
        ([10, 20, 30], None, [1, 1, 1]),
    ],
)
def test_shortest_suffix_summing_to_remaining_balance_is_not_withdrawn(
    spark, amounts, balance, withdrawn
):
    entries = [("01-01", CREDIT, amount) for amount in amounts]
    entries += [("01-01", WITHDRAWAL, -1, balance), ("01-01", CREDIT, 7)]
    flagged_df = flag_withdrawn_movements(
        make_input_df(spark, "wallet_ledger", make_wallet_movements(entries))
    ).orderBy("txn_seq")
    assert [row.wp_has_been_withdrawn for row in flagged_df.collect()] == [
        *withdrawn,
        1,
        0,
    ]


def test_dedupe_drops_withdrawal_after_any_same_day_movement_of_equal_amount(spark):
    entries = [("01-01", WITHDRAWAL, -5), ("01-01", WITHDRAWAL, -5), ("01-01", ADS, -5)]
    entries += [
        ("01-02", ADS, -5),
        ("01-02", WITHDRAWAL, -5),
        ("01-03", WITHDRAWAL, -5),
    ]
    deduped_df = dedupe_withdrawals(
        make_input_df(spark, "wallet_ledger", make_wallet_movements(entries))
    )
    assert sorted(row.txn_seq for row in deduped_df.collect()) == [0, 2, 3, 5]


def test_carry_months_skips_inactive_months_without_ending_streak(spark):
    entries = [
        ("05-01", CREDIT),
        ("06-01", WITHDRAWAL),
        ("07-01", CREDIT),
        ("09-01", CREDIT),
    ]
    period_df = spark.createDataFrame(
        [("A", "202410")], "folder_id string, report_month string"
    )
    months_df = carry_months(
        make_input_df(spark, "wallet_ledger", make_wallet_movements(entries)),
        period_df,
        Lookback(),
    )
    released_months = ["202406", "202407", "202409"]
    assert months_df.collect() == [
        (
            "A",
            "202410",
            released_months[1:],
            "202406",
            [*released_months, "202410"],
            released_months,
        )
    ]


JANUARY_REPORTS = {
    "source_completeness": [(6, 4, 6, True, "")],
    "withdrawal_cutoffs": [(3, 47500, "partial", 3, 3, 110000)],
    "reconciliation_summary": [
        ("ORDER", 2, 45000, 0, 45000, 0, 0),
        ("ORDER,INCOME", 1, 10000, 10000, 0, 0, 0),
        ("ORDER,INCOME,WALLET", 3, 220000, 100000, 120000, 209000, 209000),
        ("WALLET", 3, 0, 0, 0, 0, -99000),
    ],
    "account_hierarchy": [
        ("Biaya Admin", "Expense", 1, -5000),
        ("Penarikan Dana", "Others", 1, -85000),
        ("Pengembalian Dana", "Expense", 1, -10000),
        ("Piutang", "Others", 4, -165000),
        ("Saldo Iklan", "Expense", 1, -10000),
        ("Total Penjualan", "Income", 6, 275000),
    ],
    "monthly_statement": [(-85000, -165000, 0, 0, 275000, -25000, 250000)],
    "dashboard_tie_out": [
        ("Biaya Admin", -5000, -5000, 0, 0),
        ("Penarikan Dana", -85000, 0, 1, -85000),
        ("Pengembalian Dana", -10000, 0, 1, -10000),
        ("Piutang", -165000, -150000, 1, -15000),
        ("Saldo Iklan", -10000, 0, 1, -10000),
        ("Total Penjualan", 275000, 250000, 2, 25000),
    ],
}


@pytest.mark.parametrize("name", JANUARY_REPORTS)
def test_january_report_trailing_columns_match_expected(spark, folder, name):
    expected = JANUARY_REPORTS[name]
    rows = build_catalog()[name](spark, folder).collect()
    assert (
        sorted(row[-len(expected[0]) :] for row in rows if row[1] == "202401")
        == expected
    )


def test_wide_journal_includes_cancelled_orders_and_fills_null_amounts(spark, folder):
    journal_df = build_catalog()["order_journal_wide"](spark, folder)
    result_df = journal_df.select(
        "order_number", "i_total_income", "w_order_income", "merge_status"
    )
    assert sorted(result_df.collect())[3:6] == [
        ("DD", 28500, 28500, "ORDER,INCOME,WALLET"),
        ("EE", 0, 0, "ORDER"),
        ("FF", 0, 0, "ORDER,INCOME"),
    ]
