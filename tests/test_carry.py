"""Edge-case tests for carrying receivables forward, using small inputs."""

from datetime import datetime

import pytest

from tallyhouse.plans import accounting, journals
from tests.support.exports import make_store_slots
from tests.support.tables import assert_same_rows, run_sql_definition, write_inputs

# Orders by store, as (order number, order month, payout month, wallet credit month), where month 1
# is January 2024. An order without a credit was refunded in full.
STORES = {
    "only_refunds": [("R1", 1, 2, None)],
    "late_refund": [
        ("R1", 1, 3, None),
        ("P1", 1, 2, 2),
        ("P2", 2, 3, 3),
        ("P3", 3, 4, 4),
    ],
    "year_old": [("P1", 2, 14, 14), ("P2", 1, 14, 14)],
    "credited_twice": [("P1", 1, 2, 2)],
}


def make_date(month: int, day: int) -> datetime:
    return datetime(2024 + (month - 1) // 12, (month - 1) % 12 + 1, day)


@pytest.fixture(scope="module")
def collected(spark, tmp_path_factory) -> dict[str, list[tuple]]:
    lines, payouts, wallet = [], [], []
    for store, orders in STORES.items():
        # Add an order settled in the same month and a month-end withdrawal so each month has a journal.
        for month in range(1, 15):
            orders = [*orders, (f"M{month}", month, month, month)]
            withdrawal = {
                "description": "Penarikan Dana",
                "transaction_date": make_date(month, 28),
            }
            wallet.append({"folder_id": store} | withdrawal)
        for order_number, order_month, payout_month, credit_month in orders:
            order = {
                "folder_id": store,
                "order_number": order_number,
                "order_status": "Selesai",
            }
            order |= {"order_creation_time": make_date(order_month, 1)}
            order |= {"fund_release_date": make_date(payout_month, 2)}
            lines.append(order)
            payouts.append(order | {"total_income": 10 if credit_month else 0})
            if credit_month:
                credit = order | {"description": "Penghasilan dari Pesanan"}
                credit_count = 2 if store == "credited_twice" else 1
                wallet += [
                    credit | {"transaction_date": make_date(credit_month, 3)}
                ] * credit_count
    folder = write_inputs(
        tmp_path_factory.mktemp("carry"),
        order_lines=lines,
        income_released=payouts,
        wallet_ledger=[row | {"txn_seq": n} for n, row in enumerate(wallet)],
        store_config=make_store_slots(*STORES),
    )
    rows = journals.collected_receivables(spark, folder).collect()
    return {
        store: sorted(
            (r.order_number, r.report_month) for r in rows if r.folder_id == store
        )
        for store in STORES
    }


def test_refunds_are_not_carried_into_months_without_collections(collected):
    assert collected["only_refunds"] == []


def test_refund_is_carried_into_each_month_with_collections_through_refund_month(
    collected,
):
    assert [
        month
        for order_number, month in collected["late_refund"]
        if order_number == "R1"
    ] == [
        "202402",
        "202403",
    ]


def test_receivable_lookback_is_limited_to_twelve_months(collected):
    assert collected["year_old"] == [("P1", "202502")]


def test_each_credit_joins_to_every_journal_row_of_its_order(collected):
    assert collected["credited_twice"] == [("P1", "202402")] * 4


def write_repeated_credit_inputs(folder, credit_count: int) -> str:
    """Write inputs where a January order of amount 7 is credited `credit_count` times in February."""
    orders = [
        {"folder_id": "A", "order_number": order_number, "order_status": "Selesai"}
        | {
            "order_creation_time": make_date(order_month, 1),
            "fund_release_date": make_date(payout_month, 2),
        }
        | {"total_product_price": 7, "original_product_price": 7, "total_income": 7}
        for order_number, order_month, payout_month in [
            ("P1", 1, 2),
            ("M1", 1, 1),
            ("M2", 2, 2),
        ]
    ]
    credit = orders[0] | {"description": "Penghasilan dari Pesanan", "amount": 7}
    withdrawal = {"folder_id": "A", "description": "Penarikan Dana"}
    wallet = [
        row | {"txn_seq": n, "transaction_date": make_date(month, 3)}
        for n, (row, month) in enumerate(
            [(withdrawal, 1), *[(credit, 2)] * credit_count, (withdrawal, 2)]
        )
    ]
    tables = {"order_lines": orders, "income_released": orders, "wallet_ledger": wallet}
    return write_inputs(folder, store_config=make_store_slots("A"), **tables)


def test_dashboard_totals_include_duplicate_collected_rows(spark, tmp_path):
    folder = write_repeated_credit_inputs(tmp_path, 3)
    expected = run_sql_definition("complete_dashboard", folder)
    assert 7 * 3 * 3 in [row["w_amount"] for row in expected]
    assert_same_rows(accounting.complete_dashboard(spark, folder), expected)


def test_trial_balance_aggregates_large_join_fanout_without_materializing_rows(
    spark, tmp_path
):
    credit_count = 20_000
    balances_df = accounting.trial_balance(
        spark, write_repeated_credit_inputs(tmp_path, credit_count)
    )
    february = balances_df.filter("report_month = '202402'").first()
    # No rule labels the credits as order income, so each also posts its own wallet line.
    # The February order adds two offsetting lines.
    unbalanced_line_count = credit_count**2 + credit_count
    assert (february.line_count, february.imbalance) == (
        unbalanced_line_count + 2,
        7 * unbalanced_line_count,
    )
