"""Test closing a subset of stores and importing history, using hand-calculated expected values."""

from datetime import datetime

from pyspark.sql.functions import expr

from tallyhouse.jobs.ingest import bootstrap_source_tables
from tallyhouse.operators.controls import compute_totals_by_time_column
from tallyhouse.sources.books import Books
from tallyhouse.sources.layouts import LAYOUTS, ORDERS, CellFormat
from tallyhouse.sources.warehouse import Warehouse
from tests.support.tables import make_input_df

CREDIT = "Penghasilan dari Pesanan"
RULES = [
    {"rule_no": 1, "phrase": CREDIT.lower(), "simple_label": "Penghasilan Dari Pesanan"}
]


def make_paid_order_tables(*sales: tuple) -> dict[str, list[dict]]:
    """Build the three source tables from fee-free sales: (store, order_number, price, created_at, paid_at)."""
    tables = {layout.table: [] for layout in LAYOUTS}
    for seq, (store, order_number, price, created_at, paid_at) in enumerate(sales):
        order = {
            "folder_id": store,
            "order_number": order_number,
            "order_creation_time": created_at,
        }
        line = {"order_status": "Selesai", "total_product_price": price}
        tables["order_lines"].append(order | line)
        if paid_at:
            credit = {
                "txn_seq": seq,
                "transaction_date": paid_at,
                "description": CREDIT,
            }
            payout = {"fund_release_date": paid_at, "total_income": price}
            tables["income_released"].append(order | payout)
            tables["wallet_ledger"].append(order | credit | {"amount": price})
    return tables


def test_timezone_aware_history_is_stored_and_aggregated_in_utc(strained, tmp_path):
    early_local = datetime(2024, 3, 1, 5, 30)
    later_local = datetime(2024, 3, 1, 7)
    # Converted to UTC, this falls in the DST gap of the session time zone.
    dst_gap_local = datetime(2024, 3, 10, 9, 30)
    tables = make_paid_order_tables(
        ("A", "K1", 5, early_local, dst_gap_local),
        ("A", "K1", 5, early_local, None),
        ("A", "K2", None, later_local, later_local),
    )

    def make_tz_aware_df(layout):
        cast_template = "cast(concat(string({}), '+07:00') AS timestamp_ltz)"
        timestamp_cols = {
            name: expr(cast_template.format(name))
            for name in layout.names(CellFormat.TIME)
        }
        return make_input_df(strained, layout.table, tables[layout.table]).withColumns(
            timestamp_cols
        )

    warehouse = Warehouse(strained, str(tmp_path))
    bootstrap_source_tables(warehouse, Books(*map(make_tz_aware_df, LAYOUTS)))
    early_utc = datetime(2024, 2, 29, 22, 30)
    later_utc = datetime(2024, 3, 1)
    dst_gap_utc = datetime(2024, 3, 10, 2, 30)
    null_columns = set(ORDERS.names(CellFormat.TIME)) - {"order_creation_time"}
    assert set(compute_totals_by_time_column(warehouse.books()).collect()) == {
        ("order", "order_creation_time", "A", "202402", 2, early_utc, early_utc, 10),
        ("order", "order_creation_time", "A", "202403", 1, later_utc, later_utc, 0),
        *(("order", name, "A", "none", 3, None, None, 10) for name in null_columns),
        ("income", "order_creation_time", "A", "202402", 1, early_utc, early_utc, 5),
        ("income", "order_creation_time", "A", "202403", 1, later_utc, later_utc, 0),
        ("income", "fund_release_date", "A", "202403", 2, later_utc, dst_gap_utc, 5),
        ("wallet", "transaction_date", "A", "202403", 2, later_utc, dst_gap_utc, 5),
    }
