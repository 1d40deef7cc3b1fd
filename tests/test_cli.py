import csv

import pytest

from tallyhouse.cli import main
from tallyhouse.sources.layouts import INCOME, ORDERS, WALLET
from tests.support.exports import (
    csv_bytes,
    make_export_grid,
    make_store_slots,
    workbook_bytes,
)
from tests.support.failures import failing_commits
from tests.support.tables import assert_same_rows, run_sql_definition, write_inputs

SALE = {
    "order_number": "K1",
    "order_status": "Selesai",
    "order_creation_time": "2025-04-01 10:00",
    "fund_release_date": "2025-04-05",
    "transaction_date": "2025-04-05 08:00:00",
    "description": "Penghasilan dari Pesanan K1",
    "total_product_price": "50.000",
    "total_income": "47.500",
    "amount": "47500",
}


def test_end_to_end_from_raw_files_to_published_dashboard(spark, tmp_path, capsys):
    exports = {
        "order/A/_april.xlsx": workbook_bytes(
            {"Orders": make_export_grid(ORDERS, [SALE])}
        ),
        "income/A/april.xlsx": workbook_bytes(
            {"Income": make_export_grid(INCOME, [SALE])}
        ),
        "wallet/A/april.csv": csv_bytes(make_export_grid(WALLET, [SALE])),
    }
    for name, content in exports.items():
        path = tmp_path / "tree" / "raw" / name
        path.parent.mkdir(parents=True)
        path.write_bytes(content)
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    input_args = [
        "--inputs",
        write_inputs(tmp_path / "inputs", store_config=make_store_slots("A")),
    ]
    tree_args = ["--tree", str(tmp_path / "tree")]
    date_args = [
        "--months",
        "202503..202504",
        "--start-date",
        "2025-01-01",
        "--run-date",
        "2025-04-30",
    ]

    with failing_commits("wallet_ledger"):
        assert main(["ingest", *warehouse_args, *input_args, *tree_args]) == 1
    assert (
        main(
            [
                "preview",
                *warehouse_args,
                *input_args,
                *tree_args,
                "--out",
                str(tmp_path / "preview"),
            ]
        )
        == 0
    )
    effects_df = spark.read.parquet(str(tmp_path / "preview")).select("kind", "effect")
    assert dict(effects_df.collect()) == {
        "order": "same",
        "income": "same",
        "wallet": "unkeyed",
    }
    assert (
        main(
            [
                "refresh",
                *warehouse_args,
                *input_args,
                *tree_args,
                *date_args,
                "--mode",
                "incremental",
            ]
        )
        == 0
    )
    assert "loaded_files         done" in capsys.readouterr().out
    assert main(["close", *warehouse_args, *input_args, *date_args]) == 0

    query = "SELECT merge_status FROM order_journal WHERE order_number = :number"
    assert main(["sql", *warehouse_args, query, "--set", "number=K1"]) == 0
    assert "|ORDER,INCOME,WALLET|" in capsys.readouterr().out

    assert (
        main(
            [
                "publish",
                *warehouse_args,
                "journal_dashboard",
                "--to",
                str(tmp_path / "export"),
            ]
        )
        == 0
    )
    (csv_path,) = capsys.readouterr().out.split()
    with open(csv_path, newline="") as csv_file:
        totals = {
            row["category_3"]: row["value_total"] for row in csv.DictReader(csv_file)
        }
    assert totals == {"Total Penjualan": "50000.00", "Piutang": "-50000.00"}

    assert (
        main(
            [
                "arrivals",
                *warehouse_args,
                *input_args,
                *tree_args,
                "--out",
                str(tmp_path / "arrivals"),
            ]
        )
        == 0
    )
    arrivals_df = spark.read.parquet(str(tmp_path / "arrivals")).select(
        "files_taken", "rows_after"
    )
    assert arrivals_df.collect() == [(0, 1)] * 3
    assert (
        main(
            [
                "reclassify",
                *warehouse_args,
                *input_args,
                *date_args,
                "--rule",
                "iklan=Saldo Iklan",
            ]
        )
        == 0
    )
    assert "|Total Penjualan|false" in capsys.readouterr().out


def test_query_writes_full_result_of_catalog_query(spark, sample, tmp_path):
    assert (
        main(
            [
                "query",
                "order_totals",
                "--inputs",
                sample,
                "--out",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")),
        run_sql_definition("order_totals", sample),
    )


def test_follow_stops_after_processing_available_data(warehouse, sample):
    assert (
        main(
            [
                "follow",
                "wallet_daily",
                "--inputs",
                sample,
                "--warehouse",
                warehouse.root,
            ]
        )
        == 0
    )
    daily_df = warehouse.table("wallet_daily").read().drop("month_wallet")
    assert_same_rows(daily_df, run_sql_definition("stream_wallet_daily", sample))


def test_pasted_sheets_are_appended_and_compacted(warehouse, tmp_path, capsys):
    sheet = [
        {"sheet_id": 1, "row_no": n, "kind": "wallet", "folder_id": "A", "cells": cells}
        for n, cells in enumerate(make_export_grid(WALLET, [SALE]), start=1)
    ]
    input_dir = write_inputs(
        tmp_path / "inputs", sheet_rows=sheet, store_config=make_store_slots("A")
    )
    warehouse_args = ["--warehouse", warehouse.root]
    for _ in range(2):
        assert main(["paste", "wallet", *warehouse_args, "--inputs", input_dir]) == 0
    assert (
        main(["compact", "wallet_ledger", *warehouse_args, "--months", "202504"]) == 0
    )
    ledger_df = warehouse.source(WALLET)
    assert ledger_df.select("store", "amount").collect() == [("A", 47500)] * 2
    assert len(ledger_df.inputFiles()) == 1
    assert main(["superseded", *warehouse_args]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 2


@pytest.mark.parametrize("months", ["202413", "202404..202401"])
def test_rejects_invalid_months(months):
    with pytest.raises(SystemExit):
        main(
            f"close --warehouse w --inputs i --start-date 2024-01-01 --months {months}".split()
        )
