"""Random synthetic test inputs that exercise the edge cases the schemas allow.

Values are drawn from small pools, so duplicate keys, tied timestamps, nulls, placeholders and
coincidentally equal sums are common. The data is skewed: one store, one order and one duplicated
row each account for a large share of a table.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tallyhouse.sources.layouts import (
    INCOME,
    LAYOUTS,
    ORDERS,
    WALLET,
    CellFormat,
    Layout,
)
from tests.support.exports import (
    csv_bytes,
    make_export_file,
    make_export_grid,
    make_store_slots,
    workbook_bytes,
)

STORES = ["A", "A", "A", "a", "Toko é", "SHORT", "UNKNOWN"]
MAX_AMOUNT = Decimal("9999999999999999")
DESCRIPTIONS = [
    *["Penghasilan dari Pesanan 24X"] * 8,
    *["Penarikan Dana"] * 2,
    "PENARIKAN DANA terjadwal",
    "penarikan  dana",
    "Kompensasi Kehilangan",
    "Saldo Iklan isi ulang",
    "isi ulang saldo iklan",
    "Koreksi atas pesanan 7",
    "Bonus [10%] it's ${due} \\",
    "Previous Month - Saldo Iklan",
    "withdrawal",
    "Biaya Admin",
    'Label, "baru"\r\n🙂 ',
    "2024",
    "",
    None,
]
RULES = [
    (3, "isi ulang saldo iklan", "Saldo Iklan", "Advertising", "ads_balance_refill"),
    (5, "penarikan dana", "Penarikan Dana", None, "withdrawal"),
    (
        8,
        "penghasilan dari pesanan",
        "Penghasilan Dari Pesanan",
        "Order proceeds",
        "order_income",
    ),
    (9, "dana terjadwal", "Terjadwal", "Scheduled", "scheduled"),
    (-1, "[10%] it's ${due} \\", "Bonus 'x' ${y}", "Bonus", None),
    (20, "Koreksi", "Koreksi", "Correction", "order_adjustment"),
]


def generate_random_tables(seed: int, size: int = 400) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    wallet = rng.table(WALLET, size)
    txn_seqs = rng.sample(range(-5, 3 * len(wallet)), len(wallet))
    files = [rng.file(layout, n) for layout in LAYOUTS for n in range(size // 20)]
    rule_columns = "rule_no phrase simple_label english_label database_label".split()
    return {
        "order_lines": rng.table(ORDERS, size),
        "income_released": rng.table(INCOME, size),
        "wallet_ledger": [row | {"txn_seq": seq} for row, seq in zip(wallet, txn_seqs)],
        "export_files": files
        + [make_export_file(path, b"a,b") for path in _EDGE_CASE_PATHS],
        "remote_files": [
            rng.remote_file(n, rng.choice(files)) for n in range(len(files))
        ],
        "sheet_rows": [
            row for n in range(size // 20) for row in rng.sheet(n, LAYOUTS[n % 3])
        ],
        "store_config": make_store_slots("A", "a", "Toko é") + _EDGE_CASE_SLOTS,
        "wallet_rules": [dict(zip(rule_columns, rule)) for rule in RULES],
    }


_EDGE_CASE_PATHS = [
    "loose.csv",
    "raw/order/loose.csv",
    "old/order/A/x.csv",
    "raw/Order/A/x.csv",
    "raw/order/A/archive/order0.csv",
    "raw/order/A/.hidden.csv",
    "raw/order/A/upper.CSV",
]
_EDGE_CASE_STORE_JSON = [
    '{"SHORT": ["x"], "SHORT": [7, null, "IDR"]}',
    json.dumps({"Toko é": ["", " ID ", "IDR", "a,b", 'Café "É"\r\n', "extra"]}),
    '{"UNKNOWN": ["1"], "A": "not an array"}',
    '{"UNKNOWN": null}',
    '{"UNKNOWN": ["1"]} trailing',
    '[{"UNKNOWN": ["1"]}]',
    "{'UNKNOWN': ['1']}",
    '{"UNKNOWN": ["1"',
    "{}",
    "",
    None,
]
_EDGE_CASE_SLOTS = [
    {"slot_no": n, "store_json": text}
    for n, text in enumerate(_EDGE_CASE_STORE_JSON, start=10)
]


class _RandomDataGenerator(random.Random):
    def table(self, layout: Layout, size: int) -> list[dict]:
        rows = [self.row(layout) for _ in range(size)]
        hot_key_row = self.row(layout) | {
            "folder_id": "A",
            "order_number": f"K{len(layout.fields)}",
        }
        hot_key_row[layout.dated_by] = datetime(2024, 3, 10, 2, 30)
        return rows + [hot_key_row] * (size // 5) + self.sample(rows, size // 20)

    def row(self, layout: Layout) -> dict:
        order_id = self.randrange(60)
        created_at = datetime(2023, 11, 20) + timedelta(
            days=9 * order_id + self.often(0, 1, 45, 400)
        )
        settled_at = created_at + timedelta(
            days=self.often(2, 5, 20, 40, 100, 390, -40)
        )
        settled_at += timedelta(
            hours=self.choice([0, 0, 12, 72]), seconds=self.often(0, 1)
        )
        row = {
            name: self.amount()
            for name in layout.names(CellFormat.GROUPED, CellFormat.DECIMAL)
        }
        row |= dict.fromkeys(layout.names(CellFormat.QUANTITY), 1)
        return row | {
            "folder_id": self.often(STORES[order_id % 7], *STORES),
            "order_number": self.often(
                f"K{order_id}", f"k{order_id}", f" K{order_id}", "-", "0", "", None
            ),
            "order_status": self.often(
                "Selesai", "Batal", "batal", "Batal ", "Dikirim", None
            ),
            "order_creation_time": self.often(
                created_at, created_at + timedelta(hours=23), created_at, None
            ),
            "buyer_username": self.choice(["ani", "Ani", "budi", "", None]),
            "province": self.choice(["Utara", "Selatan", None]),
            "fund_release_date": self.often(settled_at, settled_at, settled_at, None),
            "transaction_date": self.often(settled_at, settled_at, settled_at, None),
            "transaction_type": self.often(
                "Lainnya", "Penarikan Dana", "Penarikan Dana", None
            ),
            "transaction_category": self.often("Masuk", "MASUK", None),
            "description": self.choice(DESCRIPTIONS),
        }

    def amount(self) -> Decimal | None:
        typical = Decimal(self.choice([0, 10, 10, 20, 30, -10]))
        return self.often(
            typical, typical, typical, Decimal("0.01"), MAX_AMOUNT, -MAX_AMOUNT, None
        )

    def often(self, default, *alternatives):
        return default if self.random() < 0.7 else self.choice(alternatives)

    def grid(self, layout: Layout) -> list[list]:
        records = [self.row(layout) for _ in range(self.randrange(9))]
        grid = make_export_grid(
            layout, [{k: str(v) for k, v in row.items()} for row in records]
        )
        headers = grid[layout.header_row - 1]
        if self.random() < 0.3:
            column_index = self.randrange(len(headers))
            grid[-1][column_index] = self.choice(
                ["1,5", "-", " 1.500 ", "N/A", "", "7\n", "2025-02-30"]
            )
        if self.random() < 0.2:
            headers += [headers[0].upper(), " Extra"]
        if self.random() < 0.2 and layout is not INCOME:
            grid = [
                (row + [None] * 2)[: len(headers)][::-1] if row else row for row in grid
            ]
        return self.often(grid, grid, grid + [[], [None, ""]], grid[1:])

    def file(self, layout: Layout, file_no: int) -> dict:
        path = f"raw/{layout.kind}/{self.choice(STORES)}/{self.often('', '_', '~$')}{file_no}"
        if file_no % 2:
            path = f"{path}.csv"
            content = csv_bytes(self.grid(layout))
        else:
            sheet_names = self.sample(
                ["Income", "Income - 10", "Income - 11", "income"], 2
            )
            path = f"{path}.xlsx"
            content = workbook_bytes({n: self.grid(layout) for n in sheet_names})
        corrupted = self.choice([b"", content[:40] + b'\n"', content + b"\xff"])
        return make_export_file(
            path, corrupted if self.random() < 0.1 else content, self.choice([1, 2])
        )

    def remote_file(self, file_id: int, local_file: dict) -> dict:
        folder, _, name = local_file["file_path"].rpartition("/")
        epochs = [
            1710037800,
            1700000000999,
            -999999999,
            -999999999999,
            0,
            17000000000,
            None,
        ]
        return {
            "file_id": file_id,
            "folder_path": folder,
            "file_name": self.often(name, name.upper(), "order0.csv"),
            "trashed": self.random() < 0.2,
            "modified_epoch": self.choice(epochs),
        }

    def sheet(self, sheet_id: int, layout: Layout) -> list[dict]:
        metadata = {
            "sheet_id": sheet_id,
            "kind": layout.kind,
            "folder_id": self.choice(STORES),
        }
        rows = enumerate(self.grid(layout), start=1)
        return [
            metadata | {"row_no": n, "cells": cells}
            for n, cells in rows
            if self.random() < 0.9
        ]
