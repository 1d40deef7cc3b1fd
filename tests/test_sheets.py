from collections import defaultdict

import pytest

from tallyhouse.plans import sheets
from tallyhouse.sources.layouts import WALLET, CellFormat
from tests.support.plain_loader import (
    LAYOUTS_BY_KIND,
    MALFORMED,
    read_sheet,
    validate_sheets,
)
from tests.support.tables import assert_same_rows, pick, read_inputs


@pytest.fixture(params=["sample", "tangled"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def load_pasted_sheets(folder: str) -> dict[tuple, dict]:
    rows_by_sheet = defaultdict(dict)
    for row in read_inputs(folder)["sheet_rows"]:
        rows_by_sheet[row["sheet_id"], row["kind"], row["folder_id"]][row["row_no"]] = (
            row["cells"]
        )
    return rows_by_sheet


def test_cell_audit(spark, folder):
    values_by_column = defaultdict(list)
    for (_, kind, _), sheet in load_pasted_sheets(folder).items():
        for row in read_sheet(sheet, LAYOUTS_BY_KIND[kind]):
            for name, cell_format, _ in LAYOUTS_BY_KIND[kind].fields:
                if name in row and cell_format is not CellFormat.TEXT:
                    values_by_column[kind, name, cell_format].append(row[name])
    expected = []
    for (kind, name, cell_format), values in values_by_column.items():
        valid = [
            value for value in values if value is not None and value is not MALFORMED
        ]
        numbers, timestamps = (
            ([], valid) if cell_format is CellFormat.TIME else (valid, [])
        )
        counts = values.count(None), values.count(MALFORMED), len(valid)
        time_range = min(timestamps, default=None), max(timestamps, default=None)
        expected.append(
            (kind, name, *counts, sum(numbers) if numbers else None, *time_range)
        )
    assert sorted(sheets.sheet_cell_audit(spark, folder).collect()) == sorted(expected)


def test_each_wallet_sheet_is_appended_atomically(spark, folder):
    expected = read_inputs(folder)["wallet_ledger"]
    for (_, kind, folder_id), sheet in load_pasted_sheets(folder).items():
        if kind == WALLET.kind:
            expected += [
                row | {"folder_id": folder_id}
                for row in validate_sheets([sheet], WALLET)[1]
            ]
    columns = ["folder_id", *WALLET.names()]
    assert_same_rows(sheets.sheet_wallet_append(spark, folder), pick(expected, columns))
