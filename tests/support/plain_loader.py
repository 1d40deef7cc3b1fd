"""Pure-Python reference implementation of the loader, processing one file and cell at a time."""

import csv
import io
import re
from dataclasses import dataclass, field
from datetime import datetime
from decimal import Decimal

from tallyhouse.sources.layouts import LAYOUTS, CellFormat, Layout
from tallyhouse.sources.workbook import Workbook
from tests.support.tables import run_sql_definition, pick, read_inputs

MALFORMED = object()
LAYOUTS_BY_KIND = {layout.kind: layout for layout in LAYOUTS}
ATTRIBUTES = ["store_id", "country", "currency", "platform", "store", "folder_id"]

Sheet = dict[int, list[str | None]]


@dataclass
class LoadedFile:
    listing: dict
    verdict: str
    sheets: dict[str, Sheet] = field(default_factory=dict)
    rows: list[dict] = field(default_factory=list)

    @property
    def path(self) -> str:
        return self.listing["file_path"]


def load_files(folder: str, layout: Layout) -> list[LoadedFile]:
    """Load the manifest's exports for a layout, sorted by path. Only accepted files have rows."""
    contents = {
        row["file_path"]: row["file_bytes"]
        for row in read_inputs(folder)["export_files"]
    }
    stores = {
        row["folder_id"]: row
        for row in pick(run_sql_definition("store_dimension", folder), ATTRIBUTES)
    }
    loaded_files = []
    for entry in sorted(
        run_sql_definition("export_manifest", folder), key=lambda row: row["file_path"]
    ):
        if entry["kind"] == layout.kind:
            file = _load_file(entry, contents[entry["file_path"]], layout)
            store = stores[entry["folder_id"]]
            file.rows = [
                derive_month_columns(row, layout) | store | row for row in file.rows
            ]
            loaded_files.append(file)
    return loaded_files


def load_accepted_rows(folder: str, layout: Layout) -> list[dict]:
    """Return accepted rows oldest first: by file path, then in reverse order within each file."""
    return [row for file in load_files(folder, layout) for row in reversed(file.rows)]


def build_merged_inputs(folder: str) -> dict[str, list[dict]]:
    """Return the input tables after upserting the exports into the three source tables."""
    tables = read_inputs(folder)
    for layout in LAYOUTS:
        existing_rows, batch = tables[layout.table], load_accepted_rows(folder, layout)
        max_seq = max((row.get("txn_seq", 0) for row in existing_rows), default=0)
        batch_keys = {merge_key(row, layout) for row in batch} - {None}
        retained_rows = [
            row for row in existing_rows if merge_key(row, layout) not in batch_keys
        ]
        new_rows = [
            row | {"txn_seq": n} for n, row in enumerate(batch, start=max_seq + 1)
        ]
        tables[layout.table] = retained_rows + new_rows
    return tables


def merge_key(row: dict, layout: Layout) -> tuple | None:
    key_values = [row[name] for name in layout.merge_key]
    timestamp = row[layout.dated_by]
    return (
        None
        if None in [*key_values, timestamp]
        else (*map(str.upper, key_values), timestamp.date())
    )


def derive_month_columns(row: dict, layout: Layout) -> dict:
    return {
        month_col: row[time_col] and row[time_col].strftime("%Y%m")
        for month_col, time_col in layout.months
    }


def read_headers(sheet: Sheet, layout: Layout) -> list[str]:
    headers = [(cell or "").lower() for cell in sheet.get(layout.header_row, [])] + [
        ""
    ] * 34
    if layout.kind == "income":
        headers[33] = headers[33] or "unnamed: 33"
    return headers


def read_sheet(sheet: Sheet, layout: Layout) -> list[dict]:
    """Parse the data rows for the columns present in the sheet, marking invalid cells MALFORMED."""
    headers = read_headers(sheet, layout)
    column_indexes = {
        f: headers.index(f.header) for f in layout.fields if f.header in headers
    }
    return [
        {
            f.name: parse_cell(dict(enumerate(cells)).get(index), f.form)
            for f, index in column_indexes.items()
        }
        for row_no, cells in sorted(sheet.items())
        if row_no > layout.header_row and any(cells)
    ]


def validate_sheets(sheets: list[Sheet], layout: Layout) -> tuple[str, list[dict]]:
    """Validate the sheets as a group and return the status and, if accepted, the typed rows."""
    if not sheets:
        return "no_sheet", []
    if set(layout.headers) - {
        header for sheet in sheets for header in read_headers(sheet, layout)
    }:
        return "missing_column", []
    rows = [row for sheet in sheets for row in read_sheet(sheet, layout)]
    for row in rows:
        for name, cell_format, _ in layout.fields_of(
            CellFormat.QUANTITY, CellFormat.GROUPED, CellFormat.DECIMAL
        ):
            if row.get(name) is MALFORMED or (
                cell_format is CellFormat.QUANTITY and row.get(name) is None
            ):
                return "bad_number", []
    return "accepted", [
        {
            name: None if row.get(name) is MALFORMED else row.get(name)
            for name in layout.names()
        }
        for row in rows
    ]


def parse_cell(text: str | None, cell_format: CellFormat):
    if not text or text in "N/A n/a NA #N/A NULL null None NaN nan".split():
        return None
    if cell_format is CellFormat.TEXT:
        return text
    if cell_format is CellFormat.TIME:
        for time_format in ("%Y-%m-%d", "%Y-%m-%d %H:%M", "%Y-%m-%d %H:%M:%S"):
            try:
                timestamp = datetime.strptime(text, time_format)
            except ValueError:
                continue
            if timestamp.strftime(time_format) == text:
                return timestamp
        return MALFORMED
    number = (
        text.replace(".", "") if cell_format is CellFormat.GROUPED else text
    ).strip(" ")
    pattern = (
        r"-?\d{1,18}" if cell_format is CellFormat.QUANTITY else r"-?\d{1,16}(\.\d\d?)?"
    )
    return Decimal(number) if re.fullmatch(pattern, number, re.ASCII) else MALFORMED


def parse_csv_sheet(content: bytes) -> Sheet:
    records = csv.reader(
        io.StringIO(content.decode("utf-8-sig"), newline=""), strict=True
    )
    return dict(enumerate(records, start=1))


def _load_file(entry: dict, content: bytes, layout: Layout) -> LoadedFile:
    if not content or entry["file_path"].endswith(".xls"):
        return LoadedFile(entry, "unreadable")
    try:
        if entry["file_path"].endswith(".csv"):
            selected_sheets = {"": parse_csv_sheet(content)}
        else:
            sheets = {name: dict(rows) for name, rows in Workbook(content).sheets()}
            sheet_names = layout.sheets or list(sheets)[:1]
            selected_sheets = {
                name: sheet for name, sheet in sheets.items() if name in sheet_names
            }
    except Exception:
        return LoadedFile(entry, "unreadable")
    status, rows = validate_sheets(list(selected_sheets.values()), layout)
    return LoadedFile(entry, status, selected_sheets, rows)
