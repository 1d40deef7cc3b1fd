"""Helpers for building CSV and XLSX export files in tests."""

import csv
import io
import json
import zipfile
from datetime import datetime
from xml.sax.saxutils import escape, quoteattr

from tallyhouse.sources.layouts import CellFormat, Layout

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

Grid = list[list[str | None]]


def make_export_grid(layout: Layout, records: list[dict]) -> Grid:
    """Build export rows: blank preamble, header row, then records (quantities default to 1)."""
    headers = [
        "" if name.startswith("unnamed") else name.title() for name in layout.headers
    ]
    defaults = dict.fromkeys(layout.names(CellFormat.QUANTITY), "1")
    body = [
        [(defaults | record).get(name) for name in layout.names()] for record in records
    ]
    return [*([] for _ in range(layout.header_row - 1)), headers, *body]


def make_export_file(path: str, content: bytes, day: int = 1) -> dict:
    return {
        "file_path": path,
        "modified_at": datetime(2025, 5, day),
        "file_bytes": content,
    }


def make_store_slots(*folder_ids: str) -> list[dict]:
    return [
        {
            "slot_no": n,
            "store_json": json.dumps({name: [f"0{n}", "ID", "IDR", "Bazaar", name]}),
        }
        for n, name in enumerate(folder_ids, start=1)
    ]


def csv_bytes(grid: Grid) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(grid)
    return buffer.getvalue().encode()


def workbook_bytes(sheets: dict[str, Grid]) -> bytes:
    return build_workbook_from_xml(
        {name: _sheet_xml(grid) for name, grid in sheets.items()}
    )


def build_workbook_from_xml(
    sheets: dict[str, str], strings: str = "", styles: str = "", head: str = ""
):
    """Build an XLSX workbook from XML fragments, numbering sheet parts in reverse tab order."""
    part_numbers = range(len(sheets), 0, -1)
    tabs = (
        f'<sheet name={quoteattr(name)} r:id="r{n}"/>'
        for name, n in zip(sheets, part_numbers)
    )
    targets = {f"r{n}": ("worksheet", f"worksheets/sheet{n}.xml") for n in part_numbers}
    targets |= {"s": ("sharedStrings", "/xl/texts.xml"), "t": ("styles", "styles.xml")}
    relationships = "".join(
        f'<Relationship Id="{rel_id}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in targets.items()
    )
    workbook_body = f"{head}<sheets>{''.join(tabs)}</sheets>"
    parts = {
        "workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}">{workbook_body}</workbook>',
        "_rels/workbook.xml.rels": f'<Relationships xmlns="{PACKAGE_RELS_NS}">{relationships}</Relationships>',
        "texts.xml": f'<sst xmlns="{SPREADSHEET_NS}">{strings}</sst>',
        "styles.xml": f'<styleSheet xmlns="{SPREADSHEET_NS}">{styles}</styleSheet>',
    }
    for rows, n in zip(sheets.values(), part_numbers):
        sheet = f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>'
        parts[f"worksheets/sheet{n}.xml"] = sheet
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", xml)
    return buffer.getvalue()


def _sheet_xml(grid: Grid) -> str:
    def cell_xml(text: str | None) -> str:
        escaped = escape(text or "", {"\r": "&#13;", "_x": "_x005F_x"})
        return f'<c t="inlineStr"><is><t xml:space="preserve">{escaped}</t></is></c>'

    rows = enumerate(grid, start=1)
    return "".join(
        f'<row r="{n}">{"".join(map(cell_xml, row))}</row>' for n, row in rows if row
    )
