"""Reads the cells of one .xlsx workbook as text. Runs inside Spark tasks.

This is the only ingestion step with no built-in Spark equivalent. Headers, types and stores are
handled downstream in Spark, on the rows this module yields.
"""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# IDs of the built-in Office Open XML date and time formats.
_DATE_FORMAT_IDS = frozenset(
    [*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)]
)
_FORMAT_LITERAL = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x([0-9A-Fa-f]{4})_")
_DOUBLE_DIGITS = 17
# Streaming adds Python overhead per element, so parts up to this many bytes are parsed in one go.
_SMALL_PART = 256 << 10

SheetRow = tuple[int, list[str | None]]


class Workbook:
    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        root = self._part("xl/workbook.xml")
        self._namespace = root.tag.removesuffix("workbook")
        self._c, self._v, self._is, self._t, self._r = (
            self._namespace + name for name in ("c", "v", "is", "t", "r")
        )
        self._tabs = root.findall("{*}sheets/{*}sheet")
        rels = self._part("xl/_rels/workbook.xml.rels")
        self._part_names = {rel.get("Id"): _resolve_part_name(rel) for rel in rels}
        parts_by_type = {
            posixpath.basename(rel.get("Type", "")): _resolve_part_name(rel)
            for rel in rels
        }
        strings_part = parts_by_type.get("sharedStrings", "xl/sharedStrings.xml")
        styles_part = parts_by_type.get("styles", "xl/styles.xml")
        entries = self._archive.namelist()
        string_items = (
            self._elements(strings_part, "si") if strings_part in entries else ()
        )
        self._strings = [self._joined_text(item) for item in string_items]
        self._date_styles = (
            _date_styles(self._part(styles_part)) if styles_part in entries else set()
        )
        uses_1904_epoch = any(
            p.get("date1904") in ("1", "true") for p in root.findall("{*}workbookPr")
        )
        self._day_zero = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )
        self._columns: dict[str, int] = {}

    def sheets(self) -> Iterator[tuple[str, Iterator[SheetRow]]]:
        """Yield each sheet's name and its non-empty rows, in tab order."""
        for sheet in self._tabs:
            (rel_id,) = (value for key, value in sheet.items() if key.endswith("}id"))
            yield sheet.get("name"), self._rows(self._part_names[rel_id])

    def _rows(self, part_name: str) -> Iterator[SheetRow]:
        row_number = 0
        for row in self._elements(part_name, "row"):
            row_number = int(row.get("r") or row_number + 1)
            if not 0 < row_number < 2**31:
                raise ValueError(f"{row_number} is not a row number")
            values, col_index = {}, -1
            for cell in row.findall(self._c):
                address = cell.get("r")
                col_index = (
                    self._column(address.rstrip("0123456789"))
                    if address
                    else col_index + 1
                )
                if text := self._cell_text(cell):
                    values[col_index] = text
            if values:
                yield row_number, list(map(values.get, range(max(values) + 1)))

    def _cell_text(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            item = cell.find(self._is)
            return None if item is None else self._joined_text(item)
        value = cell.findtext(self._v)
        if not value:
            return None
        if cell_type == "s":
            return self._strings[int(value)]
        if cell_type == "n":
            is_date = cell.get("s", "0") in self._date_styles
            return self._date_text(value) if is_date else _format_number(value)
        if cell_type == "b":
            return "FALSE" if value == "0" else "TRUE"
        if cell_type == "d":
            return _format_iso_date(value)
        return _unescape(value)

    def _joined_text(self, item: Element) -> str:
        """Concatenate a string item's plain text and rich text runs, ignoring phonetic hints."""
        text = item.findtext(self._t, "")
        for run in item.findall(self._r):
            text += run.findtext(self._t, "")
        return _unescape(text)

    def _date_text(self, days: str) -> str:
        try:
            timestamp = self._day_zero + timedelta(
                seconds=(float(days) * 86400 + 0.5) // 1
            )
        except OverflowError:
            return _format_number(days)
        return timestamp.isoformat(" ", "seconds")

    def _column(self, letters: str) -> int:
        if letters not in self._columns:
            if not re.fullmatch("[A-Z]{1,3}", letters):
                raise ValueError(f"{letters!r} is not a column")
            digits = enumerate(reversed(letters))
            self._columns[letters] = (
                sum((ord(x) - ord("A") + 1) * 26**n for n, x in digits) - 1
            )
        return self._columns[letters]

    def _part(self, name: str) -> Element:
        return ElementTree.fromstring(self._archive.read(name))

    def _elements(self, part_name: str, name: str) -> Iterator[Element]:
        tag = self._namespace + name
        if self._archive.getinfo(part_name).file_size <= _SMALL_PART:
            return self._part(part_name).iter(tag)
        return self._stream(part_name, tag)

    def _stream(self, part_name: str, tag: str) -> Iterator[Element]:
        """Stream the elements with the given tag without loading the whole XML tree into memory."""
        with self._archive.open(part_name) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag == tag:
                    yield element
                    element.clear()


def _resolve_part_name(rel: Element) -> str:
    return posixpath.normpath(posixpath.join("/xl", rel.get("Target"))).lstrip("/")


def _date_styles(styles: Element) -> set[str]:
    """Return the indices of the cell styles that have a date or time format."""
    is_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
        format_code = _FORMAT_LITERAL.sub("", custom_format.get("formatCode", ""))
        is_date[int(custom_format.get("numFmtId"))] = bool(
            re.search("[ymdhs]", format_code, re.IGNORECASE)
        )
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.findall("{*}cellXfs/{*}xf")
    )
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date.get(format_id)
    }


def _format_number(raw_value: str) -> str:
    """Format a number as the shortest plain decimal: '1500.0' and '1.5E3' both give '1500'."""
    digits = raw_value.removeprefix("-")
    if digits.isdigit():
        return str(int(raw_value))
    number = Decimal(raw_value).normalize()
    if (
        number != number.to_integral_value()
        and len(number.as_tuple().digits) <= _DOUBLE_DIGITS
    ):
        # Spreadsheets write doubles at full precision, so 0.1 may be stored as 0.10000000000000001.
        number = Decimal(repr(float(raw_value)))
    return format(number, "f") if number else "0"


def _format_iso_date(raw_value: str) -> str:
    """Format as wall-clock time to the nearest second. Non-dates, e.g. durations, pass through."""
    try:
        timestamp = datetime.fromisoformat(raw_value) + timedelta(seconds=0.5)
    except (ValueError, OverflowError):
        return raw_value
    return timestamp.replace(tzinfo=None).isoformat(" ", "seconds")


def _unescape(text: str) -> str:
    if "_x" not in text:
        return text
    # The escapes are UTF-16 code units, so characters such as emoji appear as surrogate pairs.
    code_units = _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
    return code_units.encode("utf-16-le", "surrogatepass").decode(
        "utf-16-le", "replace"
    )
