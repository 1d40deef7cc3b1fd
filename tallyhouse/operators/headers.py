"""Locates a layout's columns in a header row and parses data row `cells` into typed columns.

Column order can differ between sheets. Positions are computed once per sheet by
`resolve_column_positions`; the parsing functions expect them to be joined to the data rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_position,
    coalesce,
    concat,
    expr,
    get,
    lower,
    transform,
    when,
)

from tallyhouse.functions import cells
from tallyhouse.functions.columns import ColumnOrName, string_array
from tallyhouse.functions.epochs import parse_timestamp_ntz
from tallyhouse.sources.layouts import CellFormat, Layout

PARSERS = {
    CellFormat.TEXT: cells.parse_text,
    CellFormat.TIME: cells.parse_time,
    CellFormat.QUANTITY: cells.parse_quantity,
    CellFormat.GROUPED: cells.parse_grouped_amount,
    CellFormat.DECIMAL: cells.parse_decimal_amount,
}
NUMBER_FORMS = (CellFormat.QUANTITY, CellFormat.GROUPED, CellFormat.DECIMAL)

_UNNAMED_PREFIX = "unnamed: "


def normalize_headers(header_cells: ColumnOrName, layout: Layout) -> Column:
    """Lowercase the headers and set empty ones to null. A missing header row counts as all empty.

    Where the layout expects a column without a header, it is named after its zero-based position.
    """
    headers = transform(
        coalesce(header_cells, string_array([])),
        lambda cell: when(cell != "", lower(cell)),
    )
    for header in layout.headers:
        if header.startswith(_UNNAMED_PREFIX):
            headers = _fill_empty_header(
                headers, int(header.removeprefix(_UNNAMED_PREFIX)), header
            )
    return headers


def find_missing_headers(headers: ColumnOrName, layout: Layout) -> Column:
    return array_except(string_array(layout.headers), headers)


def resolve_column_positions(headers: ColumnOrName, layout: Layout) -> list[Column]:
    """Return one array per cell format with each column's first header index, or -1 if missing."""

    def index_of(header: Column) -> Column:
        return (array_position(headers, header) - 1).cast("int")

    return [
        transform(
            string_array(f.header for f in layout.fields_of(fmt)), index_of
        ).alias(_position_column_name(fmt))
        for fmt in _get_layout_forms(layout)
    ]


def map_cells_by_form(fmt: CellFormat, func) -> Column:
    """Apply `func` to a row's cells of the given format, returning an array in layout order."""
    return transform(
        _position_column_name(fmt), lambda index: func(get("cells", index))
    )


def first_invalid_number_column(layout: Layout) -> Column:
    """Return the name of a column with a malformed amount or missing quantity; null if none."""

    def find_first_invalid(fmt: CellFormat) -> Column:
        def is_invalid(cell: Column) -> Column:
            unparsed = PARSERS[fmt](cell).isNull()
            return (
                unparsed
                if fmt is CellFormat.QUANTITY
                else unparsed & cells.parse_text(cell).isNotNull()
            )

        position = array_position(map_cells_by_form(fmt, is_invalid), True).cast("int")
        return get(string_array(layout.names(fmt)), position - 1)

    return coalesce(
        *(
            find_first_invalid(fmt)
            for fmt in _get_layout_forms(layout)
            if fmt in NUMBER_FORMS
        )
    )


def parse_rows(df: DataFrame, layout: Layout, keep_columns: list[str]) -> DataFrame:
    """Select `keep_columns`, then the layout's typed columns. Unparseable cells become null."""

    def parse_time_with_fallback(cell: Column) -> Column:
        fallbacks = (
            parse_timestamp_ntz(cell, pattern) for pattern in layout.time_formats
        )
        return coalesce(cells.parse_time(cell), *fallbacks)

    parsers = PARSERS | {CellFormat.TIME: parse_time_with_fallback}
    parsed = [
        map_cells_by_form(fmt, parsers[fmt]).alias(fmt.value)
        for fmt in _get_layout_forms(layout)
    ]
    columns = [
        f"`{field.form.value}`[{layout.fields_of(field.form).index(field)}] AS {field.name}"
        for field in layout.fields
    ]
    return df.select(*keep_columns, *parsed).selectExpr(*keep_columns, *columns)


def _fill_empty_header(headers: Column, index: int, name: str) -> Column:
    padded = concat(headers, expr(f"array_repeat(cast(NULL AS string), {index + 1})"))
    return transform(padded, lambda header, i: coalesce(header, when(i == index, name)))


def _get_layout_forms(layout: Layout) -> list[CellFormat]:
    return [fmt for fmt in CellFormat if layout.fields_of(fmt)]


def _position_column_name(fmt: CellFormat) -> str:
    return f"{fmt.value}_at"
