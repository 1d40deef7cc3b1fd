"""Parse and validate exports pasted into online spreadsheets, given one input row per spreadsheet row."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    posexplode,
    try_element_at,
    when,
)

from tallyhouse.functions import cells
from tallyhouse.functions.money import TOTAL_TYPE, sum_or_null
from tallyhouse.operators import headers
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.sequencing import with_first_seq
from tallyhouse.operators.skew import lookup_join
from tallyhouse.operators.verdicts import (
    BAD_NUMBER,
    MISSING_COLUMN,
    validate_rows,
    is_accepted,
    with_verdict,
)
from tallyhouse.sources.books import with_months
from tallyhouse.sources.layouts import LAYOUTS, CellFormat, Layout
from tallyhouse.sources.scratch import stage

_SHEET_KEY = ["sheet_id", "kind"]


def sheet_records(sheet_rows: DataFrame) -> DataFrame:
    """Return one row per non-empty cell below the header row, with its raw header text."""
    return (
        lookup_join(
            _filter_data_rows(sheet_rows), _stage_header_rows(sheet_rows), _SHEET_KEY
        )
        .select("*", posexplode("cells").alias("at", "cell_text"))
        .filter("cell_text != ''")
        .selectExpr(
            "sheet_id",
            "row_no",
            "at + 1 AS column_no",
            "nullif(get(header_cells, at), '') AS header",
            "cell_text",
        )
    )


def audit_cells(sheet_rows: DataFrame) -> DataFrame:
    """Compute parsing statistics for each amount, quantity and time column, without rejecting any data."""
    header_rows = _stage_header_rows(sheet_rows)
    audited_columns = union_by_name(
        [_resolve_audited_columns(header_rows, layout) for layout in LAYOUTS]
    )
    cell, cell_format = col("cell"), col("form")
    number_exprs = [
        when(cell_format == fmt.value, headers.PARSERS[fmt](cell).cast(TOTAL_TYPE))
        for fmt in headers.NUMBER_FORMS
    ]
    parsed = (
        lookup_join(_filter_data_rows(sheet_rows), audited_columns, _SHEET_KEY)
        .selectExpr(
            "kind",
            "inline(transform(audited, c -> (c.name, c.form, get(cells, c.at))))",
        )
        .toDF("kind", "column_name", "form", "cell")
        .select(
            "kind",
            "column_name",
            cells.parse_text(cell).isNull().alias("missing"),
            coalesce(*number_exprs).alias("number"),
            when(cell_format == CellFormat.TIME.value, cells.parse_time(cell)).alias(
                "moment"
            ),
        )
    )
    return parsed.groupBy("kind", "column_name").agg(
        count_if("missing").alias("missing_cells"),
        expr(
            "count_if(NOT missing AND number IS NULL AND moment IS NULL) AS malformed_cells"
        ),
        expr("count(number) + count(moment) AS valid_cells"),
        sum_or_null("number").alias("value_sum"),
        F.min("moment").alias("earliest"),
        F.max("moment").alias("latest"),
    )


@dataclass(frozen=True)
class ValidatedSheets:
    """Validation results for the sheets of one kind. Like a file, a sheet passes or fails as a whole."""

    layout: Layout
    rows: DataFrame
    verdicts: DataFrame

    @property
    def rejected(self) -> DataFrame:
        return self.verdicts.filter(~is_accepted()).select(
            *_SHEET_KEY, "verdict", "reason"
        )

    def records(self, after_seq: int = 0) -> DataFrame:
        """Return the typed rows of accepted sheets. Wallet rows get a txn_seq above `after_seq`."""
        accepted_sheets = self.verdicts.filter(is_accepted())
        passthrough = ["folder_id"]
        if self.layout.sequenced:
            df = lookup_join(
                self.rows,
                with_first_seq(accepted_sheets, "sheet_id", after_seq),
                _SHEET_KEY,
            )
            df = df.withColumn("txn_seq", expr("first_seq - row_no"))
            passthrough.append("txn_seq")
        else:
            df = lookup_join(self.rows, accepted_sheets, _SHEET_KEY)
        return with_months(
            headers.parse_rows(df, self.layout, passthrough), self.layout
        )


def validate_sheets(sheet_rows: DataFrame, layout: Layout) -> ValidatedSheets:
    """Validate each sheet of the layout's kind. Without a header row, all columns count as missing."""
    layout_rows = sheet_rows.filter(col("kind") == layout.kind)
    data_rows = _filter_data_rows(layout_rows)
    sheets = (
        layout_rows.select(_SHEET_KEY)
        .distinct()
        .join(_stage_header_rows(sheet_rows), _SHEET_KEY, "left")
        .select(
            *_SHEET_KEY,
            headers.normalize_headers("header_cells", layout).alias("headers"),
        )
        .select(
            *_SHEET_KEY,
            headers.find_missing_headers("headers", layout).alias("missing"),
            *headers.resolve_column_positions("headers", layout),
        )
    )
    sheets = stage(sheets, "sheet-columns")
    row_checks = validate_rows(
        lookup_join(data_rows, sheets, _SHEET_KEY), _SHEET_KEY, layout
    )
    sheet_checks = sheets.join(row_checks, _SHEET_KEY, "left")
    verdicts = with_verdict(sheet_checks, MISSING_COLUMN, BAD_NUMBER)
    return ValidatedSheets(layout, data_rows, stage(verdicts, "sheet-verdicts"))


def _header_row_numbers() -> Column:
    pairs = ", ".join(f"'{layout.kind}', {layout.header_row}" for layout in LAYOUTS)
    return expr(f"map({pairs})")


def _filter_data_rows(sheet_rows: DataFrame) -> DataFrame:
    is_below_header = col("row_no") > try_element_at(_header_row_numbers(), "kind")
    return sheet_rows.filter(is_below_header).filter("array_max(cells) != ''")


def _stage_header_rows(sheet_rows: DataFrame) -> DataFrame:
    """Return the header row's cells for each sheet and kind.

    Staging the result lets Spark see how small it is and avoid shuffling the data rows.
    """
    return stage(
        sheet_rows.filter(col("row_no").isin([layout.header_row for layout in LAYOUTS]))
        .select(
            "sheet_id",
            "row_no",
            "cells",
            explode(_header_row_numbers()).alias("kind", "n"),
        )
        .filter("row_no = n")
        .selectExpr(*_SHEET_KEY, "cells AS header_cells"),
        "sheet-headers",
    )


def _resolve_audited_columns(header_rows: DataFrame, layout: Layout) -> DataFrame:
    """Return the name, format and index of each non-text column present in each sheet."""
    entries = ", ".join(
        f"named_struct('name', '{name}', 'form', '{fmt.value}', 'at', {fmt.value}_at[{index}])"
        for fmt in (CellFormat.TIME, *headers.NUMBER_FORMS)
        for index, name in enumerate(layout.names(fmt))
    )
    return (
        header_rows.filter(col("kind") == layout.kind)
        .withColumn("headers", headers.normalize_headers("header_cells", layout))
        .select(*_SHEET_KEY, *headers.resolve_column_positions("headers", layout))
        .selectExpr(
            *_SHEET_KEY, f"filter(array({entries}), entry -> entry.at >= 0) AS audited"
        )
    )
