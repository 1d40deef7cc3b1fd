"""Decode export files once and validate each file before loading any of its rows.

Validation is all-or-nothing per file: a partially loaded payout statement would look like
missing money.
"""

import logging
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_intersect,
    array_position,
    bit_xor,
    col,
    collect_list,
    create_map,
    explode,
    expr,
    first,
    flatten,
    lit,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import string_array
from tallyhouse.functions.money import coalesce_zero
from tallyhouse.operators import headers
from tallyhouse.operators.grids import decode_listed_files
from tallyhouse.operators.manifest import (
    EXPORT_FOLDER_KEY,
    filter_loadable_exports,
    select_newest_exports,
    filter_by_kind,
)
from tallyhouse.operators.sequencing import with_first_seq
from tallyhouse.operators.skew import lookup_join
from tallyhouse.operators.verdicts import (
    BAD_NUMBER,
    MISSING_COLUMN,
    RejectionRule,
    validate_rows,
    is_accepted,
    with_verdict,
)
from tallyhouse.sources import decoding
from tallyhouse.sources.books import with_months
from tallyhouse.sources.layouts import STORE_ATTRIBUTES, Dialect, Layout
from tallyhouse.sources.scratch import stage

log = logging.getLogger(__name__)

VERDICT_COLUMNS = ["file_path", "kind", "folder_id", "verdict", "data_rows"]
ORIGIN_COLUMNS = ["file_path", "modified_at"]
# A file that matches a previously seen file on these columns is treated as unchanged.
FILE_VERSION_KEY = [*ORIGIN_COLUMNS, "size_bytes"]

_SHEET_KEY = ["file_path", "sheet_no"]
_UNREADABLE = RejectionRule(
    "unreadable",
    """CASE
        WHEN size_bytes = 0 THEN 'the file is empty'
        WHEN endswith(file_path, '.xls') THEN 'the old .xls format is not supported'
        ELSE error
    END""",
)
_NO_SHEET = RejectionRule(
    "no_sheet", "if(missing IS NULL, 'no sheet holds ' || kind || ' rows', NULL)"
)


@dataclass(frozen=True)
class CheckedExports:
    """Validation results for one export kind. `typed` holds the records if a merge staged them."""

    layout: Layout
    grid: DataFrame
    sheets: DataFrame
    verdicts: DataFrame
    typed: DataFrame | None = None

    @property
    def accepted(self) -> DataFrame:
        return self.verdicts.filter(is_accepted())

    @property
    def rejected(self) -> DataFrame:
        columns = ["file_path", "kind", "folder_id", "modified_at", "verdict", "reason"]
        return self.verdicts.filter(~is_accepted()).select(columns)

    def only(self, verdicts: DataFrame) -> "CheckedExports":
        """Return a copy restricted to the files in `verdicts`, without decoding them again."""
        return replace(self, verdicts=verdicts, typed=None)

    @cached_property
    def fingerprint(self) -> str | None:
        """Checksum of the accepted file versions and time formats, or None if none is accepted."""
        checksum_expr = bit_xor(
            xxhash64(*FILE_VERSION_KEY, string_array(self.layout.time_formats))
        )
        count, checksum = self.accepted.agg(F.count("*"), checksum_expr).first()
        return f"{count}:{checksum}" if count else None

    def records(self, after_seq: int = 0) -> DataFrame:
        """Return the typed rows of the accepted files, with month, store and source file columns.

        Wallet rows get sequence numbers following `after_seq`, ordered by file path and then in
        reverse row order, because statements list the newest transaction first.
        """
        files = self.accepted
        metadata_columns = [*STORE_ATTRIBUTES, "folder_id", *ORIGIN_COLUMNS]
        rows = _extract_data_rows(self.grid, self.sheets, self.layout)
        if self.layout.sequenced:
            files = with_first_seq(files, "file_path", after_seq).select(
                *metadata_columns, "first_seq"
            )
            rows = lookup_join(rows, files, ["file_path"])
            rows = rows.withColumn("txn_seq", expr("first_seq - row_no"))
            metadata_columns.append("txn_seq")
        else:
            rows = lookup_join(rows, files.select(metadata_columns), ["file_path"])
        return with_months(
            headers.parse_rows(rows, self.layout, metadata_columns), self.layout
        )

    def header_problems(self) -> DataFrame:
        """List missing, unexpected and duplicate headers per selected sheet of readable files."""
        actual = col("headers")
        expected = string_array(self.layout.headers)
        duplicates = F.filter(
            actual, lambda header, index: array_position(actual, header) <= index
        )
        problems = {
            "missing": headers.find_missing_headers(actual, self.layout),
            "unexpected": array_except(array_compact(actual), expected),
            "repeated": array_intersect(expected, duplicates),
        }
        map_args = [
            arg
            for name, header_list in problems.items()
            for arg in (lit(name), header_list)
        ]
        readable = self.verdicts.filter(col("verdict") != _UNREADABLE.verdict)
        return (
            self.sheets.join(readable, "file_path", "left_semi")
            .select("*", explode(create_map(map_args)).alias("problem", "listed"))
            .select(
                "file_path", "sheet_name", explode("listed").alias("header"), "problem"
            )
        )


@dataclass(frozen=True)
class ExportTree:
    """The export files of the configured stores.

    `files` is either a table that includes file content or a listing from `list_files`. File
    versions listed in `loaded` are skipped. If `files_per_folder` is set, only that many of the
    newest remaining files are selected per folder, and the number over the limit is logged.
    """

    files: DataFrame
    stores: DataFrame
    files_per_folder: int | None = None
    dialect: Dialect = Dialect()
    loaded: DataFrame | None = None

    def pick(self, layout: Layout) -> DataFrame:
        """List the exports of one kind to load, with store attributes but without file content."""
        listing = filter_loadable_exports(filter_by_kind(self.files, layout.kind))
        if self.loaded is not None:
            listing = join_on_file_version(listing, self.loaded, "left_anti")
        if self.files_per_folder is not None:
            _warn_if_over_limit(listing, self.files_per_folder, layout.kind)
            listing = select_newest_exports(listing, self.files_per_folder)
        return stage(lookup_join(listing, self.stores, ["folder_id"]), "export-listing")

    def check(
        self, layout: Layout, selected_files: DataFrame | None = None
    ) -> CheckedExports:
        """Validate the selected exports of one kind. Only their content is shuffled and decoded."""
        listing = self.pick(layout) if selected_files is None else selected_files
        layout = layout.in_dialect(self.dialect)
        grid = decode_listed_files(filter_by_kind(self.files, layout.kind), listing)
        sheets = stage(_select_sheets(grid, layout), "export-sheets")
        verdicts = stage(
            _compute_verdicts(listing, grid, sheets, layout), "export-verdicts"
        )
        return CheckedExports(layout, grid, sheets, verdicts)


def join_on_file_version(
    files: DataFrame, other_files: DataFrame, how: str
) -> DataFrame:
    """Join two file listings on the version key. The join is null-safe, so null timestamps match."""
    version = struct(*FILE_VERSION_KEY).alias("_version")
    right = other_files.select("*", version).drop(*FILE_VERSION_KEY)
    return files.select("*", version).join(right, "_version", how).drop("_version")


def _warn_if_over_limit(listing: DataFrame, limit: int, kind: str) -> None:
    folders_over_limit = (
        listing.groupBy(EXPORT_FOLDER_KEY).count().filter(col("count") > limit)
    )
    if skipped_count := folders_over_limit.agg(F.sum(col("count") - limit)).first()[0]:
        log.warning(
            "%d older %s exports are beyond the limit of %d per folder",
            skipped_count,
            kind,
            limit,
        )


def _select_sheets(grid: DataFrame, layout: Layout) -> DataFrame:
    is_selected = (
        col("sheet_name").isin(*layout.sheets)
        if layout.sheets
        else col("sheet_no") == 1
    )
    return (
        grid.filter(col("row_no").isin(0, layout.header_row))
        .filter(is_selected | col("file_path").endswith(".csv"))
        .groupBy(*_SHEET_KEY, "sheet_name")
        .agg(first("cells", ignorenulls=True).alias("cells"))
        .select(
            *_SHEET_KEY,
            "sheet_name",
            headers.normalize_headers("cells", layout).alias("headers"),
        )
        .select("*", *headers.resolve_column_positions("headers", layout))
    )


def _extract_data_rows(grid: DataFrame, sheets: DataFrame, layout: Layout) -> DataFrame:
    data_rows = grid.filter(col("row_no") > layout.header_row)
    return lookup_join(data_rows, sheets.drop("sheet_name", "headers"), _SHEET_KEY)


def _compute_verdicts(
    listing: DataFrame, grid: DataFrame, sheets: DataFrame, layout: Layout
) -> DataFrame:
    all_headers = flatten(collect_list("headers"))
    header_checks = sheets.groupBy("file_path").agg(
        headers.find_missing_headers(all_headers, layout).alias("missing")
    )
    row_checks = validate_rows(
        _extract_data_rows(grid, sheets, layout), ["file_path"], layout
    )
    check_results = (
        listing.join(decoding.get_decode_status(grid), "file_path", "left")
        .join(header_checks, "file_path", "left")
        .join(row_checks, "file_path", "left")
    )
    return (
        with_verdict(check_results, _UNREADABLE, _NO_SHEET, MISSING_COLUMN, BAD_NUMBER)
        .withColumn("data_rows", when(is_accepted(), coalesce_zero("data_rows")))
        .drop("error", "missing", "bad_cell")
    )
