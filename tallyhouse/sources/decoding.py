"""Decodes export files into a grid: rows of text cells for each sheet.

A grid contains three row types:

* data rows, with row_no starting at 1;
* one marker per sheet, with row_no 0, so that empty sheets are still recorded;
* one end-of-file marker per file, with a null row_no and an `error` if decoding failed.

Corruption may only be detected at the end of a file, after its rows have been emitted. Rows are
therefore valid only if the end-of-file marker has no error, which avoids buffering or rereading.
"""

import gc
import sys
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyhouse.sources import workbook
from tallyhouse.sources.csv_records import RANGE_BYTES, parse_csv_records
from tallyhouse.sources.file_tree import read_file_contents

WORKBOOK, CSV = ".xlsx", ".csv"
GRID_SCHEMA = (
    "file_path string, sheet_no int, sheet_name string, row_no int, cells array<string>, "
    "error string"
)
_GRID_ARROW_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "sheet_no": pa.int32(),
        "sheet_name": pa.string(),
        "row_no": pa.int32(),
        "cells": pa.list_(pa.string()),
        "error": pa.string(),
    }
)
_ROWS_PER_BATCH = 4096

# Pickle the workbook reader by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(workbook)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def filter_by_extension(files: DataFrame, extension: str) -> DataFrame:
    return files.filter(col("file_path").endswith(extension))


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Decode the .xlsx files into a grid.

    A workbook is a zip archive and is read by a single task; the format limits a sheet to about a
    million rows. Parallelism follows the partitioning of `files`.
    """
    return read_file_contents(filter_by_extension(files, WORKBOOK)).mapInArrow(
        stream_workbooks, GRID_SCHEMA
    )


def decode_csv(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Decode the .csv files into a grid, treating each as one sheet with an empty name."""
    records, statuses = parse_csv_records(filter_by_extension(files, CSV), range_bytes)
    marker_row_no = expr("explode(if(error IS NULL, array(0, NULL), array(NULL)))")
    rows = records.unionByName(
        statuses.withColumn("row_no", marker_row_no), allowMissingColumns=True
    )
    sheet_exprs = [
        "if(row_no >= 0, 1, NULL) AS sheet_no",
        "if(row_no >= 0, '', NULL) AS sheet_name",
    ]
    return rows.selectExpr("file_path", *sheet_exprs, "row_no", "cells", "error")


def get_decode_status(grid: DataFrame) -> DataFrame:
    """Return the decode `error` for each file_path, or null if it decoded successfully."""
    return grid.filter("row_no IS NULL").select("file_path", "error")


def stream_workbooks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the files' grid rows in batches as they are read. Runs on executors."""
    files = (
        pair
        for b in batches
        for pair in zip(b["file_path"].to_pylist(), b["file_bytes"])
    )
    rows = (
        (path, *row)
        for path, content in files
        for row in _workbook_rows(content.as_py())
    )
    while batch_rows := _read_batch_without_gc(rows):
        yield pa.record_batch(list(zip(*batch_rows)), schema=_GRID_ARROW_SCHEMA)


def _read_batch_without_gc(rows: Iterator[tuple]) -> list[tuple]:
    """Read one batch with GC disabled. XML trees have no reference cycles to scan for."""
    gc_was_enabled = gc.isenabled()
    gc.disable()
    try:
        return list(islice(rows, _ROWS_PER_BATCH))
    finally:
        if gc_was_enabled:
            gc.enable()


def _workbook_rows(content: bytes) -> Iterator[tuple]:
    error_message = None
    try:
        for sheet_no, (name, sheet) in enumerate(
            workbook.Workbook(content).sheets(), start=1
        ):
            yield sheet_no, name, 0, None, None
            for row_no, cells in sheet:
                yield sheet_no, name, row_no, cells, None
    except MemoryError:
        raise
    except Exception as error:
        error_message = f"{type(error).__name__}: {error}"
    yield None, None, None, None, error_message
