"""Decodes export files of widely varying sizes into a single DataFrame of cell rows (the grid)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.ordered import OrderedGroups, row_number
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources import decoding
from tallyhouse.sources.decoding import CSV, WORKBOOK, filter_by_extension
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import empty_dataframe

# Decoding is slow, so each task gets far fewer bytes than it would in a regular scan.
_BYTES_PER_TASK = 16 * 1024 * 1024
# Small output files let downstream tasks read one decoding task's rows in parallel.
_ROWS_PER_GRID_FILE = 50_000


def decode_listed_files(files: DataFrame, listing: DataFrame) -> DataFrame:
    """Decode the listed files into a grid, materialized so that nothing is decoded twice.

    Each workbook is decoded by a single task, while CSV files are split into byte ranges. Other
    file types produce no rows.
    """
    size_exprs = (
        f"sum(size_bytes) FILTER (WHERE endswith(file_path, '{ext}'))"
        for ext in (WORKBOOK, CSV)
    )
    workbook_bytes, csv_bytes = listing.selectExpr(*size_exprs).first()
    grids = []
    if workbook_bytes is not None:
        workbooks = distribute_files_by_size(
            files, filter_by_extension(listing, WORKBOOK), workbook_bytes
        )
        grids.append(decoding.decode_workbooks(workbooks))
    if csv_bytes is not None:
        grids.append(decoding.decode_csv(files.join(listing, "file_path", "left_semi")))
    if not grids:
        return empty_dataframe(
            files.sparkSession, StructType.fromDDL(decoding.GRID_SCHEMA)
        )
    return stage(union_by_name(grids), "export-grid", rows_per_file=_ROWS_PER_GRID_FILE)


def get_decoded_rows(grid: DataFrame) -> DataFrame:
    """Return the cell rows of files that were fully decoded without errors."""
    valid_files = stage(
        decoding.get_decode_status(grid).filter("error IS NULL"), "decoded-files"
    )
    return lookup_join(
        grid.filter("row_no > 0").drop("error"), valid_files, ["file_path"], "left_semi"
    )


def distribute_files_by_size(
    files: DataFrame, listing: DataFrame, total_bytes: int
) -> DataFrame:
    """Assign the listed files to partitions round-robin, in descending order of size.

    Hash partitioning would occasionally put several of a large store's files in one task,
    creating a straggler.
    """
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(parallelism, total_bytes // _BYTES_PER_TASK)
    sizes = listing.selectExpr("file_path", "size_bytes", "true AS listed")
    by_size = OrderedGroups.of(sizes, ["listed"], [desc("size_bytes"), "file_path"])
    assignments = by_size.scan(n=row_number()).rows.selectExpr(
        "file_path", f"int(n % {num_tasks}) AS _task"
    )
    return (
        files.join(assignments, "file_path")
        .repartitionById(num_tasks, "_task")
        .drop("_task")
    )
