"""Helpers for inspecting the Spark query plans of DataFrames and writes."""

from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from tallyhouse.sources.tables import Table


def get_optimized_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@contextmanager
def recorded_scans():
    """Yield a list that records the first root path of each Parquet scan in a write or collect."""
    paths = []

    def record_scan_paths(df: DataFrame) -> None:
        leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName().startswith("Scan parquet"):
                paths.append(leaf.relation().location().rootPaths().head().toString())

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        record_scan_paths(writer._df)
        original_write(writer, *args, **kwargs)

    def record_and_collect(df: DataFrame) -> list:
        record_scan_paths(df)
        return original_collect(df)

    original_write = DataFrameWriter.parquet
    original_collect = ClassicDataFrame.collect
    with (
        patch.object(DataFrameWriter, "parquet", record_and_write),
        patch.object(ClassicDataFrame, "collect", record_and_collect),
    ):
        yield paths


@contextmanager
def recorded_writes():
    """Yield a dict that maps each table name to the optimized plan of its latest write."""
    original_write, plans = Table._write, {}

    def record_and_write(table: Table, df: DataFrame, *args, **kwargs) -> None:
        plans[table.path.rpartition("/")[2]] = get_optimized_plan(df)
        original_write(table, df, *args, **kwargs)

    with patch.object(Table, "_write", record_and_write):
        yield plans
