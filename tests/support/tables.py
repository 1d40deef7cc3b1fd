"""Helpers for writing, reading and comparing small tables represented as lists of dicts."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import portable_sql
from tallyhouse.sources.inputs import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input schema. Columns missing from a row are null."""
    columns = (column.split() for column in SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema({c: _ARROW_TYPES[dtype] for c, dtype in columns})
    )


def make_input_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_inputs(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_inputs(folder: str | Path) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in SCHEMAS
    }


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(statement: str, folder: str | Path) -> list[dict]:
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection.sql(statement).to_arrow_table().to_pylist()


def run_sql_definition(name: str, folder: str | Path) -> list[dict]:
    """Run the named SQL definition in DuckDB against an input folder and return its rows."""
    return run_sql(portable_sql.build_statement(name), folder)


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that rows, duplicate counts and column order match, ignoring row order."""
    actual = _to_multiset(actual)
    expected = _to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert not unexpected and not missing, (
        f"{len(unexpected)} surplus rows, such as {unexpected[:2]}; "
        f"{len(missing)} lacking, such as {missing[:2]}"
    )


def pick(rows: list[dict], columns: list[str]) -> list[dict]:
    return [{column: row[column] for column in columns} for row in rows]


def _to_multiset(rows: DataFrame | list[dict]) -> Counter:
    rows = rows if isinstance(rows, list) else collect_rows(rows)
    return Counter(
        tuple((name, tuple(v) if isinstance(v, list) else v) for name, v in row.items())
        for row in rows
    )
