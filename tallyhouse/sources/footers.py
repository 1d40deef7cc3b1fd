"""Reads column statistics from Parquet footers to avoid scanning rows."""

import logging
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.tables import Partitions, Table

log = logging.getLogger(__name__)

# Only the DataSource V2 Parquet reader supports aggregate pushdown. It produces worse plans for
# other queries, so it is enabled in a separate session.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}
_pushdown_sessions: WeakKeyDictionary[SparkSession, SparkSession] = WeakKeyDictionary()


def get_column_max(table: Table, column: str) -> int | None:
    """Return the maximum of an integer column, or None if it has no values.

    Rows are scanned only when footer statistics are unusable: a file where the column is all null
    has no maximum, and in a partition with deleted rows the maximum may come from a deleted row.
    """
    deleted_counts = table.struck_rows()
    partitions_with_deletes = {
        partition for partition, count in deleted_counts.items() if count
    }
    try:
        maxima = [
            read_max_from_footers(
                table, column, set(deleted_counts) - partitions_with_deletes
            ).first()[0]
        ]
    except (Py4JJavaError, PySparkException) as error:
        if "No min/max found" not in str(error):
            raise
        log.warning(
            "%s has files without a maximum of %s, and is scanned", table.path, column
        )
        return table.read().agg(F.max(column)).first()[0]
    if partitions_with_deletes:
        maxima.append(table.read(partitions_with_deletes).agg(F.max(column)).first()[0])
    return max((value for value in maxima if value is not None), default=None)


def read_max_from_footers(
    table: Table, column: str, partitions: Partitions = None
) -> DataFrame:
    """Return one row with the column's maximum, from footers of partitions without deleted rows."""
    if table.spark not in _pushdown_sessions:
        _pushdown_sessions[table.spark] = _create_pushdown_session(table.spark)
    pushdown_table = Table(
        _pushdown_sessions[table.spark], table.path, table.partition_by, table.bucket_by
    )
    return pushdown_table.read(partitions).agg(F.max(column))


def _create_pushdown_session(spark: SparkSession) -> SparkSession:
    """Create a session with aggregate pushdown that inherits the file system config of `spark`."""
    session = spark.newSession()
    fs_conf = {
        name: value
        for name, value in spark.conf.getAll.items()
        if name.startswith("fs.")
    }
    for name, value in (fs_conf | _AGGREGATE_PUSHDOWN_CONF).items():
        session.conf.set(name, value)
    return session
