"""Staging of intermediate results in the cluster's shared checkpoint directory.

All data is written to a uniquely named subdirectory that this process creates and that is deleted
when the application exits. Nothing else in the shared directory is modified.
"""

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.storage import ManagedFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"
# Environment variable for the scratch directory of a local session with no checkpoint directory.
# If it is also unset, Spark's SQL warehouse directory is used.
LOCAL_SCRATCH = "TALLYHOUSE_LOCAL_SCRATCH"
# Cap rows per file: duplicates compress so well that one input split could hold too many rows.
ROWS_PER_FILE = 2_000_000

_application_folders: dict[str, ManagedFolder] = {}
_current_folder: ContextVar[ManagedFolder | None] = ContextVar(
    "scratch_folder", default=None
)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused path that is accessible to all executors."""
    folder = _current_folder.get() or _get_application_folder(spark)
    return f"{folder.path}/{purpose}-{uuid.uuid4().hex}"


def stage(
    rows: DataFrame,
    purpose: str,
    spark: SparkSession | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Materialize a DataFrame as Parquet and read it back, optionally in another session.

    The staged data survives executor loss. Unlike a checkpoint, it supports column pruning and
    gives Spark accurate size statistics for broadcast decisions.
    """
    spark = spark or rows.sparkSession
    path = scratch_path(spark, purpose)
    rows.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage_result(
    spark: SparkSession, purpose: str, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of `build_fn` and delete any intermediate data it staged."""
    path = scratch_path(spark, purpose)
    with short_lived_scratch(spark):
        result_df = build_fn()
        result_df.write.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete data staged inside the block on exit, so long-running streams do not accumulate it."""
    folder = ManagedFolder(spark, _get_application_folder(spark).path, "batch")
    token = _current_folder.set(folder)
    try:
        yield
    finally:
        _current_folder.reset(token)
        folder.discard()


def _get_application_folder(spark: SparkSession) -> ManagedFolder:
    shared_path = _get_shared_folder(spark)
    if shared_path not in _application_folders:
        folder = ManagedFolder(spark, shared_path, "tallyhouse")
        folder.discard_at_exit()
        _application_folders[shared_path] = folder
    return _application_folders[shared_path]


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        folder = os.environ.get(LOCAL_SCRATCH) or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
    return folder.rstrip("/")
