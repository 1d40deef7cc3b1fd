"""Fault injection helpers for testing job recovery."""

import threading
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import SparkSession

from tallyhouse.sources.tables import Table


@contextmanager
def failing_commits(name: str):
    """Make writes to the named table fail after writing data files but before committing."""
    original_save = Table._save

    def save_then_fail(table: Table, *args) -> None:
        original_save(table, *args)
        if table.path.endswith(f"/{name}"):
            raise OSError("stopped for the test")

    with patch.object(Table, "_save", save_then_fail):
        yield


@contextmanager
def losing_shuffle_output(spark: SparkSession, every_seconds: float = 1.5):
    """Simulate executor loss by periodically dropping all shuffle output, forcing recomputation.

    Yields a set that is populated on exit with the IDs of the stages that were retried.
    """
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark.sparkContext.statusTracker()
    retried_stages = set()
    stop_event = threading.Event()

    def drop_shuffle_output() -> None:
        while not stop_event.wait(every_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    existing_job_ids = set(tracker.getJobIdsForGroup())
    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield retried_stages
    finally:
        stop_event.set()
        thread.join()
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - existing_job_ids)
    stages = (
        tracker.getStageInfo(stage_id)
        for job in jobs
        if job
        for stage_id in job.stageIds
    )
    retried_stages.update(
        stage.stageId for stage in stages if stage and stage.currentAttemptId > 0
    )
