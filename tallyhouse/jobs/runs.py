"""Runs a job's independent tasks concurrently and records the outcome of each."""

import logging
import time
import uuid
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.concurrency import run_concurrently
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DONE = "done"
FAILED = "failed"
SKIPPED = "skipped"
_MAX_LOGGED_EXAMPLES = 5


class TaskResult(NamedTuple):
    task: str
    status: str
    seconds: float
    detail: str


class Run:
    """One execution of a job. When a task fails, only the tasks that depend on it are skipped."""

    def __init__(self, warehouse: Warehouse, job: str):
        self.warehouse = warehouse
        self.outcomes: list[TaskResult] = []
        self.results: dict[str, object] = {}
        self._identity = {
            "run_id": uuid.uuid4().hex,
            "job": job,
            "started_at": datetime.now(UTC),
        }

    def perform(self, tasks: dict[str, Callable], needs: Iterable[str] = ()) -> None:
        if missing := ", ".join(name for name in needs if name not in self.results):
            log.error("skipping %s, which needs %s", ", ".join(tasks), missing)
            self.outcomes += [
                TaskResult(name, SKIPPED, 0.0, f"needs {missing}") for name in tasks
            ]
            return
        attempts = [partial(self._attempt, name, task) for name, task in tasks.items()]
        self.outcomes += run_concurrently(self.warehouse.spark, attempts)

    def finish(self) -> "Run":
        """Append the task outcomes to the warehouse's run_log table."""
        entries = [self._identity | outcome._asdict() for outcome in self.outcomes]
        log_df = self.warehouse.spark.createDataFrame(pa.Table.from_pylist(entries))
        self.warehouse.table("run_log").append(log_df.hint("rebalance"))
        return self

    def raise_if_failed(self) -> None:
        if failures := [
            f"{o.task}: {o.detail}" for o in self.outcomes if o.status == FAILED
        ]:
            raise RuntimeError("; ".join(failures))

    def _attempt(self, name: str, task: Callable) -> TaskResult:
        start_time = time.monotonic()
        status = DONE
        detail = ""
        try:
            self.results[name] = task()
        except Exception as error:
            log.exception("task %s failed", name)
            status, detail = FAILED, f"{type(error).__name__}: {error}"
        return TaskResult(name, status, time.monotonic() - start_time, detail)


def warn_if_any_rows(rows: DataFrame, label: str) -> None:
    """Log a warning with the row count and a few examples, unless `rows` is empty."""
    examples = rows.take(_MAX_LOGGED_EXAMPLES)
    if examples:
        count = len(examples) if len(examples) < _MAX_LOGGED_EXAMPLES else rows.count()
        log.warning(
            "%s: %d, such as %s", label, count, [tuple(row) for row in examples]
        )
