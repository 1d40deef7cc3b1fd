"""Control totals collected as observed metrics while Spark writes the rows."""

from concurrent.futures import Future
from threading import Thread

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

# Each store's checksum weight is a hash between 1 and this value.
_MAX_CHECKSUM_WEIGHT = 1_000_003
# Observed metrics arrive through the listener queue, which may drop events when the driver is busy.
_TIMEOUT_SECONDS = 60


class Tally:
    """Observes the total of an amount. Use the `rows` attribute in place of the input DataFrame.

    A second total, weighted by store, acts as a checksum that detects amounts moving between stores.
    """

    def __init__(self, rows: DataFrame, amount: str):
        self._observation = Observation()
        weight_sql = f"int(pmod(xxhash64(folder_id), {_MAX_CHECKSUM_WEIGHT}) + 1)"
        df = rows.withColumn("_plain", expr(f"coalesce({amount}, 0)"))
        df = df.withColumn("_weighed", expr(f"_plain * {weight_sql}"))
        totals = (
            expr(f"coalesce(sum(_{name}), 0) AS {name}")
            for name in ("plain", "weighed")
        )
        self.rows = df.observe(self._observation, *totals).drop("_plain", "_weighed")

    def agrees_with(self, other: "Tally") -> bool:
        """Return whether both sets of totals match. Call this after both DataFrames have been written.

        On False, recompute the totals rather than raising an error. Tasks retried after an executor
        loss are counted twice, and metrics may be missing, e.g. for a DataFrame known to be empty.
        """
        totals = self._totals()
        return bool(totals) and totals == other._totals()

    def _totals(self) -> dict | None:
        future = Future()

        def wait_for_metrics() -> None:
            try:
                future.set_result(self._observation.get)
            except Exception as error:
                future.set_exception(error)

        Thread(target=wait_for_metrics, daemon=True).start()
        try:
            return None if future.exception(_TIMEOUT_SECONDS) else future.result()
        except TimeoutError:
            return None
