"""SparkSession factory with the configuration that the jobs are tuned for."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Stores below the hot-key threshold can still skew joins, so split skewed partitions
    # even when that adds a shuffle downstream.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when every partition is small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A month-end close generates more classes than the default cache holds, and streams reuse them.
    "spark.sql.codegen.cache.maxEntries": "3000",
    # Capturing a Python call site per expression dominates planning time for wide journals.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every runtime plan update regenerates the explain string for the UI, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
    # No job adds its own classes, so all sessions and streams can share compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Recommended executor JVM options: wide journals generate a lot of code, with very long methods.
JAVA_OPTIONS = (
    "-XX:+UseParallelGC -XX:-DontCompileHugeMethods -XX:ReservedCodeCacheSize=512m"
)


def build_session(
    app_name: str = "tallyhouse", settings: dict | None = None
) -> SparkSession:
    """Get or create a session. The master and resources are left to `spark-submit`."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()
