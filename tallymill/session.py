"""SparkSession defaults for the CLI, and library-specific configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # An update batch generates more classes than the default cache size of 100, so each batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Each job has a single session, so a per-session class loader only slows compilation of generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Spark 4.1 can incorrectly treat union branches as co-partitioned and skip a required shuffle.
    "spark.sql.unionOutputPartitioning": "false",
    # Capturing the Python call site of every column expression makes plan construction several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@dataclass(frozen=True)
class ConfigLimit:
    """An integer limit that can be overridden in the Spark session config. It affects query plans, never results."""

    key: str
    default: int

    def value(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum uncompressed size of a broadcast table.
BROADCAST_LIMIT_BYTES = ConfigLimit(
    "spark.tallymill.broadcastLimitBytes", 64 * 1024 * 1024
)
# Keys with at most this many rows are never split across tasks, regardless of their share of the table.
MIN_HOT_KEY_ROWS = ConfigLimit("spark.tallymill.minHotKeyRows", 20_000)
# Target rows per task, used to choose the task count for steps that hold their rows in memory.
ROWS_PER_TASK = ConfigLimit("spark.tallymill.rowsPerTask", 1_000_000)


def build_session(
    app_name: str = "tallymill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `settings` override the defaults, and both override the `spark-submit` config."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within a `with` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
