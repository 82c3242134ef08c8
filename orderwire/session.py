"""Spark session setup and the default configuration that the jobs rely on."""

from pyspark.sql import SparkSession

RUNTIME_DEFAULTS = {
    # Split skewed join partitions even if this adds a shuffle for the downstream aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Cap the batch size: a Python worker holds each batch and its parsed output in memory, and page size is unbounded.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**23),
    # Use RocksDB because streaming state retains every event id seen and would outgrow the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_defaults(spark: SparkSession) -> None:
    """Apply ``RUNTIME_DEFAULTS`` without overriding values already set on the session."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def build_session(
    app_name: str, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The master and resources come from ``spark-submit`` or ``settings``."""
    options = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # The UI is disabled, so avoid generating a detailed plan description on every re-plan.
        "spark.sql.ui.explainMode": "simple",
        # Recording the Python call site costs a dozen JVM round trips per column.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A run compiles several hundred classes. These two settings let the next run or micro-batch reuse them.
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.sql.artifact.isolation.enabled": "false",
        **(settings or {}),
    }
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
