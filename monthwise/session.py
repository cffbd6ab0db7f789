"""Build a SparkSession tuned for panel jobs. The jobs also work with any other session."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Static settings that cannot be changed after Spark starts.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming jobs and training loops rerun the same plans, so cache more generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults applied only when unset in the session. They do not affect query results.
_DEFAULT_SETTINGS = {
    # A panel compresses to about four bytes per row and a series row holds hundreds of
    # months, so a few hundred kilobytes are enough to justify a separate task.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Avoid writing a small cached batch as one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Streaming state retains every update seen, so use RocksDB to keep it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SETTINGS_LOCK = threading.Lock()


def apply_default_settings(spark: SparkSession) -> list[str]:
    """Apply partitioning and state store defaults where unset, and return the keys applied."""
    sc = spark.sparkContext
    defaults = dict(_DEFAULT_SETTINGS)
    if sc.master.startswith("local["):
        # AQE cannot coalesce streaming state partitions, and local mode needs only a few.
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def borrowed_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply the defaults temporarily, while a stream starts and copies the session config."""
    with _SETTINGS_LOCK:
        applied_keys = apply_default_settings(spark)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `settings` take precedence over all other configuration.

    Omit `master` when running under spark-submit.
    """
    builder = SparkSession.builder.appName("monthwise")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    apply_default_settings(spark)
    return spark
