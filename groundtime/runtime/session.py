"""Spark performance tuning settings. None of them affects query results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings that only take effect when Spark starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A single job overflows the default codegen cache of 100 classes, and streaming micro-batches reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing each column's Python call site slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

RUNTIME_DEFAULTS = {
    # The JVM does not JIT-compile methods above this size, which whole-stage codegen exceeds when cleaning
    # 50 columns. Falling back to per-operator execution is about twice as fast for such stages.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when the build side's partitions are small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Without this cap, a file stream launches one listing task per new file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "128",
    # Adaptive query execution regenerates the plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
}


def _default_shuffle_partitions(spark: SparkSession) -> int:
    """Return three partitions per core. Clusters may still be scaling up, so use at least Spark's default of 200."""
    context = spark.sparkContext
    return max(
        3 * context.defaultParallelism, 1 if context.master.startswith("local") else 200
    )


def apply_runtime_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``RUNTIME_DEFAULTS`` and the shuffle partition count where not already set, and return the session."""
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(_default_shuffle_partitions(spark))
    }
    for key, value in (RUNTIME_DEFAULTS | shuffle_settings).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, use the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("groundtime").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return apply_runtime_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )
