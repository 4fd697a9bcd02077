"""SparkSession setup with configuration tuned for these jobs. None of the settings affect results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SPARK_CONF = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The history window functions are compute-heavy, so even small partitions justify their own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Let Spark clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The feature plan alone generates more classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Reduce driver overhead: Spark re-renders the plan after each stage and records each expression's Python call site.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def start_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession with the recommended configuration, extended or overridden by ``options``."""
    return (
        SparkSession.builder.appName("turnout")
        .config(map={**RECOMMENDED_SPARK_CONF, **(options or {})})
        .getOrCreate()
    )
