"""SparkSession configuration for the CLI. Library functions work with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Series data compresses so well that the 1 MB default would leave most cores idle on moderate inputs.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A job generates several hundred classes, so the default cache size of 100 would cause repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression more than doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("shelfcast").config(
        map={**SESSION_OPTIONS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
