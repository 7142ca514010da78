"""Spark session setup with settings tuned for the jobs. None of the settings affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions at run time, even if that costs an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Write a feed's product and issue partitions concurrently to avoid sorting the wide rows.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # A nightly run generates far more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording a Python call site for each column expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("nightkeep").config(
        map=SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
