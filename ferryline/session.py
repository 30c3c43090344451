"""Recommended Spark settings for the sync. The library also works with any other SparkSession."""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Speculative execution of a sending task would duplicate its requests and break their ordering.
    "spark.speculation": "false",
    # Let adaptive query execution split skewed join partitions at runtime.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Listing up to this many directories on the driver is faster than launching a job to do it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Polls and triggers repeatedly build the same large set of small plans.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Unlike the default INT96, this type has statistics, so the lookback filter can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def create_session_builder(app_name: str = "ferryline") -> SparkSession.Builder:
    """Return a session builder with the recommended settings, which the caller can configure further."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)
