"""Spark session setup for the CLI; library functions accept any session."""

import sys
from collections.abc import Mapping

from pyspark import cloudpickle
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every column operation slows planning severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single build exceeds the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Above this many groups per task (default 128), sketches fall back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Lets a task write to several year partitions concurrently instead of sorting its rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "12",
    # The default, INT96, has no column statistics, which prevents data skipping on arrival time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session; master and resources come from ``settings`` or spark-submit."""
    return (
        SparkSession.builder.appName("causebridge")
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def register_pickle_by_value(*module_names: str) -> None:
    """Register modules for pickling by value so that executors do not need them installed."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])
