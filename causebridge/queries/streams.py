"""Streaming queries that incrementally update tables from the available record files.

Rerunning a query with the same ``out_dir`` processes only new files.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from causebridge.operators.keys import common_spellings
from causebridge.plans.warehouse import Warehouse
from causebridge.queries.inputs import RECORDS, InputTables, open_warehouse
from causebridge.sources.scratch import materialize
from causebridge.streaming import monitors
from causebridge.streaming.feed import Feed

FILES_PER_BATCH = 1000

Monitor = Callable[[Warehouse, Feed, DataFrame], StreamingQuery]


def _run_available_now(
    start_monitor: Monitor, table_name: str, inputs: InputTables, out_dir: str | None
) -> DataFrame:
    warehouse = open_warehouse(inputs.spark, out_dir)
    spellings = warehouse.table("common_spellings")
    if not spellings.exists():
        spellings.overwrite(common_spellings(inputs.records))
    source = Feed(inputs.path(RECORDS), FILES_PER_BATCH, spellings=spellings.read())
    start_monitor(warehouse, source, materialize(inputs.resolver)).awaitTermination()
    return warehouse.table(table_name).read()


def stream_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update coverage and precision metrics per arrival date."""
    inputs = InputTables(spark, data_dir)
    return _run_available_now(
        monitors.start_coverage, monitors.DAILY_COVERAGE, inputs, out_dir
    )


def stream_unmapped_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the work list of unmapped keys, flagging each once three facilities have used it."""
    inputs = InputTables(spark, data_dir)
    return _run_available_now(
        monitors.start_work_list, monitors.WORK_LIST, inputs, out_dir
    )


def stream_weekly_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update weekly clinical visits per code, including late records and dropping duplicates."""
    inputs = InputTables(spark, data_dir)
    return _run_available_now(
        monitors.start_weekly_series, monitors.WEEKLY_SERIES, inputs, out_dir
    )
