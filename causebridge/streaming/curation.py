"""Streaming jobs that update curated tables as record files and corrections arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from causebridge.operators.curation import curate
from causebridge.operators.resolver import validate_unique_keys
from causebridge.plans.corrections import merge_corrections, refresh_monthly_totals
from causebridge.plans.warehouse import Warehouse
from causebridge.schema import CORRECTION_SCHEMA, RECORD_SCHEMA
from causebridge.sources.tables import COMPRESSION
from causebridge.streaming.feed import Feed

CURATED_STREAM = "curated_stream"


def start_curation(
    warehouse: Warehouse, feed: Feed, resolver: DataFrame
) -> StreamingQuery:
    """Resolve each incoming record's code and append the result to the ``curated_stream`` table.

    The job is stateless and needs no shuffle. The file sink's log provides exactly-once semantics.
    """
    validate_unique_keys(resolver)
    records_df = feed.read(warehouse.spark, RECORD_SCHEMA)
    curated_df = curate(records_df, resolver, feed.label_col, feed.spellings)
    writer = feed.writer(curated_df, warehouse, CURATED_STREAM)
    return writer.start(
        warehouse.path(CURATED_STREAM), "parquet", compression=COMPRESSION
    )


def start_corrections(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Merge incoming corrections into the curated table and refresh its monthly totals.

    The checkpoint is scoped to the table's build ID, so all corrections in the feed are replayed
    after a rebuild from raw records.
    """

    def merge_batch(corrections_df: DataFrame, _batch_id: int) -> None:
        merge_corrections(warehouse, corrections_df)
        refresh_monthly_totals(warehouse)

    job_name = f"corrections-{warehouse.curated_version().build_id}"
    refresh_monthly_totals(warehouse)
    corrections_df = feed.read(warehouse.spark, CORRECTION_SCHEMA)
    return (
        feed.writer(corrections_df, warehouse, job_name)
        .foreachBatch(merge_batch)
        .start()
    )
