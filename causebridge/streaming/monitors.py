"""Streaming aggregations that monitor coverage, unmapped labels and weekly visits."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from causebridge.functions.columns import present, sum_or_zero, sum_columns
from causebridge.functions.dates import (
    STUDY_PERIOD,
    StudyPeriod,
    arrival_date,
    care_week,
)
from causebridge.functions.lines import has_key, is_clinical, is_mapped
from causebridge.operators.coverage import precision_counts
from causebridge.operators.curation import coded
from causebridge.operators.joins import lookup_join
from causebridge.operators.ordering import top_per_group
from causebridge.operators.screening import line_hash
from causebridge.operators.skew import deduplicate_stream
from causebridge.plans.upsert import upsert
from causebridge.plans.warehouse import Warehouse
from causebridge.schema import (
    ARRIVAL,
    CODE,
    COUNT,
    FACILITY,
    KEY,
    LABEL,
    RECORD_ID,
    RECORD_SCHEMA,
)
from causebridge.streaming.feed import Feed, start_update_stream

DAILY_COVERAGE = "daily_coverage"
LABEL_SIGHTINGS = "label_sightings"
WORK_LIST = "label_work_list"
WEEKLY_SERIES = "weekly_series"


def _read_record_stream(warehouse: Warehouse, feed: Feed) -> DataFrame:
    return feed.read(warehouse.spark, RECORD_SCHEMA).withColumnRenamed(
        feed.label_col, LABEL
    )


def start_coverage(
    warehouse: Warehouse, feed: Feed, resolver: DataFrame
) -> StreamingQuery:
    """Maintain ``daily_coverage``: record counts by precision for each UTC arrival date.

    The state store holds one row per date.
    """
    records_df = coded(_read_record_stream(warehouse, feed), resolver, feed.spellings)
    daily_df = records_df.groupBy(arrival_date()).agg(*precision_counts())
    upsert_batch = partial(
        upsert, warehouse.table(DAILY_COVERAGE), keys=["arrival_date"]
    )
    return start_update_stream(
        feed.writer(daily_df, warehouse, DAILY_COVERAGE), upsert_batch, warehouse.spark
    )


def work_list(usage_df: DataFrame, raise_after: int) -> DataFrame:
    """Aggregate per-facility label usage into one row per key.

    ``raised_at`` is when the key reached ``raise_after`` facilities, or null if it has not yet.
    """
    first_facilities_df = top_per_group(
        usage_df.filter(present(FACILITY)), [KEY], ["first_seen"], raise_after, "place"
    )
    flagged_df = first_facilities_df.filter(F.col("place") == raise_after)
    key_stats_df = usage_df.groupBy(KEY).agg(
        *sum_columns("records"),
        F.count(FACILITY).alias("facilities"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return key_stats_df.join(
        flagged_df.select(KEY, F.col("first_seen").alias("raised_at")), KEY, "left"
    )


def start_work_list(
    warehouse: Warehouse, feed: Feed, resolver: DataFrame, raise_after: int = 3
) -> StreamingQuery:
    """Maintain ``label_work_list``: unmapped keys, flagged once used by ``raise_after`` facilities.

    State is grouped by key and facility, so a hot key used by every facility is spread across all
    state partitions. Each batch re-aggregates only its own keys and reads only the table partitions
    that contain them.
    """
    usage_df = (
        coded(_read_record_stream(warehouse, feed), resolver, feed.spellings)
        .filter(has_key() & ~is_mapped())
        .groupBy(KEY, FACILITY)
        .agg(
            F.count("*").alias("records"),
            F.min(ARRIVAL).alias("first_seen"),
            F.max(ARRIVAL).alias("last_seen"),
        )
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        usage_table = warehouse.table(LABEL_SIGHTINGS)
        upsert(usage_table, batch_df, [KEY, FACILITY])
        keys_df = batch_df.select(KEY).distinct()
        affected_df = lookup_join(
            usage_table.read_holding(keys_df), keys_df, [KEY], "left_semi"
        )
        upsert(warehouse.table(WORK_LIST), work_list(affected_df, raise_after), [KEY])

    return start_update_stream(
        feed.writer(usage_df, warehouse, WORK_LIST), upsert_batch, warehouse.spark
    )


def start_weekly_series(
    warehouse: Warehouse,
    feed: Feed,
    resolver: DataFrame,
    period: StudyPeriod = STUDY_PERIOD,
) -> StreamingQuery:
    """Maintain ``weekly_series``: clinical visits per week and code, deduplicating resent records.

    A duplicate can arrive at any time, so the state store retains the ID and hash of every clinical
    record in the period.
    """
    records_df = _read_record_stream(warehouse, feed).filter(period.covers_record())
    clinical_df = (
        coded(records_df, resolver, feed.spellings)
        .filter(is_clinical())
        .select(RECORD_ID, line_hash(records_df), care_week(), CODE, COUNT)
    )
    weekly_df = (
        deduplicate_stream(clinical_df, [RECORD_ID, "line_hash"])
        .groupBy("week_start", CODE)
        .agg(F.count("*").alias("records"), sum_or_zero(COUNT).alias("visits"))
    )
    upsert_batch = partial(
        upsert, warehouse.table(WEEKLY_SERIES), keys=["week_start", CODE]
    )
    return start_update_stream(
        feed.writer(weekly_df, warehouse, WEEKLY_SERIES), upsert_batch, warehouse.spark
    )
