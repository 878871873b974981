"""Queries for time series and the breaks caused by classification or form changes."""

from pyspark.sql import DataFrame, SparkSession

from causebridge.operators import series, trends
from causebridge.operators.classification import coded_entries
from causebridge.queries.inputs import InputTables


def series_by_break_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each management group's monthly series by whether its causes change chapter."""
    inputs = InputTables(spark, data_dir)
    return series.build_series_by_break_risk(inputs.records, inputs.resolver)


def weekly_group_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled weekly visit counts per clinical group."""
    inputs = InputTables(spark, data_dir)
    return series.build_weekly_group_series(inputs.records, inputs.resolver)


def series_break_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the change in each chapter's annual visits due to reclassification alone."""
    inputs = InputTables(spark, data_dir)
    return series.series_break_bridge(
        inputs.records, inputs.resolver, coded_entries(inputs.sheet)
    )


def wording_changeover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each label for a code was in use at each facility."""
    inputs = InputTables(spark, data_dir)
    return series.wording_changeover(inputs.records, inputs.resolver)


def operational_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate administrative lines into monthly indicators per facility."""
    inputs = InputTables(spark, data_dir)
    return series.summarize_operational_activity(inputs.records, inputs.resolver)


def comparable_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year change per reported day for facilities present in both years."""
    inputs = InputTables(spark, data_dir)
    return series.comparable_year_change(inputs.records, inputs.resolver)


def seasonal_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest year's weekly visits with each group's fitted trend and seasonality."""
    inputs = InputTables(spark, data_dir)
    return trends.seasonal_baseline(inputs.records, inputs.resolver)


def series_break_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the month with the largest shift in each code's share of visits."""
    inputs = InputTables(spark, data_dir)
    return trends.detect_series_breaks(inputs.records, inputs.resolver)
