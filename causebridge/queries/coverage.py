"""Queries for coverage: the share of records that the dictionary maps to a code."""

from pyspark.sql import DataFrame, SparkSession

from causebridge.operators import coverage
from causebridge.operators.curation import aggregate_by_label
from causebridge.queries.inputs import InputTables


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mapped and unmapped records.

    ``plans.build.read_stored_coverage`` returns the same row using only a stored curated table.
    """
    inputs = InputTables(spark, data_dir)
    return coverage.coverage(
        aggregate_by_label(inputs.records, inputs.resolver), weight_col="records"
    )


def coverage_by_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count and share for each precision level."""
    inputs = InputTables(spark, data_dir)
    label_totals = aggregate_by_label(inputs.records, inputs.resolver)
    return coverage.coverage_by_precision(label_totals, weight_col="records")


def coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up coverage by year, zone and facility."""
    inputs = InputTables(spark, data_dir)
    return coverage.coverage_rollup(inputs.records, inputs.resolver)


def coverage_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the months in which a facility's coverage fell by ten percentage points or more."""
    inputs = InputTables(spark, data_dir)
    return coverage.coverage_drop_alerts(inputs.records, inputs.resolver)
