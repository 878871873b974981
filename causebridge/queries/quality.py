"""Data quality checks for records and forms."""

from pyspark.sql import DataFrame, SparkSession

from causebridge.operators import form_structure, quality, sketches
from causebridge.plans.screening import read_quarantined_records, write_screened_records
from causebridge.queries.inputs import InputTables, open_warehouse
from causebridge.schema import ARRIVAL, RECORD_ID


def record_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write accepted and quarantined records separately and return the latter with reasons."""
    warehouse = open_warehouse(spark, out_dir)
    write_screened_records(warehouse, InputTables(spark, data_dir).records)
    return read_quarantined_records(warehouse).select(RECORD_ID, ARRIVAL, "reasons")


def subtotal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the forms whose subtotals do not match the sum of their cause counts."""
    inputs = InputTables(spark, data_dir)
    return quality.subtotal_mismatches(inputs.records, inputs.resolver)


def form_code_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the forms that report the same code under different labels."""
    inputs = InputTables(spark, data_dir)
    return quality.form_code_collisions(inputs.records, inputs.resolver)


def double_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much summing all form lines overcounts clinical visits per year."""
    inputs = InputTables(spark, data_dir)
    return quality.build_double_count_report(inputs.records, inputs.resolver)


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing dates in each facility's clinical time series."""
    inputs = InputTables(spark, data_dir)
    return quality.reporting_gaps(inputs.records, inputs.resolver)


def approx_visit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate plausibility thresholds for per-line visit counts by code and facility type."""
    inputs = InputTables(spark, data_dir)
    return sketches.estimate_visit_quantiles(inputs.records, inputs.resolver)


def implausible_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the clinical lines whose count is a high outlier for their code and facility type."""
    inputs = InputTables(spark, data_dir)
    return quality.find_implausible_counts(inputs.records, inputs.resolver)


def form_structure_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer subtotal relationships between form lines from their counts."""
    return form_structure.infer_form_structure(InputTables(spark, data_dir).records)
