"""Queries for label normalisation, spelling variants and unmapped labels."""

from pyspark.sql import DataFrame, SparkSession

from causebridge.operators import keys, labels, sketches
from causebridge.queries.inputs import InputTables, open_warehouse


def normalize_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw label to its normalised join key."""
    return keys.label_keys(InputTables(spark, data_dir).records)


def normalization_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each raw label through the normalisation steps that produce its key."""
    return labels.trace_normalization(InputTables(spark, data_dir).records)


def normalization_step_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes made by each normalisation step and the matches that depend on it."""
    inputs = InputTables(spark, data_dir)
    return labels.measure_step_effects(inputs.records, inputs.resolver)


def fragile_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw labels that normalisation corrupts or only partially cleans."""
    return labels.find_fragile_labels(InputTables(spark, data_dir).records)


def unmapped_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank unmapped keys by the coverage gained from adding them to the dictionary."""
    inputs = InputTables(spark, data_dir)
    return labels.rank_unmapped_labels(inputs.records, inputs.resolver)


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each mapped spelling variant with its key and code."""
    inputs = InputTables(spark, data_dir)
    return labels.label_variants(inputs.records, inputs.resolver)


def label_drift_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys that appear in or disappear from the forms each year."""
    inputs = InputTables(spark, data_dir)
    return labels.detect_label_drift(inputs.records, inputs.resolver)


def legacy_code_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a crosswalk from the ICD-10 codes embedded in labels to their mapped ICD-11 codes."""
    inputs = InputTables(spark, data_dir)
    return labels.build_legacy_code_crosswalk(inputs.records, inputs.resolver)


def approx_label_cardinality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate raw label and key cardinality per zone, year and overall from stored sketches."""
    sketch_table = open_warehouse(spark, out_dir).table("label_sketches")
    sketch_table.overwrite(
        sketches.label_sketches(InputTables(spark, data_dir).records)
    )
    return sketches.estimate_label_cardinality(sketch_table.read())


def approx_frequent_unmapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent unmapped keys per year using a sketch."""
    inputs = InputTables(spark, data_dir)
    return sketches.find_frequent_unmapped_keys(inputs.records, inputs.resolver)
