"""Queries for classification chapters, hierarchy, workbooks and draft releases."""

from pyspark.sql import DataFrame, SparkSession

from causebridge.operators import classification, hierarchy, releases, workbooks
from causebridge.queries.inputs import DRAFT, WORKBOOKS, InputTables


def chapter_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the chapter numbers with their titles."""
    return classification.chapter_lookup(InputTables(spark, data_dir).sheet)


def master_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the codes, chapters, leaves and residual categories."""
    entries = classification.coded_entries(InputTables(spark, data_dir).sheet)
    return classification.profile_master(entries)


def classification_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ancestors of every entry, up to its chapter."""
    return hierarchy.get_ancestors(InputTables(spark, data_dir).sheet)


def workbook_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded workbook and flag duplicates."""
    return workbooks.audit_workbooks(InputTables(spark, data_dir).read(WORKBOOKS))


def release_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the validation errors in the draft release."""
    return releases.release_defects(InputTables(spark, data_dir).read(DRAFT))


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the codes that the draft release adds, removes or changes."""
    inputs = InputTables(spark, data_dir)
    current, draft = map(
        classification.coded_entries, (inputs.sheet, inputs.read(DRAFT))
    )
    return releases.release_diff(current, draft)


def release_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the draft release's impact on each dictionary code and its records."""
    inputs = InputTables(spark, data_dir)
    current, draft = map(
        classification.coded_entries, (inputs.sheet, inputs.read(DRAFT))
    )
    return releases.release_impact(inputs.records, inputs.resolver, current, draft)
