"""Audit queries for the label dictionary."""

from pyspark.sql import DataFrame, SparkSession

from causebridge.operators import labels, resolver
from causebridge.operators.classification import coded_entries
from causebridge.queries.inputs import DICTIONARY, InputTables


def resolver_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count resolver keys by precision and series-break risk."""
    return resolver.profile_resolver(InputTables(spark, data_dir).resolver)


def audit_duplicate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the entries that the resolver drops, flagging conflicts with the retained entry."""
    return resolver.ignored_entries(InputTables(spark, data_dir).read(DICTIONARY))


def audit_unresolved_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the entries whose code is missing from the classification."""
    inputs = InputTables(spark, data_dir)
    return resolver.unresolved_codes(inputs.resolver, coded_entries(inputs.sheet))


def dictionary_master_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the manually set flags that conflict with the classification."""
    inputs = InputTables(spark, data_dir)
    return resolver.audit_against_master(inputs.resolver, coded_entries(inputs.sheet))


def dictionary_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage counts for each dictionary entry, including unused entries."""
    inputs = InputTables(spark, data_dir)
    return labels.count_dictionary_usage(inputs.records, inputs.resolver)
