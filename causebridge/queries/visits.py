"""Queries that aggregate visits by code, group, age and facility."""

from pyspark.sql import DataFrame, SparkSession

from causebridge import schema
from causebridge.operators import curation, hierarchy, outliers, peers, tabulations
from causebridge.queries.inputs import InputTables, open_warehouse

CLINICAL_EXTRACT = (
    schema.RECORD_ID,
    schema.FORM,
    schema.FACILITY,
    schema.CARE_DATE,
    schema.LABEL,
    schema.COUNT,
    schema.CODE,
    schema.CLINICAL_GROUP,
    schema.MANAGEMENT_GROUP,
    schema.PRECISION,
    schema.BREAK_RISK,
)


def clinical_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract clinical records, excluding subtotals and administrative lines."""
    inputs = InputTables(spark, data_dir)
    curated = curation.curate(inputs.records, inputs.resolver)
    return curation.clinical_only(curated).select(*CLINICAL_EXTRACT)


def collapse_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all label variants into one total per code."""
    inputs = InputTables(spark, data_dir)
    return tabulations.collapse_by_code(inputs.records, inputs.resolver)


def annual_code_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write annual clinical visit counts by chapter and code for publication."""
    inputs = InputTables(spark, data_dir)
    table = open_warehouse(spark, out_dir).table("annual_code_table")
    table.overwrite(
        tabulations.annual_code_table(inputs.records, inputs.named_resolver)
    )
    return table.read()


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up annual clinical visits through the classification hierarchy."""
    inputs = InputTables(spark, data_dir)
    return hierarchy.hierarchy_rollup(inputs.records, inputs.resolver, inputs.sheet)


def group_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile visit counts between clinical and management groups."""
    inputs = InputTables(spark, data_dir)
    return tabulations.build_group_crosswalk(inputs.records, inputs.resolver)


def age_profile_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age distribution of visits for each code."""
    inputs = InputTables(spark, data_dir)
    return tabulations.compute_age_distribution(inputs.records, inputs.resolver)


def top_causes_by_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five specific causes per facility and year."""
    inputs = InputTables(spark, data_dir)
    return tabulations.rank_top_causes(inputs.records, inputs.named_resolver)


def facility_mix_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster facilities into five peer groups by case mix."""
    inputs = InputTables(spark, data_dir)
    return peers.cluster_case_mixes(
        peers.compute_case_mixes(inputs.records, inputs.resolver)
    )


def peer_coding_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the facilities with far more unmapped or residual lines than their peer group."""
    inputs = InputTables(spark, data_dir)
    clusters = facility_mix_clusters(spark, data_dir)
    return outliers.detect_coding_outliers(inputs.records, inputs.resolver, clusters)
