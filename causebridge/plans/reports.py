"""Reporting and audit jobs that read a stored curated table without modifying it."""

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from causebridge.errors import MissingInputError
from causebridge.operators.audit import compare_tables
from causebridge.operators.changes import merge_record_corrections
from causebridge.operators.curation import COLLISION_SUFFIX, curate
from causebridge.operators.keys import common_spellings
from causebridge.operators.reports import build_standard_reports
from causebridge.plans.deliveries import DeliveryTable
from causebridge.plans.warehouse import Warehouse
from causebridge.schema import (
    ATTRIBUTES,
    CARE_DATE,
    CODE,
    COUNT,
    LABEL,
    require_columns,
)
from causebridge.sources import files
from causebridge.sources.scratch import scratch_scope
from causebridge.sources.tables import StoredTable, read_parquet

log = logging.getLogger(__name__)

# Commit markers that Spark's batch and streaming writers create in the output directory.
_COMMIT_MARKERS = ("_SUCCESS", "_spark_metadata")


def read_curated_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a committed curated table written by a build, delivery loads or the streaming job.

    Attribute columns are restored to their canonical names; colliding record columns are dropped.
    """
    deliveries = DeliveryTable(spark, path)
    marker_checks = (
        files.exists(spark, files.join(path, marker)) for marker in _COMMIT_MARKERS
    )
    if deliveries.exists():
        df = deliveries.read()
    elif StoredTable(spark, path).exists() or any(marker_checks):
        df = read_parquet(spark, path, [CODE])
    else:
        raise MissingInputError(f"no finished table at {path}")
    for attribute in ATTRIBUTES:
        pattern = re.compile(f"{attribute}({COLLISION_SUFFIX})*", re.IGNORECASE)
        matching_cols = list(filter(pattern.fullmatch, df.columns))
        if len(matching_cols) > 1:
            df = df.drop(*matching_cols[:-1]).withColumnRenamed(
                matching_cols[-1], attribute
            )
    return df


def report_on_table(
    spark: SparkSession,
    path: str,
    period: str | None = None,
    measure: str | None = None,
) -> DataFrame:
    """Build the standard reports using only the stored curated table.

    ``period`` and ``measure`` default to the care date and count columns, if present.
    """
    curated = read_curated_table(spark, path)
    require_columns(curated, filter(None, (period, measure)), path)
    default_period, default_measure = (
        c if c in curated.columns else None for c in (CARE_DATE, COUNT)
    )
    return build_standard_reports(
        curated, period or default_period, measure or default_measure
    )


@scratch_scope()
def audit_table(
    warehouse: Warehouse,
    path: str,
    records: DataFrame,
    corrections: DataFrame,
    resolver: DataFrame,
    label_col: str = LABEL,
) -> DataFrame:
    """Reconcile the curated table at ``path`` against one recomputed from the corrected records.

    Write the findings and their counts as warehouse reports, and return the findings.
    """
    actual_df = read_curated_table(warehouse.spark, path)
    corrected_df = merge_record_corrections(records, corrections).select(
        records.columns
    )
    expected_df = curate(
        corrected_df, resolver, label_col, common_spellings(records, label_col)
    )
    findings = warehouse.report("audit_findings")
    counts = warehouse.report("audit_counts")
    findings.overwrite(compare_tables(actual_df, expected_df))
    counts.overwrite(findings.read().groupBy("finding").agg(F.count("*").alias("ids")))
    log.info("audit of %s: %s", path, dict(counts.read().collect()))
    return findings.read()
