"""Flag records to exclude from analysis and aggregate the remaining records by day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from causebridge.functions.lines import is_administrative, is_mapped, is_subtotal
from causebridge.operators.changes import CORRECTIONS
from causebridge.operators.curation import coded
from causebridge.operators.joins import lookup_join
from causebridge.operators.ordering import first_per_group
from causebridge.operators.resolver import find_entries_sharing_code
from causebridge.operators.screening import screen_records
from causebridge.schema import (
    BREAK_RISK,
    CARE_DATE,
    CHAPTER_NAME,
    CLINICAL_GROUP,
    CODE,
    COUNT,
    FACILITY,
    FORM,
    KEY,
    MANAGEMENT_GROUP,
    PRECISION,
)
from causebridge.sources.scratch import materialize


def with_exclusion_reason(
    records: DataFrame, resolver: DataFrame, spellings: DataFrame
) -> DataFrame:
    """Return all records, coded, with an exclusion ``reason`` that is null for included records.

    In order of precedence, the reasons are rule violations from ``screen_records``, ``unmapped``,
    ``administrative``, ``subtotal`` and ``doubled_wording``. The last applies when several keys on
    one form map to the same code: only the key with the most visits is included, with ties broken
    by the smallest key.
    """
    line_type_reason = (
        F.when(~is_mapped(), "unmapped")
        .when(is_administrative(), "administrative")
        .when(is_subtotal(), "subtotal")
    )
    screened_df = coded(
        screen_records(records, spellings=spellings), resolver, spellings
    )
    flagged_df = materialize(
        screened_df.withColumn("reason", F.coalesce("reasons", line_type_reason)).drop(
            "reasons"
        )
    )
    valid_df = flagged_df.filter(F.col("reason").isNull() & F.col(FORM).isNotNull())
    shared_code_df = lookup_join(
        valid_df, find_entries_sharing_code(resolver).select(KEY), [KEY], "left_semi"
    )
    key_visits_df = materialize(
        shared_code_df.groupBy(FORM, CODE, KEY).agg(F.sum(COUNT).alias("visits"))
    )
    top_keys_df = first_per_group(key_visits_df, [FORM, CODE], F.desc("visits"), KEY)
    duplicate_keys_df = key_visits_df.join(top_keys_df, [FORM, KEY], "left_anti")
    duplicate_flags_df = materialize(
        duplicate_keys_df.select(FORM, KEY, F.lit("doubled_wording").alias("_doubled"))
    )
    joined_df = lookup_join(flagged_df, duplicate_flags_df, [FORM, KEY])
    return joined_df.withColumn("reason", F.coalesce("reason", "_doubled")).drop(
        "_doubled"
    )


def daily_counts(flagged_df: DataFrame) -> DataFrame:
    """Aggregate records with no exclusion reason by facility, day, code and code attributes."""
    coding_cols = (
        CODE,
        CLINICAL_GROUP,
        MANAGEMENT_GROUP,
        PRECISION,
        CHAPTER_NAME,
        BREAK_RISK,
    )
    return (
        flagged_df.filter(F.col("reason").isNull())
        .groupBy(FACILITY, CARE_DATE, *coding_cols)
        .agg(
            F.count("*").alias("records"),
            F.count(CORRECTIONS.id).alias("corrected"),
            F.sum(COUNT).alias("visits"),
        )
    )
