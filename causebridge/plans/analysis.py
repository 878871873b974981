"""Build the daily counts analysis table from raw records, corrections and dictionary edits."""

import logging

from pyspark.sql import functions as F

from causebridge.functions.columns import named
from causebridge.operators.analysis import daily_counts, with_exclusion_reason
from causebridge.operators.changes import (
    CORRECTIONS,
    merge_record_corrections,
    merge_dictionary,
)
from causebridge.operators.classification import build_master
from causebridge.operators.keys import common_spellings
from causebridge.operators.resolver import build_resolver
from causebridge.plans.warehouse import Warehouse
from causebridge.schema import (
    CORRECTION_SCHEMA,
    EDIT_SCHEMA,
    RECORD_SCHEMA,
    SHEET_SCHEMA,
)
from causebridge.sources.dictionary import read_dictionary
from causebridge.sources.scratch import materialize, scratch_scope
from causebridge.sources.tables import read_parquet

log = logging.getLogger(__name__)

DATASET = "analysis_dataset"
LEFT_OUT = "analysis_left_out"
OUTCOMES = "analysis_outcomes"


@scratch_scope()
def build_analysis_dataset(
    warehouse: Warehouse,
    records: str,
    corrections: str,
    dictionary: str | None,
    edits: str,
    sheet: str,
) -> dict[str, int]:
    """Write the analysis dataset and the excluded rows, and return row counts by outcome.

    The outcome is ``kept`` or an exclusion reason. Counts sum to the row count after corrections.
    """
    spark = warehouse.spark
    raw_records = read_parquet(spark, records, RECORD_SCHEMA.names).select(
        RECORD_SCHEMA.names
    )
    entries = merge_dictionary(
        read_dictionary(spark, dictionary),
        read_parquet(spark, edits, EDIT_SCHEMA.names),
    )
    master = build_master(read_parquet(spark, sheet, SHEET_SCHEMA.names))
    flagged = with_exclusion_reason(
        merge_record_corrections(
            raw_records, read_parquet(spark, corrections, CORRECTION_SCHEMA.names)
        ),
        materialize(build_resolver(entries, master)),
        materialize(common_spellings(raw_records)),
    )
    excluded = flagged.filter(F.col("reason").isNotNull())
    warehouse.table(LEFT_OUT).overwrite(
        excluded.select(*map(named, raw_records.columns), CORRECTIONS.id, "reason")
    )
    outcome = F.coalesce("reason", F.lit("kept"))
    report = warehouse.report(OUTCOMES)
    report.overwrite(
        flagged.groupBy(outcome.alias("outcome")).agg(F.count("*").alias("records"))
    )
    warehouse.table(DATASET).overwrite(daily_counts(flagged))
    counts = dict(report.read().collect())
    log.info("records by outcome: %s", counts)
    return counts
