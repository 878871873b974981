"""Merge facility corrections into the curated table and maintain its monthly totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from causebridge.functions.columns import sum_or_zero, sum_columns
from causebridge.functions.dates import care_month
from causebridge.operators.changes import (
    CORRECTIONS,
    apply_corrections,
    rejected_changes,
)
from causebridge.operators.joins import lookup_join
from causebridge.plans.upsert import upsert
from causebridge.plans.warehouse import LABEL_NOTE, NAMES_NOTE, UPSTREAM, Warehouse
from causebridge.schema import CODE, COUNT, RECORD_ID
from causebridge.sources.scratch import materialize, scratch_scope

MONTHLY_TOTALS = "monthly_totals"
# Table holding the latest merge's delta to the totals; also the curated table's metadata key for it.
TOTALS_CHANGE = "totals_change"


@scratch_scope()
def merge_corrections(warehouse: Warehouse, corrections: DataFrame) -> None:
    """Update, insert and delete records, and quarantine corrections with an unknown action.

    The last correction applied to each record is tracked, including deletes. Corrections may
    therefore be batched arbitrarily, reordered or replayed: an older one never overrides a newer
    one. The first merge range-partitions a large table by id; later merges read and rewrite only
    the affected partitions. An interrupted merge leaves the previous version readable and can be
    completed by rerunning it.
    """
    table = warehouse.curated
    base = warehouse.curated_version()
    applied_table = warehouse.applied_corrections()
    resolver = warehouse.read_resolver()
    upsert(
        warehouse.rejected_corrections, rejected_changes(corrections), [CORRECTIONS.id]
    )
    latest_df = materialize(CORRECTIONS.winners(corrections))
    if applied_table.exists():
        applied_df = applied_table.read_holding(latest_df.select(RECORD_ID))
        latest_df = materialize(CORRECTIONS.not_yet_applied(latest_df, applied_df))
        if latest_df.isEmpty():
            return

    def apply_latest(df: DataFrame) -> DataFrame:
        attributes = base.notes[NAMES_NOTE].values()
        return apply_corrections(
            df, latest_df, resolver, base.notes[LABEL_NOTE], attributes
        )

    ids, metadata = latest_df.select(RECORD_ID), {}
    if warehouse.table(MONTHLY_TOTALS).exists():
        before_df = materialize(
            lookup_join(table.read_holding(ids), ids, [RECORD_ID], "left_semi")
        )
        delta_df = monthly_totals(apply_latest(before_df)).union(
            monthly_totals(before_df, sign=-1)
        )
        lineage = {UPSTREAM: base.id, "leads_to": base.next(None).id}
        metadata[TOTALS_CHANGE] = (
            warehouse.table(TOTALS_CHANGE).overwrite(delta_df, lineage).id
        )
    table.update(ids, apply_latest, metadata)
    upsert(
        applied_table,
        latest_df.select(RECORD_ID, CORRECTIONS.time, CORRECTIONS.id),
        [RECORD_ID],
    )


def monthly_totals(curated: DataFrame, sign: int = 1) -> DataFrame:
    """Total records, corrected records and visits by month and code, multiplied by ``sign``."""
    corrected_count = (
        F.count(CORRECTIONS.id) if CORRECTIONS.id in curated.columns else F.lit(0)
    )
    return curated.groupBy(care_month(), CODE).agg(
        (F.count("*") * sign).alias("records"),
        (corrected_count.cast("long") * sign).alias("corrected"),
        (sum_or_zero(COUNT) * sign).alias("visits"),
    )


def refresh_monthly_totals(warehouse: Warehouse) -> None:
    """Refresh the stored monthly totals to match the curated table.

    The totals track their source version, so repeated or delayed refreshes never double count.
    If they are one merge behind, its delta is applied incrementally without scanning any records.
    """
    version = warehouse.curated.current()
    totals = warehouse.table(MONTHLY_TOTALS)
    upstream_id = totals.current().notes[UPSTREAM] if totals.exists() else None
    if upstream_id == version.id:
        return
    change_table = warehouse.table(TOTALS_CHANGE)
    expected = (
        version.notes.get(TOTALS_CHANGE),
        {UPSTREAM: upstream_id, "leads_to": version.id},
    )
    if (
        change_table.exists()
        and (change_table.current().id, change_table.current().notes) == expected
    ):
        grouped = totals.read().union(change_table.read()).groupBy("month_start", CODE)
        df = grouped.agg(*sum_columns("records", "corrected", "visits")).filter(
            F.col("records") > 0
        )
    else:
        df = monthly_totals(warehouse.curated.read())
    totals.replace(df, {UPSTREAM: version.id})
