"""Change logs: dictionary edits from maintainers and record corrections from facilities."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from causebridge.functions.columns import sum_or_zero
from causebridge.functions.dates import care_month
from causebridge.functions.lines import has_key
from causebridge.operators.curation import curate, aggregate_visits_by_label
from causebridge.operators.joins import lookup_join
from causebridge.operators.keys import with_cached_key
from causebridge.operators.ordering import first_per_group
from causebridge.operators.resolver import with_entry_keys, precision_level
from causebridge.schema import (
    ARRIVAL,
    ATTRIBUTES,
    CARE_DATE,
    CODE,
    COUNT,
    DICTIONARY_SCHEMA,
    KEY,
    LABEL,
    RECORD_ID,
    require_columns,
)
from causebridge.sources.scratch import materialize

UPSERT, DELETE = "upsert", "delete"

# Sentinel lower and upper bounds for timestamps, in epoch microseconds.
_ALWAYS, _NEVER = -(2**63), 2**63 - 1


def is_upsert() -> Column:
    """Return whether the change inserts or replaces its target."""
    return F.col("accion") == UPSERT


def has_valid_action() -> Column:
    """Return whether the action is exactly ``upsert`` or ``delete``; never null."""
    return F.col("accion").isNotNull() & F.col("accion").isin(UPSERT, DELETE)


def rejected_changes(changes: DataFrame) -> DataFrame:
    """Return the distinct changes with a missing or invalid action."""
    return changes.filter(~has_valid_action()).distinct()


@dataclass(frozen=True)
class ChangeLogColumns:
    """Column names for a change log's target key, timestamp and tie-breaking id."""

    target: str
    time: str
    id: str

    def position(self) -> Column:
        """Return the sort key that defines the order in which changes are applied."""
        return F.struct(self.time, self.id)

    def winners(self, changes: DataFrame) -> DataFrame:
        """Return the latest valid change for each target."""
        valid_changes = changes.filter(has_valid_action())
        return first_per_group(
            valid_changes, [self.target], F.desc(self.time), F.desc(self.id)
        )

    def not_yet_applied(
        self, latest_changes: DataFrame, applied: DataFrame
    ) -> DataFrame:
        """Keep the ``latest_changes`` newer than the last change ``applied`` to their target."""
        incoming = latest_changes.select(self.target, self.position().alias("offered"))
        is_stale = self.position() >= F.col("offered")
        stale = lookup_join(
            applied, incoming, [self.target], "left_semi", condition=is_stale
        )
        return latest_changes.join(stale, self.target, "left_anti")


EDITS = ChangeLogColumns(target="orden", time="editado_en", id="edicion_id")
CORRECTIONS = ChangeLogColumns(
    target=RECORD_ID, time="corregido_en", id="correccion_id"
)


def merge_dictionary(dictionary: DataFrame, edits: DataFrame) -> DataFrame:
    """Merge edits into the dictionary; ``edicion_id`` identifies the applied edit, if any."""
    latest_edits = EDITS.winners(edits)
    unchanged = dictionary.join(latest_edits, "orden", "left_anti")
    upserts = latest_edits.filter(is_upsert()).select(
        *DICTIONARY_SCHEMA.names, EDITS.id
    )
    return unchanged.unionByName(upserts, allowMissingColumns=True)


def build_resolver_history(dictionary: DataFrame, edits: DataFrame) -> DataFrame:
    """Build each key's mapping history as validity intervals ``[since, until)`` in microseconds.

    A key's intervals cover all time without overlap. The code is null while no entry has the key.
    """
    history = dictionary.select(
        *DICTIONARY_SCHEMA.names,
        F.lit(UPSERT).alias("accion"),
        F.lit(_ALWAYS).alias("start")
    ).unionByName(
        edits.filter(has_valid_action()).withColumn("start", F.unix_micros(EDITS.time)),
        allowMissingColumns=True,
    )
    entry_window = Window.partitionBy("orden").orderBy("start", EDITS.id)
    versions = (
        with_entry_keys(history)
        .withColumn("end", F.lead("start", default=_NEVER).over(entry_window))
        .filter(is_upsert() & has_key())
    )
    version = F.struct(
        "orden", "start", "end", CODE, precision_level().alias("precision")
    )
    # The collected lists stay small because the dictionary and its edits are maintained manually.
    keys = versions.groupBy(KEY).agg(
        F.array_sort(F.collect_list(version)).alias("versions")
    )
    boundaries = F.array_distinct(
        F.concat(F.lit([_ALWAYS]), "versions.start", "versions.end")
    )

    def get_version_at(timestamp: Column) -> Column:
        active = F.filter(
            "versions", lambda v: (v["start"] <= timestamp) & (timestamp < v["end"])
        )
        return F.get(active, 0)

    key_window = Window.partitionBy(KEY).orderBy("since")
    return keys.withColumn(
        "since", F.explode(F.array_remove(boundaries, _NEVER))
    ).select(
        KEY,
        "since",
        F.lead("since", default=_NEVER).over(key_window).alias("until"),
        get_version_at(F.col("since"))[CODE].alias("code_then"),
        get_version_at(F.col("since"))["precision"].alias("precision_then"),
        get_version_at(F.lit(_NEVER - 1))[CODE].alias("code_now"),
    )


def curate_as_of_arrival(
    records: DataFrame, dictionary: DataFrame, edits: DataFrame
) -> DataFrame:
    """Add each record's code and precision as of its arrival time, plus its current code."""
    arrival_micros = F.unix_micros(ARRIVAL)
    in_interval = (F.col("since") <= arrival_micros) & (arrival_micros < F.col("until"))
    history = materialize(build_resolver_history(dictionary, edits))
    joined = lookup_join(
        with_cached_key(records), history, [KEY], condition=in_interval
    )
    return joined.drop(KEY, "since", "until")


def merge_record_corrections(records: DataFrame, corrections: DataFrame) -> DataFrame:
    """Merge corrections into raw records; ``correccion_id`` identifies the applied correction."""
    latest = materialize(CORRECTIONS.winners(corrections))
    unchanged = lookup_join(records, latest.select(RECORD_ID), [RECORD_ID], "left_anti")
    upserts = latest.filter(is_upsert()).drop("accion", CORRECTIONS.time)
    return unchanged.unionByName(upserts, allowMissingColumns=True)


def apply_corrections(
    curated: DataFrame,
    latest_corrections: DataFrame,
    resolver: DataFrame,
    label_col: str = LABEL,
    attribute_cols: Iterable[str] = ATTRIBUTES,
) -> DataFrame:
    """Apply ``latest_corrections``, at most one per record id, to the curated rows.

    A corrected record is recoded from the correction's label and carries its ``correccion_id``.
    Record columns missing from the correction are set to null.
    """
    unchanged = lookup_join(
        curated, latest_corrections.select(RECORD_ID), [RECORD_ID], "left_anti"
    )
    empty_df = curated.drop(*attribute_cols).limit(0)
    upserts = latest_corrections.filter(is_upsert()).drop("accion", CORRECTIONS.time)
    require_columns(upserts, [label_col], "the table of corrections")
    corrected = curate(
        empty_df.unionByName(upserts, allowMissingColumns=True), resolver, label_col
    )
    return unchanged.unionByName(corrected, allowMissingColumns=True)


def correction_impact(
    records: DataFrame, resolver: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Preview the records removed, records added and net change in visits per month and code."""
    latest = materialize(CORRECTIONS.winners(corrections))
    removed = lookup_join(records, latest.select(RECORD_ID), [RECORD_ID], "left_semi")
    deltas = removed.select(LABEL, CARE_DATE, COUNT, F.lit(-1).alias("sign")).union(
        latest.filter(is_upsert()).select(LABEL, CARE_DATE, COUNT, F.lit(1))
    )
    sign = F.col("sign")
    return (
        aggregate_visits_by_label(deltas, resolver, care_month(), "sign")
        .groupBy("month_start", CODE)
        .agg(
            sum_or_zero("records", sign < 0).alias("records_out"),
            sum_or_zero("records", sign > 0).alias("records_in"),
            F.sum(sign * F.col("visits")).alias("visits_change"),
        )
    )
