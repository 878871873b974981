"""Propagate maintainers' dictionary edits to the resolver and the curated table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from causebridge.functions.columns import named, sum_or_zero, sum_columns
from causebridge.operators.changes import merge_dictionary, rejected_changes
from causebridge.operators.curation import curate
from causebridge.operators.joins import lookup_join
from causebridge.operators.keys import with_key
from causebridge.operators.resolver import validate_entries
from causebridge.plans.build import Metrics, resolver_stage, write_findings
from causebridge.plans.warehouse import LABEL_NOTE, NAMES_NOTE, UPSTREAM, Warehouse
from causebridge.schema import (
    ATTRIBUTES,
    CODE,
    COUNT,
    KEY,
    LABEL,
    RECORD_ID,
    SERIES_BREAK_CODES,
)
from causebridge.sources.dictionary import read_dictionary
from causebridge.sources.scratch import materialize, scratch_scope


def apply_dictionary_edits(
    warehouse: Warehouse, edits: DataFrame, dictionary: DataFrame | None = None
) -> Metrics:
    """Write the edited dictionary and rebuild the resolver. Call ``recurate`` afterwards.

    ``dictionary`` defaults to the one the stored resolver was built from. The resolver's break
    codes are preserved. Applying edits is idempotent.
    """
    resolver = warehouse.resolver
    if dictionary is None:
        dictionary = read_dictionary(
            warehouse.spark, resolver.current().notes["dictionary"]
        )
    codes = (
        resolver.current().notes["break_codes"]
        if resolver.exists()
        else SERIES_BREAK_CODES
    )
    merged_df = merge_dictionary(dictionary, edits)
    validate_entries(merged_df)
    write_findings(warehouse, "ignored_edits", rejected_changes(edits))
    warehouse.dictionary.replace(merged_df)
    return resolver_stage(warehouse, warehouse.dictionary.path, break_codes=codes)


@scratch_scope()
def recurate(warehouse: Warehouse) -> DataFrame:
    """Reapply the stored resolver to the curated table; write and return a change report.

    The raw records are not needed. Changes are detected on per-label aggregates, and no data is
    rewritten if there are none. If the table is partitioned by id, only partitions with changed
    records are rewritten. The previous version stays readable until the new one is committed.
    """
    table = warehouse.curated
    base = warehouse.curated.current()
    resolver = warehouse.read_resolver()
    metadata = {UPSTREAM: warehouse.resolver_version().id}
    label_col = base.notes[LABEL_NOTE]
    attr_cols = base.notes[NAMES_NOTE]
    curated = table.read()

    old_attrs = F.struct(*(F.col(attr_cols[name]).alias(name) for name in ATTRIBUTES))
    visit_count = F.col(COUNT) if COUNT in curated.columns else F.lit(0)
    label_totals = (
        curated.groupBy(named(label_col), *attr_cols.values())
        .agg(F.count("*").alias("records"), sum_or_zero(visit_count).alias("visits"))
        .select(
            named(label_col).alias(LABEL), old_attrs.alias("old"), "records", "visits"
        )
    )
    recoded = lookup_join(with_key(label_totals), resolver, [KEY])
    changed = materialize(recoded.filter(F.col("old") != F.struct(*ATTRIBUTES)))
    transitions = changed.groupBy(
        F.col("old")[CODE].alias("old_code"), F.col(CODE).alias("new_code")
    )

    def reapply_resolver(df: DataFrame) -> DataFrame:
        recurated_df = curate(df.drop(*attr_cols.values()), resolver, label_col)
        return recurated_df.select(*map(named, df.columns))

    # Write the report first: the diff cannot be computed once the table is updated.
    report = warehouse.report("recuration", f"{base.build_id}-{base.number + 1}")
    report.overwrite(transitions.agg(*sum_columns("records", "visits")))
    if report.read().isEmpty():
        table.annotate(metadata)
    elif base.folders == 1:
        table.replace(reapply_resolver(curated), metadata)
    else:
        ids = curated.select(RECORD_ID, named(label_col).alias(LABEL))
        affected = lookup_join(
            ids, changed.select(LABEL), [LABEL], "left_semi", nulls_match=True
        )
        table.update(affected.select(RECORD_ID), reapply_resolver, metadata)
    return report.read()
