"""Queries for record corrections, dictionary edits and new classification releases."""

from pyspark.sql import DataFrame, SparkSession

from causebridge.operators import changes
from causebridge.operators.releases import MIGRATION_COLUMNS
from causebridge.operators.resolver import build_resolver
from causebridge.plans.analysis import DATASET, build_analysis_dataset
from causebridge.plans.build import master_stage
from causebridge.plans.corrections import merge_corrections
from causebridge.plans.edits import apply_dictionary_edits, recurate
from causebridge.plans.migration import migrate
from causebridge.plans.reports import audit_table
from causebridge.plans.warehouse import Warehouse
from causebridge.queries.build import ensure_warehouse_built
from causebridge.queries.inputs import (
    CORRECTIONS,
    DICTIONARY,
    DRAFT,
    EDITS,
    RECORDS,
    SHEET,
    InputTables,
    open_warehouse,
)
from causebridge.schema import (
    ARRIVAL,
    BREAK_RISK,
    CHAPTER_NAME,
    CODE,
    CODE_TITLE,
    LABEL,
    RECORD_ID,
    RESOLVER_COLUMNS,
)
from causebridge.sources.scratch import materialize


def corrections_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge facility corrections into the stored curated table."""
    inputs = InputTables(spark, data_dir)
    warehouse = ensure_warehouse_built(inputs, out_dir)
    merge_corrections(warehouse, inputs.read(CORRECTIONS))
    return warehouse.read_curated()


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how the corrections would change each month's totals per code."""
    inputs = InputTables(spark, data_dir)
    return changes.correction_impact(
        inputs.records, inputs.resolver, inputs.read(CORRECTIONS)
    )


def dictionary_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the edits to the dictionary and write the resulting resolver."""
    inputs = InputTables(spark, data_dir)
    warehouse = open_warehouse(spark, out_dir)
    master_stage(warehouse, inputs.path(SHEET), strict_depths=False, resume=True)
    apply_dictionary_edits(warehouse, inputs.read(EDITS), inputs.read(DICTIONARY))
    return warehouse.read_resolver().select(
        *RESOLVER_COLUMNS, "orden", changes.EDITS.id
    )


def recurate_after_edits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the stored curated table using the edited dictionary and return a change report."""
    inputs = InputTables(spark, data_dir)
    warehouse = ensure_warehouse_built(inputs, out_dir)
    apply_dictionary_edits(warehouse, inputs.read(EDITS), inputs.read(DICTIONARY))
    return recurate(warehouse)


def curate_as_of_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's code as of its arrival time, alongside its current code."""
    inputs = InputTables(spark, data_dir)
    records = inputs.records.select(RECORD_ID, ARRIVAL, LABEL)
    return changes.curate_as_of_arrival(
        records, inputs.read(DICTIONARY), inputs.read(EDITS)
    )


def curated_table_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the record ids for which the stored curated table differs from the current sources."""
    inputs = InputTables(spark, data_dir)
    warehouse = ensure_warehouse_built(inputs, out_dir)
    entries = changes.merge_dictionary(inputs.read(DICTIONARY), inputs.read(EDITS))
    sources = inputs.records, inputs.read(CORRECTIONS)
    resolver = materialize(build_resolver(entries, inputs.master))
    return audit_table(warehouse, warehouse.curated.path, *sources, resolver)


def analysis_dataset_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily clinical counts, excluding duplicates, subtotals and redundant label variants."""
    warehouse = open_warehouse(spark, out_dir)
    input_path = InputTables(spark, data_dir).path
    build_analysis_dataset(
        warehouse, *map(input_path, (RECORDS, CORRECTIONS, DICTIONARY, EDITS, SHEET))
    )
    return warehouse.table(DATASET).read()


def release_migration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Migrate the build to the draft release and return each record's old and new code."""
    inputs = InputTables(spark, data_dir)
    source = ensure_warehouse_built(inputs, out_dir)
    target = Warehouse(spark, source.path("next_release"))
    migrate(source, inputs.path(DRAFT), target)
    return target.read_curated().select(
        RECORD_ID, LABEL, CODE, CODE_TITLE, CHAPTER_NAME, BREAK_RISK, *MIGRATION_COLUMNS
    )
