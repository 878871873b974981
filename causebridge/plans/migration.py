"""Migrate a completed build to the next classification release."""

from pyspark.sql import functions as F

from causebridge.errors import BuildError
from causebridge.functions.columns import named
from causebridge.operators.curation import resolve_attribute_names
from causebridge.operators.joins import lookup_join
from causebridge.operators.releases import (
    MIGRATION_COLUMNS,
    migrate_dictionary,
    release_defects,
)
from causebridge.plans.build import master_stage, resolver_stage, write_findings
from causebridge.plans.warehouse import NAMES_NOTE, UPSTREAM, Warehouse
from causebridge.schema import CODE, SHEET_SCHEMA
from causebridge.sources import files
from causebridge.sources.dictionary import read_dictionary
from causebridge.sources.tables import read_parquet

# Curated table metadata key for the stored names of the columns added by the migration.
MIGRATION_METADATA_KEY = "migration_columns"


def migrate(source: Warehouse, sheet: str, target: Warehouse) -> None:
    """Recode the entire ``source`` build to the release in ``sheet`` and write it to ``target``.

    The source is never modified, so it stays available until cutover even if this job fails.
    The raw records are not needed, and labels are not renormalised. Each record keeps its
    ``previous_code`` and that code's ``status``. Release defects and entries that still reference
    removed codes are reported without failing the job. Rerunning produces the same rows.
    """
    spark = source.spark
    version = source.curated_version()
    if files.qualify_path(spark, source.root) == files.qualify_path(spark, target.root):
        raise BuildError("a migration needs a folder of its own")
    master_stage(target, sheet, strict_depths=False, resume=True)
    defects = release_defects(read_parquet(spark, sheet, SHEET_SCHEMA.names))
    write_findings(target, "release_defects", defects)

    settings = source.resolver.current().notes
    entries = read_dictionary(spark, settings["dictionary"])
    masters = source.master.read(), target.master.read()
    target.dictionary.overwrite(
        migrate_dictionary(entries, *masters, settings["break_codes"])
    )
    orphaned_df = target.dictionary.read().filter(F.col("status") == "removed")
    write_findings(
        target, "removed_codes", orphaned_df.select("orden", "glosa_original", CODE)
    )
    resolver_stage(target, target.dictionary.path, break_codes=settings["break_codes"])

    source_df = source.curated.read().drop(
        *version.notes.get(MIGRATION_METADATA_KEY, {}).values()
    )
    new_cols = resolve_attribute_names(source_df.columns, MIGRATION_COLUMNS)
    attr_cols = version.notes[NAMES_NOTE] | new_cols
    lookup = target.read_resolver().select(
        *(F.col(c).alias(alias) for c, alias in attr_cols.items())
    )
    # Join on the original dictionary label, which identifies the entry each record matched.
    join_key = attr_cols["glosa_original"]
    uncoded_df = source_df.drop(
        *(name for name in attr_cols.values() if name != join_key)
    )
    output_cols = [named(name) for name in (*source_df.columns, *new_cols.values())]
    migrated_df = lookup_join(uncoded_df, lookup, [join_key]).select(*output_cols)
    metadata = version.notes | {
        UPSTREAM: target.resolver_version().id,
        MIGRATION_METADATA_KEY: new_cols,
    }
    target.curated.overwrite(migrated_df, metadata)
    if source.applied_corrections().exists():
        target.applied_corrections().overwrite(source.applied_corrections().read())
