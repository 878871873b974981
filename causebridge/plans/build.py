"""Build pipeline: classification to master, dictionary to resolver, raw records to curated table.

Stages communicate only through stored tables, so each can run in a separate process. Every table
records its lineage in its metadata. With ``resume``, a stage is skipped if its table is committed
and its inputs are unchanged; otherwise it is rerun.
"""

import hashlib
import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from causebridge.errors import MissingInputError
from causebridge.operators.classification import (
    build_master,
    validate_depths,
    master_metrics,
    sheet_ambiguities,
)
from causebridge.operators.coverage import coverage_metrics
from causebridge.operators.curation import resolve_attribute_names, curate
from causebridge.operators.resolver import (
    build_resolver,
    validate_entries,
    validate_unique_keys,
    ignored_entries,
    resolver_metrics,
    unresolved_codes,
)
from causebridge.operators.workbooks import get_latest_valid_sheet
from causebridge.plans.warehouse import LABEL_NOTE, NAMES_NOTE, UPSTREAM, Warehouse
from causebridge.schema import (
    CODE,
    LABEL,
    SERIES_BREAK_CODES,
    SHEET_SCHEMA,
    WORKBOOK_SCHEMA,
    require_columns,
)
from causebridge.sources import files
from causebridge.sources.dictionary import read_bundled_dictionary_csv, read_dictionary
from causebridge.sources.scratch import scratch_scope
from causebridge.sources.tables import (
    TableMetadata,
    StoredTable,
    fingerprint,
    read_parquet,
)
from causebridge.sources.workbooks import read_classification

log = logging.getLogger(__name__)

Metrics = dict[str, Any]

_SMALL_INPUT_BYTES = 2**22


@scratch_scope()
def master_stage(
    warehouse: Warehouse,
    classification: str,
    *,
    strict_depths: bool = True,
    resume: bool = False,
) -> Metrics:
    """Write the code master table and return its metrics.

    ``classification`` is the path to a sheet table in Parquet, or to workbooks as XLSX files or a
    Parquet table. Given several workbooks, the latest valid one is used. An invalid depth in a
    sheet table fails the stage. With ``strict_depths=False`` it is written as null instead, which
    is sufficient for a master used only for code lookups.
    """
    spark, table = warehouse.spark, warehouse.master
    lineage = {
        "source": fingerprint(spark, classification),
        "strict_depths": strict_depths,
    }
    if not (resume and _is_up_to_date(table, lineage)):
        source_df = read_classification(spark, classification)
        if "content" in source_df.columns:
            workbooks = require_columns(
                source_df, WORKBOOK_SCHEMA.names, classification
            )
            workbook_id, sheet = get_latest_valid_sheet(workbooks)
        else:
            require_columns(source_df, SHEET_SCHEMA.names, classification)
            workbook_id = None
            sheet = _coalesce_if_small(source_df, classification)
            if strict_depths:
                validate_depths(sheet)
        write_findings(warehouse, "sheet_ambiguities", sheet_ambiguities(sheet))
        metadata = lineage | {"workbook_id": workbook_id}
        table.overwrite(build_master(sheet), metadata, figures=master_metrics())
    version = table.current()
    return {"workbook_id": version.notes["workbook_id"]} | _log_metrics(
        "master", version.figures
    )


def resolver_stage(
    warehouse: Warehouse,
    dictionary: str | None = None,
    *,
    break_codes: Sequence[str] = SERIES_BREAK_CODES,
    resume: bool = False,
) -> Metrics:
    """Build and write the resolver from the stored master and a dictionary; return its metrics.

    Ignored entries and unresolved codes are reported, but do not fail the stage.
    """
    spark, table = warehouse.spark, warehouse.resolver
    master_version = warehouse.master.current()
    master = warehouse.master.read()
    if dictionary is None:
        source_hash = hashlib.sha256(read_bundled_dictionary_csv()).hexdigest()
    else:
        source_hash = fingerprint(spark, dictionary)
    lineage = {
        "source": source_hash,
        "break_codes": list(break_codes),
        UPSTREAM: master_version.id,
    }
    if not (resume and _is_up_to_date(table, lineage)):
        entries = _coalesce_if_small(read_dictionary(spark, dictionary), dictionary)
        validate_entries(entries)
        write_findings(warehouse, "ignored_entries", ignored_entries(entries))
        metadata = lineage | {
            "dictionary": dictionary and files.qualify_path(spark, dictionary)
        }
        lookup = _coalesce_if_small(master, warehouse.master.path)
        resolver = build_resolver(entries, lookup, break_codes)
        table.overwrite(resolver, metadata, figures=resolver_metrics())
    version = table.current()
    report = warehouse.report("unresolved_codes")
    if not _is_up_to_date(report, {UPSTREAM: version.id}):
        unresolved = unresolved_codes(table.read(), master)
        write_findings(
            warehouse, "unresolved_codes", unresolved, {UPSTREAM: version.id}
        )
    return _log_metrics("resolver", version.figures) | {
        "n_unresolved": report.current().figures["rows"]
    }


def curate_stage(
    warehouse: Warehouse, records: str, *, label_col: str = LABEL, resume: bool = False
) -> Metrics:
    """Write every record with its code from the stored resolver and return coverage metrics."""
    spark, table = warehouse.spark, warehouse.curated
    resolver_version = warehouse.resolver_version()
    source_hash = fingerprint(spark, records)
    lineage = {
        "source": source_hash,
        LABEL_NOTE: label_col,
        UPSTREAM: resolver_version.id,
    }
    if not (resume and _is_up_to_date(table, lineage)):
        raw_df = read_parquet(spark, records, [label_col], open_schema=True)
        resolver = _coalesce_if_small(
            warehouse.resolver.read(), warehouse.resolver.path
        )
        validate_unique_keys(resolver)
        attr_cols = resolve_attribute_names(raw_df.columns)
        metadata = lineage | {NAMES_NOTE: attr_cols}
        agg_exprs = coverage_metrics(attr_cols[CODE])
        table.overwrite(
            curate(raw_df, resolver, label_col), metadata, figures=agg_exprs
        )
    # A table updated since the build has no stored metrics, so they must be recomputed.
    if stored_metrics := table.current().figures:
        return _log_metrics("coverage", stored_metrics)
    return report_metrics("coverage", read_stored_coverage(warehouse))


def run_build(
    warehouse: Warehouse,
    classification: str,
    records: str,
    dictionary: str | None = None,
    *,
    label_col: str = LABEL,
    break_codes: Sequence[str] = SERIES_BREAK_CODES,
    resume: bool = False,
) -> Metrics:
    """Run all three stages and return their metrics. Fail up front if an input is missing."""
    for path in filter(None, (classification, records, dictionary)):
        if not files.glob_exists(warehouse.spark, path):
            raise MissingInputError(f"no input at {path}")
    return (
        master_stage(warehouse, classification, resume=resume)
        | resolver_stage(warehouse, dictionary, break_codes=break_codes, resume=resume)
        | curate_stage(warehouse, records, label_col=label_col, resume=resume)
    )


def read_stored_coverage(warehouse: Warehouse) -> DataFrame:
    """Compute coverage of the stored curated table; raise if it is missing or uncommitted."""
    code_col = warehouse.curated.current().notes[NAMES_NOTE][CODE]
    return warehouse.curated.read().agg(*coverage_metrics(code_col))


def write_findings(
    warehouse: Warehouse,
    name: str,
    findings: DataFrame,
    metadata: TableMetadata | None = None,
) -> int:
    """Write a report under ``reports``, warn if it is not empty, and return its row count."""
    report = warehouse.report(name)
    version = report.overwrite(findings, metadata, figures=[F.count("*").alias("rows")])
    if row_count := version.figures["rows"]:
        log.warning("%s: %d rows, listed in %s", name, row_count, report.path)
    return row_count


def report_metrics(title: str, summary: DataFrame) -> Metrics:
    """Log and return the values of a one-row summary."""
    return _log_metrics(title, summary.first().asDict())


def _log_metrics(title: str, metrics: Metrics) -> Metrics:
    log.info(
        "%s: %s", title, ", ".join(f"{name}={value}" for name, value in metrics.items())
    )
    return metrics


def _coalesce_if_small(df: DataFrame, path: str | None) -> DataFrame:
    """Coalesce a small input to one partition to avoid shuffle jobs; one task reads it anyway."""
    is_small = (
        path is not None
        and 0 < files.get_size_bytes(df.sparkSession, path) <= _SMALL_INPUT_BYTES
    )
    return df.coalesce(1) if is_small else df


def _is_up_to_date(table: StoredTable, lineage: TableMetadata) -> bool:
    is_current = table.exists() and lineage.items() <= table.current().notes.items()
    if is_current:
        log.info("keeping %s, which is up to date", table.path)
    return is_current
