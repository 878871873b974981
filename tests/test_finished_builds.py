"""Tests for reports, audits and migrations of stored tables, and for the analysis dataset."""

from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from causebridge.cli import main
from causebridge.errors import MissingInputError
from causebridge.operators import audit
from causebridge.plans import analysis
from causebridge.plans.build import curate_stage
from causebridge.plans.deliveries import DeliveryTable
from causebridge.plans.migration import migrate
from causebridge.plans.reports import audit_table, report_on_table
from causebridge.plans.warehouse import Warehouse
from causebridge.queries.build import ensure_warehouse_built
from causebridge.queries.changes import analysis_dataset_build
from causebridge.queries.inputs import CORRECTIONS, DRAFT, EDITS, RECORDS, InputTables
from causebridge.schema import (
    BREAK_RISK,
    CODE,
    CORRECTION_SCHEMA,
    LABEL,
    RECORD_ID,
    RECORD_SCHEMA,
)
from causebridge.sources.scratch import materialize
from causebridge.streaming.curation import CURATED_STREAM, start_curation
from causebridge.streaming.feed import Feed
from tests import awkward
from tests.support import (
    assert_native_readers_match,
    correction,
    make_df,
    record,
    make_records_from_labels,
    collect_sorted_rows,
    stop_before_publishing,
    write_file,
)


def test_label_only_records_produce_precision_and_code_reports(spark, built, tmp_path):
    labels = [
        ("Influenza", "own"),
        (" - influenza", "own"),
        ("Total demanda", None),
        ("?", None),
    ]
    spark.createDataFrame(labels, ["GlosaCausa", CODE]).write.parquet(
        str(tmp_path / "raw")
    )
    curate_stage(built, str(tmp_path / "raw"), label_col="GlosaCausa")
    reports = report_on_table(spark, built.curated.path)
    assert "GlosaCausa" not in reports._jdf.queryExecution().executedPlan().toString()
    assert collect_sorted_rows(
        reports, "report", F.coalesce("precision_semantica", CODE), "share"
    ) == [
        ("code", "1E32", 0.5),
        ("code", "OP00", 0.25),
        ("code", None, 0.25),
        ("precision", "Agregada", 0.25),
        ("precision", "Exacta", 0.5),
        ("precision", None, 0.25),
    ]
    assert main(["report", "--table", built.curated.path, "--measure", "absent"]) == 1


def test_empty_table_builds_and_produces_empty_report(spark, built, tmp_path):
    metrics = curate_stage(
        built, write_file(tmp_path / "none.parquet", RECORD_SCHEMA, [])
    )
    assert metrics == {"total": 0, "mapped": 0, "unmapped": 0, "coverage": None}
    assert report_on_table(spark, built.curated.path).isEmpty()


def test_delivery_and_stream_reports_support_custom_label_column(
    spark, built, tmp_path
):
    records = make_records_from_labels(spark, ["Influenza", "?"]).withColumnRenamed(
        LABEL, "Causa"
    )
    records.write.parquet(source_dir := str(tmp_path / "inbox"))
    start_curation(
        built, Feed(source_dir, label_col="Causa"), built.read_resolver()
    ).awaitTermination()
    deliveries = DeliveryTable(spark, built.path("delivered"))
    with stop_before_publishing("_deliveries"):
        deliveries.load(1, records, built.read_resolver(), label_col="Causa")
    for uncommitted_path in (deliveries.path, built.path("absent")):
        with pytest.raises(MissingInputError):
            report_on_table(spark, uncommitted_path)
    deliveries.load(1, records, built.read_resolver(), label_col="Causa")
    for path in (deliveries.path, built.path(CURATED_STREAM)):
        series = report_on_table(spark, path, "fecha", "formulario_id").filter(
            "report = 'series'"
        )
        assert collect_sorted_rows(series, "month_start", "visits") == [
            (date(2022, 3, 1), 1)
        ]


def test_audit_detects_discrepancies_not_explained_by_corrections(spark, built):
    records = materialize(built.read_curated().select(RECORD_SCHEMA.names))
    sources = records, make_df(spark, CORRECTION_SCHEMA, []), built.read_resolver()
    assert audit_table(built, built.curated.path, *sources).isEmpty()
    tampered = (
        built.read_curated()
        .distinct()
        .replace(2, 9, RECORD_ID)
        .replace("CA00", "X", CODE)
    )
    version = built.curated.replace(tampered)
    assert collect_sorted_rows(audit_table(built, built.curated.path, *sources)) == [
        (1, "record_differs", 1, 2, ""),
        (2, "missing", 0, 1, None),
        (3, "coding_differs", 1, 1, CODE),
        (9, "surplus", 1, 0, None),
    ]
    assert collect_sorted_rows(built.report("audit_counts").read(), "ids") == [(1,)] * 4
    assert built.curated.current() == version


def test_column_diff_runs_once_for_identically_recoded_ids(spark, any_route):
    def make_table(recoded, mixed):
        rows = [(n, "a", *recoded[n % 2]) for n in range(200)]
        rows += [
            (200 + n, *row, None)
            for n, spec in enumerate(mixed)
            for row in spec.split()
        ]
        schema = f"{RECORD_ID} long, zona string, {CODE} string, es_total boolean"
        return materialize(spark.createDataFrame(rows, schema))

    stored = make_table(
        [("X", True), ("X", None)], ["aX bY", "aX bY", "aX", "aX " * 9, "aX bY"]
    )
    expected = make_table(
        [("Y", True), ("Y", False)], ["aY bX", "aX bZ", "bY", "aX " * 8, "bY aX"]
    )
    with patch.object(
        audit, "_changed_columns", wraps=audit._changed_columns
    ) as column_diff_spy:
        diff = audit.compare_tables(stored, expected)
    assert collect_sorted_rows(diff) == [
        *(
            (n, "coding_differs", 1, 1, f"{CODE},es_total" if n % 2 else CODE)
            for n in range(200)
        ),
        (200, "coding_differs", 2, 2, ""),
        (201, "coding_differs", 2, 2, CODE),
        (202, "record_differs", 1, 1, f"zona,{CODE}"),
        (203, "record_differs", 9, 8, ""),
    ]
    assert set(collect_sorted_rows(column_diff_spy.call_args.args[0], RECORD_ID)) == {
        (n,) for n in (0, 1, 200, 201, 202, 203)
    }


def test_migration_preserves_source_build_and_is_retryable(spark, warehouse, tmp_path):
    inputs = InputTables(spark, str(tmp_path))
    target = Warehouse(spark, str(tmp_path / "next"))
    labels = ["Infarto", "Ictus", "Tos", "Traslados", "?"]
    awkward.write_tables(
        tmp_path, **{RECORDS: [record(*row) for row in enumerate(labels)]}
    )
    with pytest.raises(MissingInputError):
        migrate(warehouse, inputs.path(DRAFT), target)
    original_rows = collect_sorted_rows(
        ensure_warehouse_built(inputs, warehouse.root).read_curated()
    )
    with stop_before_publishing("curated"):
        migrate(warehouse, inputs.path(DRAFT), target)
    path_args = ["--out", warehouse.root, "--to", target.root]
    assert main(["migrate", "--sheet", inputs.path(DRAFT), *path_args]) == 0
    assert collect_sorted_rows(warehouse.read_curated()) == original_rows
    migrated = target.read_curated()
    assert collect_sorted_rows(
        migrated, RECORD_ID, CODE, BREAK_RISK, "previous_code", "status"
    ) == [
        (0, "BA50", "Alto", "BA41", "recoded"),
        (1, "8B20", "Alto", "8B20", "removed"),
        (2, "CA00", "Bajo", "CA00", "kept"),
        (3, "OP00", "Bajo", "OP00", "outside"),
        (4, None, None, None, None),
    ]
    assert collect_sorted_rows(target.report("removed_codes").read()) == [
        (5, "Ictus", "8B20")
    ]
    assert_native_readers_match(target.curated)


def test_included_and_excluded_rows_reconcile_with_corrected_records(
    spark, warehouse, tmp_path
):
    rows = [
        ("Tos", 2),
        ("Tos seca", 2),
        ("Gripe", 1),
        ("Suma pulmón", 5),
        ("Traslados", 1),
    ]
    rows += [("?", 1), ("Ictus", -1), ("Ictus", 9)]
    records = [record(i, label, total=total) for i, (label, total) in enumerate(rows)]
    corrections = [correction(1, 1, "delete", 7)]
    corrections += [correction(2, 1, "upsert", 2, glosa_causa="Gripe", total=8)]
    tables = {RECORDS: records + records[:1], CORRECTIONS: corrections, EDITS: []}
    awkward.write_tables(tmp_path, **tables)
    dataset = analysis_dataset_build(spark, str(tmp_path), warehouse.root)
    assert collect_sorted_rows(dataset, CODE, "records", "corrected", "visits") == [
        ("1E32", 1, 1, 8),
        ("CA00", 1, 0, 2),
    ]
    assert collect_sorted_rows(
        warehouse.table(analysis.LEFT_OUT).read(), RECORD_ID, "reason"
    ) == [
        (0, "repeat"),
        (1, "doubled_wording"),
        (3, "subtotal"),
        (4, "administrative"),
        (5, "unmapped"),
        (6, "bad_total"),
    ]
    outcomes = dict(collect_sorted_rows(warehouse.report(analysis.OUTCOMES).read()))
    assert (outcomes["kept"], sum(outcomes.values())) == (2, 8)
    assert_native_readers_match(warehouse.table(analysis.DATASET))
