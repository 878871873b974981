"""Tests for corrections, dictionary edits, deliveries and screening, with crashes and replays."""

import json
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from causebridge.cli import main
from causebridge.errors import MissingInputError
from causebridge.operators.curation import curate
from causebridge.plans import screening
from causebridge.plans.corrections import (
    MONTHLY_TOTALS,
    merge_corrections,
    monthly_totals,
    refresh_monthly_totals,
)
from causebridge.plans.deliveries import DeliveryTable, backfill, summarize_deliveries
from causebridge.plans.edits import apply_dictionary_edits, recurate
from causebridge.schema import (
    CODE,
    CORRECTION_SCHEMA,
    EDIT_SCHEMA,
    RECORD_ID,
    RECORD_SCHEMA,
)
from causebridge.sources.scratch import materialize
from causebridge.sources.tables import KEY_RANGE, OPEN_FILES_SETTING
from causebridge.streaming.curation import CURATED_STREAM
from tests.support import (
    assert_native_readers_match,
    correction,
    damaged,
    edit,
    make_df,
    utc_datetime,
    record,
    make_records_df,
    collect_sorted_rows,
    settings,
    stop_before_publishing,
    write_file,
)


def merge(warehouse, *corrections):
    merge_corrections(
        warehouse, make_df(warehouse.spark, CORRECTION_SCHEMA, corrections)
    )


def test_merge_is_idempotent_and_handles_out_of_order_corrections(built):
    newer_corrections = [
        correction(5, 9, "upsert", 1, glosa_causa="Neumonía"),
        correction(4, 9, "delete", 1),
        correction(6, 9, "delete", 2),
        correction(7, 9, "hold", 3),
    ]
    merge(built, *newer_corrections)
    merge(
        built,
        correction(8, 1, "upsert", 2),
        correction(9, 1, "upsert", 77, glosa_causa=None),
    )
    merged_version = built.curated.current()
    merge(built, *newer_corrections)

    assert built.curated.current() == merged_version
    assert_native_readers_match(built.curated)
    assert collect_sorted_rows(
        built.read_curated(), RECORD_ID, CODE, "correccion_id"
    ) == [
        (1, "CA40", 5),
        (3, "CA00", None),
        (4, None, None),
        (77, None, 9),
    ]
    assert collect_sorted_rows(built.rejected_corrections.read(), "correccion_id") == [
        (7,)
    ]


@pytest.mark.parametrize("place", ["_work/curated/intent", "applied_corrections"])
def test_interrupted_merge_leaves_consistent_table_and_can_be_retried(built, place):
    refresh_monthly_totals(built)
    with stop_before_publishing(place):
        merge(built, correction(1, 1, "upsert", 1, total=50))
    assert built.read_curated().count() == (5 if place == "_work/curated/intent" else 4)
    merge(built, correction(1, 1, "upsert", 1, total=50))
    refresh_monthly_totals(built)
    assert collect_sorted_rows(built.read_curated(), RECORD_ID, "total") == [
        (1, 50),
        (2, 1),
        (3, 1),
        (4, 1),
    ]
    totals_df = built.table(MONTHLY_TOTALS).read()
    assert collect_sorted_rows(totals_df) == collect_sorted_rows(
        monthly_totals(built.read_curated())
    )


def test_single_record_merge_accesses_only_affected_partitions(
    spark, built, small_folders
):
    merge(built, *(correction(n, 1, "upsert", n, zona=str(n**7)) for n in range(1000)))
    refresh_monthly_totals(built)
    merge(built, correction(2000, 2, "delete", 999))
    refresh_monthly_totals(built)
    tables = (built.curated, built.applied_corrections())
    assert all(table.current().folders > 1 for table in tables)
    with damaged(
        p for t in tables for p in Path(t.path).glob(f"{KEY_RANGE}=[!0]*/*.parquet")
    ):
        merge(built, correction(2001, 3, "upsert", 5, fecha=None, total=50))
        refresh_monthly_totals(built)
    totals_table = built.table(MONTHLY_TOTALS)
    assert collect_sorted_rows(
        totals_table.read(), "month_start", "records", "visits"
    ) == [
        (date(2022, 3, 1), 998, 998),
        (None, 1, 50),
    ]
    assert collect_sorted_rows(totals_table.read()) == collect_sorted_rows(
        monthly_totals(built.read_curated())
    )
    for table in (*tables, totals_table):
        assert_native_readers_match(table)


def test_merge_cleans_up_scratch_tables(spark, built):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    merge(built, correction(1, 1, "delete", 1))
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_recurate_applies_dictionary_edits_without_raw_records(spark, built):
    edited_at = utc_datetime(2024, 1, 1)
    edit_rows = [
        edit(1, edited_at, "upsert", 50, "Tos", "CA00"),
        edit(2, edited_at, "propose", 1, "", ""),
    ]
    edits_df = make_df(spark, EDIT_SCHEMA, edit_rows)
    rows_before = collect_sorted_rows(built.read_curated())
    raw_df = materialize(built.read_curated().select(RECORD_SCHEMA.names))
    apply_dictionary_edits(built, edits_df)
    assert collect_sorted_rows(built.report("ignored_edits").read(), "edicion_id") == [
        (2,)
    ]
    with stop_before_publishing("curated"):
        recurate(built)
    assert collect_sorted_rows(built.read_curated()) == rows_before

    assert collect_sorted_rows(recurate(built)) == [(None, "CA00", 1, 1)]
    expected_df = curate(raw_df, built.read_resolver())
    assert collect_sorted_rows(built.read_curated()) == collect_sorted_rows(expected_df)
    assert_native_readers_match(built.curated)

    resolver_before_replay = collect_sorted_rows(built.read_resolver())
    apply_dictionary_edits(built, edits_df)
    assert collect_sorted_rows(built.read_resolver()) == resolver_before_replay
    assert recurate(built).isEmpty()
    assert built.curated_version().number == 2


def test_recurate_rewrites_only_partitions_with_changed_records(
    spark, built, small_folders
):
    def list_data_files():
        return set(Path(built.curated.path).glob("*/*.parquet"))

    merge(
        built, *(correction(n, 1, "upsert", n, zona=str(n**7)) for n in range(5, 1000))
    )
    merge(built, correction(2000, 2, "upsert", 130, glosa_causa=" - TOS (R05)"))
    raw_df = materialize(built.read_curated().select(RECORD_SCHEMA.names))
    files_before = list_data_files()
    upsert_edit = edit(1, utc_datetime(2024, 1, 1), "upsert", 50, "Tos", "CA00")
    apply_dictionary_edits(built, make_df(spark, EDIT_SCHEMA, [upsert_edit]))

    assert collect_sorted_rows(recurate(built)) == [(None, "CA00", 2, 2)]
    rewritten_partitions = {
        path.parent.name for path in files_before ^ list_data_files()
    }
    assert rewritten_partitions == {f"{KEY_RANGE}=0", f"{KEY_RANGE}=1"}
    assert built.curated.current().folders > len(rewritten_partitions)
    expected_df = curate(raw_df, built.read_resolver())
    assert collect_sorted_rows(
        built.read_curated(), *expected_df.columns
    ) == collect_sorted_rows(expected_df)
    assert_native_readers_match(built.curated)


def test_delivery_load_handles_interruptions_replays_and_late_rows(
    spark, resolver, tmp_path
):
    table = DeliveryTable(spark, str(tmp_path / "delivered"))
    first_df = make_records_df(spark, [record(1), record(1)])
    days = [date(2022, 1, 1), date(2023, 1, 1), None]
    second_df = make_records_df(spark, [record(2, fecha=day) for day in days])
    with stop_before_publishing("_deliveries"):
        table.load(1, first_df, resolver)
    with pytest.raises(MissingInputError):
        table.read()
    assert table.load(1, first_df, resolver)
    with stop_before_publishing("_deliveries"):
        table.load(2, second_df, resolver)
    assert table.read().count() == 2
    assert table.load(2, second_df, resolver)
    assert not table.load(2, second_df, resolver)

    assert collect_sorted_rows(
        summarize_deliveries(table.read()), "year", "delivery", "records"
    ) == [
        (2022, 1, 2),
        (2022, 2, 1),
        (2023, 2, 1),
        (None, 2, 1),
    ]
    assert len(list(Path(table.path).glob("year=2022/delivery=*"))) == 2


def test_backfill_splits_deliveries_at_utc_year_boundary(spark, resolver, tmp_path):
    arrival_times = [
        utc_datetime(2022, 12, 31, 23, 59, 59, 999_999),
        utc_datetime(2023, 1, 1),
    ]
    records_df = make_records_df(
        spark, [record(recibido_en=ts) for ts in arrival_times]
    )
    table = DeliveryTable(spark, str(tmp_path / "delivered"))
    backfill(table, records_df, resolver)
    assert collect_sorted_rows(table.read(), "recibido_en", "delivery") == list(
        zip(arrival_times, (2022, 2023))
    )


def test_backfill_writes_partitions_without_sort_under_default_config(
    spark, resolver, tmp_path
):
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, path, **options):
        if "history" in path or "delivered" in path:
            plans.append(
                spark.sql(
                    "EXPLAIN INSERT INTO probe SELECT id, id FROM range(2)"
                ).first()
            )
        original_write(writer, path, **options)

    spark.range(2).selectExpr("id", "id AS k").write.parquet(
        f"{tmp_path}/probe", partitionBy="k"
    )
    spark.read.parquet(f"{tmp_path}/probe").createOrReplaceTempView("probe")
    years = [1980 + n % 40 for n in range(80)]
    records_df = make_records_df(
        spark, [record(fecha=date(year, 1, 1)) for year in years]
    ).coalesce(1)
    table = DeliveryTable(spark, str(tmp_path / "delivered"))
    writer_patch = patch.object(DataFrameWriter, "parquet", capture_plan_and_write)
    with settings(spark, {OPEN_FILES_SETTING: 0}), writer_patch:
        spark.conf.unset(OPEN_FILES_SETTING)
        backfill(table, records_df, resolver)
        assert spark.conf.get(OPEN_FILES_SETTING, None) is None
    assert [("WriteFiles" in plan, "Sort" in plan) for (plan,) in plans] == [
        (True, False)
    ] * 2
    assert collect_sorted_rows(table.read(), "year") == [
        (year,) for year in sorted(years)
    ]


def test_union_of_accepted_and_quarantined_records_equals_input(odd, warehouse):
    counts = screening.write_screened_records(warehouse, odd.records)
    accepted_df = screening.read_accepted_records(warehouse)
    quarantined_df = screening.read_quarantined_records(warehouse)
    assert collect_sorted_rows(
        accepted_df.union(quarantined_df.drop("reasons"))
    ) == collect_sorted_rows(odd.records)
    payload_df = odd.records.drop("recibido_en")
    assert counts["repeat"] == payload_df.count() - payload_df.distinct().count()
    assert len(counts) == 6


def test_cli_runs_correct_edit_deliver_and_stream_commands(
    spark, built, tmp_path, capsys
):
    def run_cli(*command):
        assert main([*command, "--out", built.root]) == 0
        return json.loads(capsys.readouterr().out or "null")

    corrections_path = write_file(
        tmp_path / "c", CORRECTION_SCHEMA, [correction(1, 1, "delete", 1)]
    )
    upsert_edit = edit(1, utc_datetime(2024, 1, 1), "upsert", 50, "Tos", "CA00")
    edits_path = write_file(tmp_path / "e", EDIT_SCHEMA, [upsert_edit])
    records_path = write_file(tmp_path / "r", RECORD_SCHEMA, [record(9, "tos")] * 2)

    assert run_cli("correct", "--corrections", corrections_path)["coverage"] == 2 / 3
    assert run_cli("edit", "--edits", edits_path)["coverage"] == 1
    deliver_args = ("deliver", "--records", records_path, "--delivery", "1")
    assert [run_cli(*deliver_args)["added"] for _ in range(2)] == [True, False]
    run_cli(
        "stream", "curation", "--inbox", records_path, "--past-records", records_path
    )
    assert (
        collect_sorted_rows(spark.read.parquet(built.path(CURATED_STREAM)), CODE)
        == [("CA00",)] * 2
    )
