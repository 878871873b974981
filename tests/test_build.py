import json

import pytest

from causebridge.cli import main
from causebridge.errors import InvalidDataError, MissingInputError
from causebridge.plans.build import (
    curate_stage,
    master_stage,
    resolver_stage,
    run_build,
    read_stored_coverage,
)
from causebridge.queries.build import curate_records, full_build, resolver_build
from causebridge.queries.inputs import DICTIONARY, DRAFT, RECORDS, SHEET
from causebridge.queries.sql import load_statements
from causebridge.schema import CODE, CODE_TITLE
from tests import awkward
from tests.support import assert_matches_sql, collect_sorted_rows, make_workbook


def test_three_stage_build_stays_within_spark_job_limit(spark, odd):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "counted build")
    curate_records(spark, odd.data_dir)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("counted build")) <= 21


def test_every_stage_fails_on_missing_input(odd, warehouse, tmp_path):
    stage_calls = [
        lambda: master_stage(warehouse, str(tmp_path / "absent.xlsx")),
        lambda: master_stage(warehouse, odd.path(RECORDS)),
        lambda: resolver_stage(warehouse),
        lambda: curate_stage(warehouse, odd.path(RECORDS)),
        lambda: read_stored_coverage(warehouse),
        lambda: run_build(warehouse, odd.path(SHEET), str(tmp_path / "absent")),
    ]
    for run_stage in stage_calls:
        with pytest.raises(MissingInputError):
            run_stage()
    assert not warehouse.master.exists()


def test_invalid_depth_leaves_stored_master_unchanged(odd, warehouse):
    master_stage(warehouse, odd.path(SHEET))
    original_version = warehouse.master.current()
    with pytest.raises(InvalidDataError):
        master_stage(warehouse, odd.path(DRAFT), resume=True)
    assert warehouse.master.current() == original_version


def test_invalid_depth_does_not_fail_lookup_only_query(spark, tmp_path):
    awkward.write_tables(tmp_path, **{SHEET: awkward.tables()[DRAFT]})
    resolver = resolver_build(spark, str(tmp_path))
    assert_matches_sql(resolver, load_statements()["resolver_build"], tmp_path)


def test_cli_builds_from_xlsx_and_mixed_schema_parquet(
    spark, warehouse, tmp_path, capsys
):
    xlsx_path = tmp_path / "icd11.xlsx"
    records_path = str(tmp_path / "records")
    xlsx_path.write_bytes(
        make_workbook(("1E32", "- Flu", "category", "01", 1, True, False))
    )
    spark.sql("SELECT ' - Influenza (J09)' AS Causa").write.parquet(records_path)
    spark.sql(f"SELECT 'Tos' AS Causa, 'own' AS {CODE}").write.parquet(
        records_path, mode="append"
    )
    command = ["build", "--classification", str(xlsx_path), "--records", records_path]
    command += ["--out", warehouse.root]

    assert main(command) == 1
    assert "glosa_causa" in capsys.readouterr().err
    assert main([*command, "--label-column=Causa", "--resume"]) == 0
    metrics = json.loads(capsys.readouterr().out)
    assert (metrics["n_codes"], metrics["n_keys"], metrics["coverage"]) == (1, 44, 0.5)
    assert collect_sorted_rows(
        warehouse.read_curated(), CODE, f"{CODE}_right", CODE_TITLE
    ) == [
        ("own", None, None),
        (None, "1E32", "Flu"),
    ]


def test_cli_lists_and_runs_named_queries(spark, odd, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "chapter_lookup" in capsys.readouterr().out
    output_path = str(tmp_path / "chapters")
    assert (
        main(["query", "chapter_lookup", "--data", odd.data_dir, "--save", output_path])
        == 0
    )
    assert spark.read.parquet(output_path).count() == 6
