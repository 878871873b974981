from pathlib import Path
from types import SimpleNamespace
from unittest.mock import DEFAULT, patch

import pyarrow.parquet as pq
import pytest

from causebridge.errors import BuildError, MissingInputError, StaleTableError
from causebridge.plans.upsert import upsert
from causebridge.sources import files, tables
from causebridge.sources.scratch import materialize, get_shared_folder
from causebridge.sources.tables import (
    FOLDER_BYTES_SETTING,
    KEY_RANGE,
    fingerprint,
    read_parquet,
)
from tests.support import (
    assert_native_readers_match,
    damaged,
    collect_sorted_rows,
    settings,
)


@pytest.fixture
def table(spark, warehouse):
    numbers_table = warehouse.table("numbers")
    numbers_table.overwrite(
        spark.range(0, 6, numPartitions=3).selectExpr("nullif(id, 5) AS k", "0 AS v")
    )
    return numbers_table


def test_new_table_is_plain_zstd_parquet(table):
    assert pq.read_table(table.path).num_rows == 6
    parts = Path(table.path).glob("*.parquet")
    assert {
        pq.read_metadata(part).row_group(0).column(0).compression for part in parts
    } == {"ZSTD"}


def test_upsert_is_visible_to_external_readers(spark, table, any_route):
    upsert(table, spark.sql("VALUES (NULL, 1), (9L, 1) AS t(k, v)"), ["k"])
    assert collect_sorted_rows(table.read()) == [
        *((k, 0) for k in range(5)),
        (9, 1),
        (None, 1),
    ]
    assert_native_readers_match(table)


def make_key_value_df(spark, key_expr, id_range, value):
    return spark.range(*id_range, numPartitions=1).selectExpr(
        f"{key_expr} AS k", f"sha(id || {value}) AS v"
    )


@pytest.mark.parametrize("key", ["id", "string(id)"])
def test_upsert_reads_only_affected_partition_after_table_grows(
    spark, warehouse, small_folders, key
):
    table = warehouse.table("grown")
    for id_range in ((0, 300), (300, 600)):
        upsert(table, make_key_value_df(spark, key, id_range, 0), ["k"])
    updates = make_key_value_df(spark, key, (7, 8), 1)
    (partition,) = collect_sorted_rows(
        spark.read.parquet(table.path).join(updates, "k"), KEY_RANGE
    )[0]
    parts = Path(table.path).glob("*/*.parquet")
    with damaged(
        part for part in parts if part.parent.name != f"{KEY_RANGE}={partition}"
    ):
        upsert(table, updates, ["k"])
    assert table.read().count() == 600
    assert table.read().intersect(updates).count() == 1
    assert_native_readers_match(table)


@pytest.mark.parametrize("folder_bytes", [2**28, 3 * 2**20])
def test_upsert_does_not_shuffle_rows_of_large_files(spark, warehouse, folder_bytes):
    table = warehouse.table("large")
    updates = make_key_value_df(spark, "id", (7, 8), 1)
    table.overwrite(make_key_value_df(spark, "id", (0, 350_000), 0))
    stage_patch = patch.object(table, "_stage", wraps=table._stage)
    with settings(
        spark, {FOLDER_BYTES_SETTING: folder_bytes}
    ), stage_patch as stage_spy:
        upsert(table, updates, ["k"])
    plan = stage_spy.call_args.args[0]._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.replace("BroadcastExchange", "")
    assert table.current().folders == (1 if folder_bytes == 2**28 else 3)
    assert table.read().count() == 350_000
    assert collect_sorted_rows(table.read().filter("k = 7")) == collect_sorted_rows(
        updates
    )


def test_small_files_are_compacted_into_files_of_bounded_size(spark, warehouse):
    table = warehouse.table("scattered")
    table.overwrite(make_key_value_df(spark, "id", (0, 4000), 0).repartition(40))
    no_coalescing = settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    with no_coalescing, patch.object(tables, "_PIECE_ROWS", 250):
        upsert(table, make_key_value_df(spark, "id", (7, 8), 1), ["k"])
    row_counts = [
        pq.read_metadata(part).num_rows for part in Path(table.path).glob("*.parquet")
    ]
    assert sum(row_counts) == 4000
    assert len(row_counts) <= 17
    assert max(row_counts) <= 5 * 250


@pytest.mark.parametrize("layout", ["flat", "folders"])
def test_next_read_completes_swap_interrupted_at_any_move(spark, table, layout):
    with settings(spark, {FOLDER_BYTES_SETTING: 32} if layout == "folders" else {}):
        keys = spark.sql("VALUES (0L), (2L) AS t(k)")
        table.update(keys, lambda df: df)
    for fail_at in range(3 if layout == "flat" else 7):
        side_effects = [*[DEFAULT] * fail_at, InterruptedError]
        move_patch = patch.object(
            files, "move", wraps=files.move, side_effect=side_effects
        )
        with move_patch, pytest.raises(InterruptedError):
            table.update(
                keys, lambda df: df.selectExpr("k", "if(k IN (0, 2), v + 1, v) AS v")
            )
        assert [v for _, v in collect_sorted_rows(table.read())] == [
            fail_at + 1,
            0,
            fail_at + 1,
            0,
            0,
            0,
        ]
    assert_native_readers_match(table)


def test_failed_overwrite_preserves_previous_version(table):
    before = table.current(), collect_sorted_rows(table.read())
    with pytest.raises(Exception, match="one task fails"):
        table.overwrite(
            table.read().selectExpr("if(k = 3, raise_error('one task fails'), 1) AS v")
        )
    assert (table.current(), collect_sorted_rows(table.read())) == before
    assert_native_readers_match(table)


def test_table_is_read_from_single_path_and_version_marker_lists_no_files(table):
    assert "InMemoryFileIndex(1 paths)" in table.read()._jdf.queryExecution().toString()
    assert "part-" not in Path(table.path, "_version.json").read_text()


def test_update_fails_on_concurrent_modification(table):
    def simulate_concurrent_write(df):
        table.annotate({"by": "another job"})
        return df

    with pytest.raises(StaleTableError):
        table.update(table.read().select("k"), simulate_concurrent_write)


def test_read_fails_without_version_marker(spark, warehouse):
    spark.range(3).write.parquet(warehouse.path("half"))
    with pytest.raises(MissingInputError, match="no finished table"):
        warehouse.table("half").read()


def test_overwrite_of_own_input_retains_previous_files(spark, warehouse):
    spark.range(6).write.parquet(warehouse.path("raw"))
    table = warehouse.table("raw")
    table.overwrite(spark.read.parquet(table.path).filter("id < 2"))
    (backup_dir,) = Path(table.work_folder).glob("*/old")
    assert (table.read().count(), pq.read_table(backup_dir).num_rows) == (2, 6)


def test_rejects_missing_empty_and_incomplete_inputs(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    spark.range(1).write.parquet(str(tmp_path / "unfinished"))
    (tmp_path / "unfinished" / "_temporary").mkdir()
    for name in ("absent", "empty", "unfinished"):
        with pytest.raises(MissingInputError):
            read_parquet(spark, str(tmp_path / name))


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    (tmp_path / "a").write_text("one")
    before = fingerprint(spark, str(tmp_path))
    assert fingerprint(spark, str(tmp_path)) == before
    (tmp_path / "a").write_text("three")
    assert fingerprint(spark, str(tmp_path)) != before


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(BuildError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
