"""Test that streams match batch results regardless of micro-batch boundaries and restarts."""

import os
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from causebridge.plans.corrections import (
    MONTHLY_TOTALS,
    monthly_totals,
    refresh_monthly_totals,
)
from causebridge.queries.inputs import RECORDS
from causebridge.queries.sql import load_statements
from causebridge.schema import CODE, CORRECTION_SCHEMA, RECORD_ID, RECORD_SCHEMA
from causebridge.streaming import monitors
from causebridge.streaming.curation import start_corrections, start_curation
from causebridge.streaming.feed import Feed
from tests import awkward
from tests.support import (
    assert_matches_sql,
    assert_native_readers_match,
    correction,
    collect_sorted_rows,
    stop_before_publishing,
    write_file,
)


def deliver(input_dir, part):
    """Write one of three interleaved slices of the records to a file with a backdated mtime."""
    rows = awkward.tables()[RECORDS][part::3]
    path = write_file(input_dir / f"{part}.parquet", RECORD_SCHEMA, rows)
    mtime = 1_700_000_000 - part * 10_000_000
    os.utime(path, (mtime, mtime))


@pytest.mark.parametrize(
    ("start", "table", "statement"),
    [
        (monitors.start_coverage, monitors.DAILY_COVERAGE, "stream_coverage"),
        (monitors.start_work_list, monitors.WORK_LIST, "stream_unmapped_labels"),
        (monitors.start_weekly_series, monitors.WEEKLY_SERIES, "stream_weekly_series"),
    ],
)
def test_micro_batch_replay_is_idempotent(
    odd, warehouse, tmp_path, start, table, statement
):
    input_dir = tmp_path / "inbox"
    original_upsert = monitors.upsert

    def process_available_files():
        start(warehouse, Feed(str(input_dir), 1), odd.named_resolver).awaitTermination()
        assert_native_readers_match(warehouse.table(table))

    def upsert_then_fail(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise InterruptedError

    deliver(input_dir, 0)
    process_available_files()
    assert not warehouse.table(table).read().isEmpty()
    deliver(input_dir, 1)
    deliver(input_dir, 2)
    with patch.object(monitors, "upsert", upsert_then_fail), pytest.raises(
        StreamingQueryException
    ):
        process_available_files()
    process_available_files()
    assert_matches_sql(
        warehouse.table(table).read(), load_statements()[statement], odd.data_dir
    )


def test_late_corrections_do_not_undo_newer_upserts_or_deletes(built, tmp_path):
    source = Feed(str(tmp_path / "inbox"))
    newer = [correction(1, 9, "delete", 1), correction(2, 9, "upsert", 2, fecha=None)]
    older = [correction(3, 1, "upsert", 1), correction(4, 1, "delete", 2)]
    older += [
        correction(5, 1, "upsert", 4, glosa_causa="Neumonía"),
        correction(6, 1, None, 3),
    ]

    write_file(tmp_path / "inbox" / "a.parquet", CORRECTION_SCHEMA, newer)
    refresh_monthly_totals(built)
    with stop_before_publishing(f"{MONTHLY_TOTALS}/intent", StreamingQueryException):
        start_corrections(built, source).awaitTermination()
    write_file(tmp_path / "inbox" / "b.parquet", CORRECTION_SCHEMA, older)
    start_corrections(built, source).awaitTermination()

    curated = built.read_curated()
    assert collect_sorted_rows(curated, RECORD_ID, CODE, "correccion_id") == [
        (2, "1E32", 2),
        (3, "CA00", None),
        (4, "CA40", 5),
    ]
    assert collect_sorted_rows(
        built.table(MONTHLY_TOTALS).read()
    ) == collect_sorted_rows(monthly_totals(curated))
    assert collect_sorted_rows(built.rejected_corrections.read(), "correccion_id") == [
        (6,)
    ]
