"""Tests for workbook ingestion. All files, including the corrupt ones, are synthetic test data."""

import os

import pytest

from causebridge.errors import InvalidDataError
from causebridge.operators.classification import build_master
from causebridge.operators.workbooks import audit_workbooks, get_latest_valid_sheet
from causebridge.plans.workbooks import build_workbook_masters, ingest_workbooks
from causebridge.queries import build, classification
from causebridge.schema import MASTER_COLUMNS, WORKBOOK_SCHEMA
from causebridge.sources import xlsx
from tests.support import (
    HEADERS,
    make_df,
    utc_datetime,
    row_xml,
    collect_sorted_rows,
    make_workbook,
    workbook_from_xml,
    write_file,
)

VALID_WORKBOOK = make_workbook(
    (None, "Mind", "chapter", "06"), ("6A00", "- Mood", "category", "06", 1, True)
)


def uploads(*contents, day=lambda workbook_id: 1):
    return [
        {
            "workbook_id": workbook_id,
            "file_name": "same.xlsx",
            "published_at": utc_datetime(2024, 1, day(workbook_id)),
            "content": content,
        }
        for workbook_id, content in enumerate(contents, 1)
    ]


def build_workbook_with_depth(depth):
    return make_workbook(("A", "Title", "category", "06", depth))


@pytest.mark.parametrize(
    ("cell", "expected"),
    [
        ('<c t="s"><v>0</v></c>', " 06 "),
        ('<c t="s"><v>1</v></c>', "in two"),
        ('<c t="s"><v>2</v></c>', None),
        (
            '<c t="inlineStr"><is><r><t>a</t></r><r><rPr><i/></rPr><t>b</t></r></is></c>',
            "ab",
        ),
        ('<c t="inlineStr"><is><t>a_x000D_b_x005F_x0041_</t></is></c>', "a\rb_x0041_"),
        ('<c t="str"><f>A1</f><v>result</v></c>', "result"),
        ('<c t="str"><f>A1</f><v></v></c>', None),
        ('<c t="e"><f>1/0</f><v>#DIV/0!</v></c>', "#DIV/0!"),
        ('<c t="b"><v>1</v></c>', "true"),
        ('<c t="b"><v>0</v></c>', "false"),
        ("<c><v>6.0</v></c>", "6"),
        ("<c><v>1E2</v></c>", "100"),
        ("<c><f>3/2</f><v>1.5</v></c>", "1.5"),
        ("<c/>", None),
    ],
)
def test_all_cell_types_are_read_as_strings(cell, expected):
    shared_strings = (
        '<si><t xml:space="preserve"> 06 </t></si>'
        "<si><r><t>in </t></r><r><t>two</t></r><rPh><t>guide</t></rPh></si><si><t/></si>"
    )
    rows = row_xml(1, ["A", "B"]) + f"<row><c><v>7</v></c>{cell}</row>"
    assert xlsx.read_rows(workbook_from_xml(rows, shared_strings), ["B", "A"]) == [
        (2, expected, "7")
    ]


def test_read_rows_uses_cell_references_and_leftmost_duplicate_header():
    ab_cell_template = '<c r="AB{}" t="str"><v>{}</v></c></row>'
    rows = (
        row_xml(1, ["A", "other", "A"]).replace(
            "</row>", ab_cell_template.format(1, "B")
        )
        + row_xml(3, [None, "only ignored cells", "here"])
        + row_xml(9, ["left", None, "right"]).replace(
            "</row>", ab_cell_template.format(9, "far")
        )
    )
    assert xlsx.read_rows(workbook_from_xml(rows), ["A", "B"]) == [(9, "left", "far")]


def test_read_rows_requires_headers_in_first_row():
    with pytest.raises(xlsx.MissingHeaders):
        xlsx.read_rows(workbook_from_xml(row_xml(2, ["A"])), ["A"])


def test_audit_assigns_workbook_statuses_and_detects_duplicates(spark, any_route):
    malformed_workbook = workbook_from_xml(
        row_xml(1, HEADERS) + row_xml(2, ["A"]) + "<row>"
    )
    unreadable = [
        None,
        None,
        b"",
        b"",
        VALID_WORKBOOK[:-40],
        b"<html>503</html>",
        malformed_workbook,
    ]
    rejected = [
        make_workbook(headers=HEADERS[1:]),
        build_workbook_with_depth(256),
        build_workbook_with_depth("+1"),
        build_workbook_with_depth(1.5),
    ]
    contents = [
        *unreadable,
        *rejected,
        build_workbook_with_depth("007"),
        make_workbook(),
        *[VALID_WORKBOOK] * 7,
    ]
    assert collect_sorted_rows(
        audit_workbooks(make_df(spark, WORKBOOK_SCHEMA, uploads(*contents)))
    ) == [
        *(
            (workbook_id, "unreadable", 0, 0, 3 if workbook_id == 4 else None)
            for workbook_id in range(1, 8)
        ),
        (8, "missing_header", 0, 0, None),
        *((workbook_id, "bad_depth", 1, 1, None) for workbook_id in (9, 10, 11)),
        (12, "ok", 1, 1, None),
        (13, "ok", 0, 0, None),
        *(
            (workbook_id, "ok", 2, 1, None if workbook_id == 14 else 14)
            for workbook_id in range(14, 21)
        ),
    ]


def test_sheet_round_trips_through_workbook(spark, odd):
    ingested_df = build.workbook_ingest(spark, odd.data_dir).filter("workbook_id = 1")
    expected_df = odd.sheet.withColumn(
        "depth_in_kind", odd.sheet.depth_in_kind.cast("string")
    )
    assert collect_sorted_rows(ingested_df.drop("workbook_id")) == collect_sorted_rows(
        expected_df
    )


def test_master_from_workbook_matches_master_from_sheet(spark, odd):
    expected = collect_sorted_rows(build_master(odd.sheet), *MASTER_COLUMNS)
    master_rows = collect_sorted_rows(build.workbook_master_build(spark, odd.data_dir))
    assert master_rows == [
        (workbook_id, *row) for workbook_id in (0, 1) for row in expected
    ]


def test_masters_resolve_chapter_names_per_workbook(warehouse, tmp_path):
    upload_rows = uploads(
        VALID_WORKBOOK, build_workbook_with_depth(2), build_workbook_with_depth(-1)
    )
    uploads_path = write_file(
        tmp_path / "uploads.parquet", WORKBOOK_SCHEMA, upload_rows
    )
    masters_df = build_workbook_masters(warehouse, uploads_path)
    assert collect_sorted_rows(masters_df, "workbook_id", "nombre_capitulo") == [
        (1, "Mind"),
        (2, None),
    ]
    rejected_df = warehouse.report("rejected_workbooks").read()
    assert collect_sorted_rows(rejected_df) == [(3, "bad_depth", "row 2", "same.xlsx")]
    profiles_df = warehouse.report("workbook_profiles").read().drop("file_name")
    assert collect_sorted_rows(profiles_df) == [(1, 1, 1, 1, 0), (2, 1, 1, 0, 0)]


def test_ingest_reads_directory_and_reports_unreadable_workbooks(warehouse, tmp_path):
    upload_dir = tmp_path / "up loads"
    os.makedirs(upload_dir / "north")
    files = {
        "a.xlsx": VALID_WORKBOOK,
        "north/Edición 2.XLSX": VALID_WORKBOOK,
        "notes.txt": b"x",
    }
    files |= {"b.xlsx": b"x", "é 50%.xlsx": b""}
    for name, content in files.items():
        (upload_dir / name).write_bytes(content)
    sheet_df = ingest_workbooks(warehouse, str(upload_dir))
    assert collect_sorted_rows(sheet_df, "code") == [("6A00",)] * 2 + [(None,)] * 2
    assert collect_sorted_rows(
        warehouse.report("skipped_workbooks").read(), "file_name", "problem"
    ) == [
        (f"file:{upload_dir / name}", "unreadable") for name in ("b.xlsx", "é 50%.xlsx")
    ]


def test_get_latest_valid_sheet_skips_all_newer_invalid_workbooks(spark):
    rows = uploads(
        VALID_WORKBOOK,
        VALID_WORKBOOK,
        VALID_WORKBOOK,
        *[build_workbook_with_depth(999)] * 20,
        day=lambda n: {1: 2, 3: 1}.get(n, n),
    )
    workbook_id, sheet_df = get_latest_valid_sheet(
        make_df(spark, WORKBOOK_SCHEMA, rows)
    )
    assert (workbook_id, sheet_df.count()) == (2, 2)
    with pytest.raises(
        InvalidDataError, match="same.xlsx is rejected as bad_depth: row 2"
    ):
        get_latest_valid_sheet(make_df(spark, WORKBOOK_SCHEMA, rows[3:]))


def test_sample_workbooks_are_audited_ingested_and_built_consistently(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    audit_rows = classification.workbook_audit(spark, data_dir).collect()
    ingested_counts_df = (
        build.workbook_ingest(spark, data_dir).groupBy("workbook_id").count()
    )
    master_counts_df = (
        build.workbook_master_build(spark, data_dir).groupBy("workbook_id").count()
    )
    assert dict(ingested_counts_df.collect()) == {
        w.workbook_id: w.n_rows for w in audit_rows if w.n_rows
    }
    assert dict(master_counts_df.collect()) == {
        w.workbook_id: w.n_codes for w in audit_rows if w.status == "ok" and w.n_codes
    }
