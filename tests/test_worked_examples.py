"""Edge-case tests for named queries, using small synthetic inputs and hand-computed results."""

import math
from datetime import date, timedelta

import pytest

from causebridge.queries.catalog import discover_queries
from causebridge.queries.inputs import CORRECTIONS, RECORDS, REVIEWS
from tests import awkward
from tests.support import correction, record, collect_sorted_rows

QUERIES = discover_queries()


@pytest.fixture
def answer(spark, tmp_path):
    """Return a query runner that uses the edge-case dictionary, edits and classification."""

    def run_query(name: str, records: list[dict], **tables: list[dict]) -> list[tuple]:
        awkward.write_tables(tmp_path, **{RECORDS: records}, **tables)
        return collect_sorted_rows(QUERIES[name](spark, str(tmp_path)))

    return run_query


def march_date(day: int, year: int = 2022) -> date:
    return date(year, 3, day)


def test_coverage_drop_of_exactly_ten_points_triggers_alert(answer):
    def make_month_records(
        month: int, mapped_count: int, unmapped_labels: list
    ) -> list[dict]:
        labels = ["Tos"] * mapped_count + unmapped_labels
        return [record(1, label, fecha=date(2022, month, 9)) for label in labels]

    records = (
        make_month_records(1, 3, [None] * 7)
        + make_month_records(4, 2, [*"bbaa", *[None] * 4])
        + make_month_records(5, 1, ["a"] * 8)
    )
    assert answer("coverage_drop_alerts", records) == [
        (1, date(2022, 4, 1), 10, 0.2, date(2022, 1, 1), 0.3, "A")
    ]


def test_reporting_gaps_include_only_days_between_clinical_records(answer):
    labels_by_day = {
        1: "?",
        2: "Tos",
        3: "Tos",
        4: "?",
        5: "Suma pulmón",
        7: "Gripe",
        9: "Tos",
        12: "?",
    }
    records = [
        record(1, label, fecha=march_date(day)) for day, label in labels_by_day.items()
    ]
    assert answer("reporting_gaps", records) == [
        (1, march_date(4), march_date(6), 3, 1),
        (1, march_date(8), march_date(8), 1, 0),
    ]


def test_max_subtotal_is_reconciled_against_deduplicated_lines(answer):
    lines = [
        ("Suma pulmón", 9),
        ("Total pulmón", 7),
        ("Tos", 3),
        ("Gripe", 4),
        ("Gripe", None),
    ]
    lines += [("Suma corazón", 2), ("Ictus", 2), ("?", 2)]
    records = [
        record(record_id, label, total=total)
        for record_id, (label, total) in enumerate(lines)
    ]
    assert answer("subtotal_reconciliation", records * 2) == [(1, "LUNG", 9, 7, 2, 1)]


def test_code_collisions_require_distinct_normalized_labels(answer):
    lines = [("Gripe", 3), (" - GRIPE", 1), ("Gripe común", 2), ("Tos", 5), ("tos", 5)]
    records = [
        record(record_id, label, total=total)
        for record_id, (label, total) in enumerate(lines)
    ]
    assert answer("form_code_collisions", records * 2) == [(1, "1E32", 2, 3, 6, 2)]


def test_wording_changeover_breaks_ties_by_smallest_key(answer):
    daily_labels = [
        (1, "Tos"),
        (5, "Tos seca"),
        (5, "Tos"),
        (6, "Tos seca"),
        (9, "Tos seca"),
        (10, "Tos"),
    ]
    records = [
        record(1, label, fecha=march_date(day))
        for day, label in [*daily_labels, (1, "Ictus")]
    ]
    assert answer("wording_changeover", records) == [
        (1, "CA00", march_date(1), march_date(5), "TOS", 2),
        (1, "CA00", march_date(6), march_date(9), "TOS SECA", 2),
        (1, "CA00", march_date(10), march_date(10), "TOS", 1),
    ]


def test_year_over_year_change_uses_matched_panel_and_visits_per_reported_day(answer):
    records = [
        record(1, "Tos", fecha=march_date(1, 2021), total=2),
        record(2, "Tos", total=12),
    ]
    records += [record(3, "?", fecha=march_date(9)), record(4, "Gripe", total=50)]
    records += [record(5, "Tos", establecimiento=2, total=70)]
    assert answer("comparable_year_change", records) == [
        (2022, "LUNG", 1, 2, 1, 12, 2, 3.0)
    ]


def test_series_break_bridge_reassigns_visits_when_cause_changes_chapter(answer):
    records = [
        record(1, "Gripe", total=3),
        record(2, "Tos", total=9),
        record(3, "Sin código"),
    ]
    assert answer("series_break_bridge", records) == [
        (2022, "01", 0, 3, 0, 3, None),
        (2022, "12", 12, 9, 3, 0, -0.25),
    ]


def test_baseline_fits_trend_and_seasonality_excluding_last_year(answer):
    def expected_visits(week: int) -> float:
        return 1e6 + 100 * week + 5e5 * math.sin(week * 2 * math.pi * 7 / 365.25)

    mondays = [date(2018, 12, 31) + timedelta(weeks=week) for week in range(365)]
    records = [
        record(1, "Tos", fecha=mondays[t], total=round(expected_visits(t)))
        for t in range(1, 313)
    ]
    result = answer(
        "seasonal_baseline", [*records, record(2, "Tos", fecha=mondays[313], total=7)]
    )
    assert [row[1:3] for row in result] == [
        (mondays[t], 7 * (t == 313)) for t in range(313, 365)
    ]
    assert [row[3] for row in result] == pytest.approx(
        [*map(expected_visits, range(313, 365))], abs=0.5
    )
    assert all(row[4] < 0.5 for row in result)


def test_visits_roll_up_through_blocks_to_chapters(answer):
    records = [
        record(1, "Infarto", total=4),
        record(2, "Ánimo", total=2),
        record(3, "Sin código"),
    ]
    assert [(row[1], *row[4:]) for row in answer("hierarchy_rollup", records)] == [
        (5, 2, 2),
        (7, 0, 4),
        (8, 0, 4),
        (9, 4, 4),
    ]


def test_as_of_curation_includes_edit_at_exact_arrival_time(answer):
    edited_at = awkward.TIMESTAMPS[5]
    arrival_times = [edited_at - timedelta(microseconds=1), edited_at]
    records = [
        record(record_id, "Tos", recibido_en=ts)
        for record_id, ts in enumerate(arrival_times)
    ]
    assert [row[3:] for row in answer("curate_as_of_arrival", records)] == [
        ("CA00", "Exacta", "BA41"),
        ("BA41", "Exacta", "BA41"),
    ]


def test_release_diff_reports_code_and_chapter_changes_and_ignores_indents(answer):
    assert [row[:3] for row in answer("release_diff", [])] == [
        ("1E32", "changed", "capitulo,es_hoja"),
        ("8B20", "removed", None),
        ("BA41", "removed", None),
        ("BA50", "added", None),
        ("BA51", "added", None),
    ]


def test_release_impact_maps_recoded_entry_to_smallest_successor_code(answer):
    assert answer("release_impact", [record(1, "Infarto")] * 2) == [
        ("1E32", "kept", "1E32", "01", "12", False, True, 0),
        ("8B20", "removed", None, "08", None, None, None, 0),
        ("BA41", "recoded", "BA50", "11", None, False, True, 2),
        ("CA00", "kept", "CA00", "12", "12", False, False, 0),
    ]


def test_release_validation_reports_each_defect_with_row_number(answer):
    rows_by_defect = {
        "bad_depth": (9, 10),
        "chapter_conflict": (7, 16),
        "no_chapter": (2, 10, 11, 13),
        "no_title": (11,),
        "odd_flag": (11, 14),
        "padded_code": (15,),
        "repeated_code": (11,),
    }
    expected = sorted(
        (row, defect) for defect, rows in rows_by_defect.items() for row in rows
    )
    assert [row[:2] for row in answer("release_validation", [])] == expected


def test_correction_impact_uses_only_latest_valid_correction_per_record(answer):
    records = [record(1, "Tos", total=3)] * 2 + [
        record(2, "Gripe", total=5),
        record(3, "Tos"),
    ]
    corrections = [correction(1, 1, "delete", 1), correction(3, 1, "delete", 2)]
    corrections += [
        correction(2, 1, "upsert", 1, glosa_causa="Gripe"),
        correction(4, 1, "hold", 3),
    ]
    assert answer("correction_impact", records, **{CORRECTIONS: corrections}) == [
        (march_date(1), "1E32", 1, 1, -4),
        (march_date(1), "CA00", 2, 0, -6),
    ]


def test_approx_frequent_unmapped_excludes_rare_keys(answer):
    labels = ["nuevo"] * 297 + ["otro"] * 3 + ["raro", "Tos", None]
    assert answer(
        "approx_frequent_unmapped", [record(1, label) for label in labels]
    ) == [
        (2022, "NUEVO", 297, 301),
        (2022, "OTRO", 3, 301),
    ]


def test_approx_quantiles_are_exact_for_small_groups(answer):
    records = [record(1, "Tos", total=total) for total in (*range(1, 101), -1, None)]
    assert answer("approx_visit_quantiles", records) == [
        ("CA00", None, 100, 50, 90, 99)
    ]


def test_review_sample_weights_rows_by_stratum_size(answer):
    result = answer(
        "review_sample", [record(record_id, "Tos") for record_id in range(50)] * 2
    )
    assert [(row[2], *row[5:]) for row in result] == [
        (draw, 50, 2.5) for draw in range(1, 21)
    ]


def test_codes_are_suggested_for_unmapped_keys_by_similarity(answer):
    records = [
        record(1, label) for label in ("Infrato", "infrato", "Gripe comun", "Tos", None)
    ]
    assert [
        row[:3] for row in answer("suggest_unmapped_codes", records, **{REVIEWS: []})
    ] == [
        ("GRIPE COMUN", 1, "1E32"),
        ("INFRATO", 2, "BA41"),
    ]
