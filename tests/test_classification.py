from random import Random

import pytest

from causebridge.errors import InvalidDataError
from causebridge.operators import classification, hierarchy
from causebridge.schema import MASTER_COLUMNS, SHEET_SCHEMA
from tests.support import make_df, sort_rows, collect_sorted_rows, make_sheet_rows

SHEET = [
    (None, "Circulatory", "chapter", "11", 1, "False", "False"),
    (None, "Circulatory", "chapter", "11", 1, "False", "False"),
    (None, "- Mental", "chapter", "06", 1, "False", "False"),
    (None, "- Ischaemic", "block", "11", 1, "False", "False"),
    ("  ", "- Blank", "category", "11", 999, "True", "False"),
    ("BA41", "- - Infarction", "category", "11", 1, "False", "False"),
    ("6A6Z", "- - Mood - other", "category", "06", 2, "TRUE", "true"),
    (" X1 ", "Padded", "category", "99", 200, "untrue", "1"),
    ("X2", "Orphan", "category", None, None, None, None),
]
AMBIGUOUS = [
    *SHEET,
    (None, "Heart", "chapter", "11"),
    ("BA41", "Again", "category", "11"),
]


def make_sheet_df(spark, rows):
    return make_df(spark, SHEET_SCHEMA, make_sheet_rows(*rows))


def test_master_keeps_coded_rows_with_clean_titles(spark):
    master = classification.build_master(make_sheet_df(spark, SHEET))
    assert collect_sorted_rows(master, *MASTER_COLUMNS[:7]) == [
        (" X1 ", "Padded", "99", None, 200, True, False),
        ("6A6Z", "Mood - other", "06", "- Mental", 2, True, True),
        ("BA41", "Infarction", "11", "Circulatory", 1, False, False),
        ("X2", "Orphan", None, None, None, None, None),
    ]
    assert collect_sorted_rows(classification.profile_master(master)) == [(4, 4, 2, 1)]


def test_empty_master_profile_has_zero_counts(spark):
    master = classification.build_master(make_sheet_df(spark, []))
    assert collect_sorted_rows(classification.profile_master(master)) == [(0, 0, 0, 0)]


def test_ambiguities_are_reported_and_cause_no_join_fanout(spark):
    sheet = make_sheet_df(spark, AMBIGUOUS)
    assert collect_sorted_rows(classification.sheet_ambiguities(sheet)) == [
        ("chapter_conflict", "11", 2, 2),
        ("repeated_code", "BA41", 2, 7),
    ]
    master = classification.build_master(sheet).filter("codigo_tallo = 'BA41'")
    assert collect_sorted_rows(master, "nombre_capitulo") == [("Circulatory",)] * 2
    assert collect_sorted_rows(
        classification.deduplicate_codes(master), "descripcion"
    ) == [("Infarction",)]


@pytest.mark.parametrize("depth", [-1, 256, 70_000])
def test_invalid_depth_fails_only_on_coded_rows(spark, depth):
    classification.validate_depths(
        make_sheet_df(spark, [*SHEET, (None, "x", "block", "11", depth)])
    )
    with pytest.raises(InvalidDataError, match="first row 11"):
        classification.validate_depths(
            make_sheet_df(spark, [*SHEET, ("A", "x", "block", "11", depth)])
        )


@pytest.mark.parametrize("rows_per_page", [1, 7, 4096])
def test_ancestors_match_naive_backward_scan(spark, rows_per_page):
    rng = Random(rows_per_page)
    row_numbers = sorted(rng.sample(range(-20, 600), 200))
    indents = {
        row_no: rng.choice([None, 0, 1, 2, 2, 3, 3, 4, 4, 9]) for row_no in row_numbers
    }
    rows = [
        {"row_no": row_no, "title": None if indent is None else "- " * indent + "a-b"}
        for row_no, indent in indents.items()
    ]
    titled_row_numbers = [
        row_no for row_no in row_numbers if indents[row_no] is not None
    ]
    expected = []
    for i, row_no in enumerate(titled_row_numbers):
        level, distance = indents[row_no], 0
        for prev_row_no in reversed(titled_row_numbers[:i]):
            if indents[prev_row_no] < level:
                level = indents[prev_row_no]
                distance = distance + 1
                expected.append((row_no, prev_row_no, distance))
    ancestors = hierarchy.get_ancestors(
        make_df(spark, SHEET_SCHEMA, rows), rows_per_page
    )
    assert collect_sorted_rows(
        ancestors, "row_no", "ancestor_row_no", "distance"
    ) == sort_rows(expected)
