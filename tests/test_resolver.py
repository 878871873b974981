import pytest

from causebridge.errors import InvalidDataError, MissingInputError
from causebridge.operators.classification import build_master
from causebridge.operators.resolver import (
    build_resolver,
    validate_entries,
    validate_unique_keys,
    ignored_entries,
    profile_resolver,
    unresolved_codes,
)
from causebridge.schema import DICTIONARY_SCHEMA, RESOLVER_COLUMNS, SHEET_SCHEMA
from causebridge.sources.dictionary import bundled_dictionary, read_dictionary
from tests.support import entry, make_df, collect_sorted_rows, make_sheet_rows

ENTRIES = [
    entry(9, "- influenza (J09-J11)", "CA4Z"),
    entry(2, "Influenza", "1E32"),
    entry(3, "INFLUENZA", "1E32"),
    entry(4, "Total", "12", "LUNG", total=True, residual=True),
    entry(5, "Otras", "ND9Z", residual=True),
    entry(6, "Sin título", "BA00"),
    entry(7, None, "BA00"),
    entry(8, "(vacío)", "BA00"),
]


@pytest.fixture(scope="module")
def dictionary(spark):
    return make_df(spark, DICTIONARY_SCHEMA, ENTRIES)


@pytest.fixture(scope="module")
def master(spark):
    rows = [
        (None, "Infections", "chapter", "01"),
        ("1E32", "- Flu", "category", "01"),
        ("BA00",),
    ]
    return build_master(make_df(spark, SHEET_SCHEMA, make_sheet_rows(*rows)))


def test_bundled_dictionary_has_44_distinct_keys(spark, resolver):
    validate_entries(bundled_dictionary(spark))
    assert collect_sorted_rows(profile_resolver(resolver)) == [(44, 24, 15, 5, 2)]


def test_resolver_keeps_first_entry_per_key_and_uses_fallback_names(dictionary, master):
    resolver = build_resolver(dictionary, master)
    assert resolver.columns == [*RESOLVER_COLUMNS, "orden"]
    assert collect_sorted_rows(
        resolver, "glosa_norm", "codigo_tallo_cie11", *RESOLVER_COLUMNS[-4:]
    ) == [
        ("INFLUENZA", "1E32", "Exacta", "Alto", "Infections", "Flu"),
        ("OTRAS", "ND9Z", "Proxy", "Bajo", "-", "GROUP"),
        ("SIN TÍTULO", "BA00", "Exacta", "Bajo", "-", "GROUP"),
        ("TOTAL", "12", "Agregada", "Bajo", "-", "LUNG"),
    ]


def test_break_codes_are_configurable(dictionary):
    resolver = build_resolver(dictionary, break_codes=["ND9Z"])
    assert collect_sorted_rows(
        resolver.filter("riesgo_quiebre_serie = 'Alto'"), "glosa_norm"
    ) == [("OTRAS",)]


def test_ignored_entries_reports_duplicate_and_empty_keys(dictionary):
    assert collect_sorted_rows(
        ignored_entries(dictionary), "orden", "reason", "kept_orden", "conflicts"
    ) == [
        (3, "duplicate", 2, False),
        (7, "empty_key", None, None),
        (8, "empty_key", None, None),
        (9, "duplicate", 2, True),
    ]


def test_only_codes_absent_from_the_master_are_unresolved(dictionary, master):
    assert collect_sorted_rows(
        unresolved_codes(build_resolver(dictionary), master)
    ) == [("Otras", "ND9Z")]


@pytest.mark.parametrize("extra", [entry(2, "Otra", "BA00"), entry(20, "Otra", None)])
def test_rejects_incomplete_or_duplicate_entries(spark, extra):
    with pytest.raises(InvalidDataError, match=f"entry {extra['orden']} "):
        validate_entries(make_df(spark, DICTIONARY_SCHEMA, [*ENTRIES, extra]))


def test_rejects_duplicate_keys(resolver):
    validate_unique_keys(resolver)
    with pytest.raises(InvalidDataError, match="2 rows"):
        validate_unique_keys(resolver.union(resolver))


def test_csv_dictionary_is_read_by_header_and_preserves_leading_zeros(spark, tmp_path):
    path = tmp_path / "labels.csv"
    header = ",".join(reversed(DICTIONARY_SCHEMA.names))
    path.write_text(f'{header}\nfalse,True,B,A,06,"Ánimo, ""bajo""",1\n', "utf-8")
    assert collect_sorted_rows(read_dictionary(spark, str(path))) == [
        (1, 'Ánimo, "bajo"', "06", "A", "B", True, False)
    ]
    path.write_text("orden\n1\n")
    with pytest.raises(MissingInputError, match="glosa_original"):
        read_dictionary(spark, str(path))
