import pytest

from causebridge.errors import MissingInputError
from causebridge.operators import keys
from causebridge.operators.coverage import coverage, coverage_by_precision
from causebridge.operators.curation import clinical_only, curate
from causebridge.operators.quality import subtotal_mismatches
from causebridge.operators.series import build_series_by_break_risk
from causebridge.operators.tabulations import collapse_by_code
from causebridge.schema import CODE, LABEL, RECORD_SCHEMA
from tests.support import (
    sort_rows,
    plain_key,
    record,
    make_records_from_labels,
    make_records_df,
    collect_sorted_rows,
    write_file,
)

EXPECTED_CODES = {
    "SECCIÓN 1. TOTAL ATENCIONES DE URGENCIA": "OP00",
    "- Causas sistema circulatorio (I00-I99)": "11",
    "COVID 19 Sospechoso": "RA01.1",
    " - COVID-19, VIRUS NO IDENTIFICADO U07.2": "RA01.1",
    "Otra causa respiratoria": "CA4Z",
    "Neumonia": None,
    "J12 Neumonía": None,
    None: None,
}


@pytest.fixture(scope="module")
def records(spark):
    return make_records_from_labels(spark, EXPECTED_CODES)


def test_maps_labels_to_codes(records, resolver):
    assert collect_sorted_rows(curate(records, resolver), LABEL, CODE) == sort_rows(
        EXPECTED_CODES.items()
    )


def test_records_are_not_dropped_duplicated_or_modified(odd, any_route):
    assert collect_sorted_rows(
        curate(odd.records, odd.resolver), *odd.records.columns
    ) == collect_sorted_rows(odd.records)


@pytest.mark.parametrize("cache_size", [0, 3, 30_000])
def test_spelling_cache_does_not_change_keys(odd, monkeypatch, cache_size):
    monkeypatch.setattr(keys, "MAX_COMMON_SPELLINGS", cache_size)
    expected = [
        (label, plain_key(label))
        for (label,) in collect_sorted_rows(odd.records, LABEL)
    ]
    assert (
        collect_sorted_rows(keys.with_cached_key(odd.records), LABEL, "glosa_norm")
        == expected
    )


def test_cache_from_file_subset_yields_correct_keys_for_all_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keys, "FILES_TO_FILL_CACHE", 2)
    for name in "abcdef":
        write_file(tmp_path / f"{name} 1.parquet", RECORD_SCHEMA, [record(1, name)] * 2)
    records = spark.read.parquet(str(tmp_path)).filter("total > 0").select(LABEL)
    assert (
        set()
        < set(collect_sorted_rows(keys.common_spellings(records)))
        < set(zip("abcdef", "ABCDEF"))
    )
    for df in (records, records.union(records), records.distinct()):
        assert set(collect_sorted_rows(keys.with_cached_key(df))) == set(
            zip("abcdef", "ABCDEF")
        )


def test_preserves_extra_columns_and_suffixes_name_collisions(spark, resolver):
    columns = ["Glosa.Causa", "ES_TOTAL", "es_total_right", "glosa_norm", "a`b"]
    records = spark.createDataFrame([("Influenza", "x", "y", "z", [1])], columns)
    curated = curate(records, resolver, "Glosa.Causa").first()
    assert curated[:5] == ("Influenza", "x", "y", "z", [1])
    assert (curated[CODE], curated["es_total_right_right"]) == ("1E32", False)


def test_missing_label_column_raises(records, resolver):
    with pytest.raises(MissingInputError, match="causa"):
        curate(records, resolver, "causa")


def test_coverage_counts_administrative_rows_as_mapped(records, resolver):
    curated = curate(records, resolver)
    assert collect_sorted_rows(coverage(curated)) == [(8, 5, 3, 5 / 8)]
    assert collect_sorted_rows(coverage_by_precision(curated)) == [
        ("Agregada", 2, 2 / 8),
        ("Exacta", 2, 2 / 8),
        ("Proxy", 1, 1 / 8),
        (None, 3, 3 / 8),
    ]


def test_coverage_of_empty_input_returns_one_row_with_null_ratio(spark, resolver):
    assert collect_sorted_rows(
        coverage(curate(make_records_df(spark, []), resolver))
    ) == [(0, 0, 0, None)]


def test_clinical_only_excludes_subtotals_by_default(records, resolver):
    curated = curate(records, resolver)
    assert collect_sorted_rows(clinical_only(curated), CODE) == [
        ("CA4Z",),
        ("RA01.1",),
        ("RA01.1",),
    ]
    assert clinical_only(curated, keep_subtotals=True).count() == 4


def test_aggregates_label_variants_by_code(records, resolver):
    assert ("RA01.1", 2, 2, 2, 2) in collect_sorted_rows(
        collapse_by_code(records, resolver)
    )


def test_series_supports_custom_period_grouping_and_measure(spark, resolver):
    rows = [record(1, "Influenza", zona="N", edad_0=3), record(2, "IRA Alta", zona="N")]
    series = build_series_by_break_risk(
        make_records_df(spark, rows), resolver, "zona", [CODE], "edad_0"
    )
    assert collect_sorted_rows(series) == [
        ("N", "1E32", "Alto", 1, 3),
        ("N", "CA00", "Bajo", 1, 0),
    ]


@pytest.mark.parametrize("report", [collapse_by_code, subtotal_mismatches])
def test_reports_match_on_raw_and_curated_records(odd, report):
    curated = curate(odd.records, odd.named_resolver)
    assert collect_sorted_rows(report(curated, odd.resolver)) == collect_sorted_rows(
        report(odd.records, odd.resolver)
    )
