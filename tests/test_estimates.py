"""Tests that validate sketches and samples against exact counts."""

import math
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from causebridge.operators import reviews, sketches
from causebridge.operators.curation import clinical_only, curate
from causebridge.queries.inputs import RECORDS
from causebridge.queries.labels import approx_label_cardinality
from causebridge.queries.quality import implausible_counts
from causebridge.schema import CODE, LABEL, RECORD_ID
from tests import awkward
from tests.support import plain_key, record, collect_sorted_rows


def generate_records(spark, num_rows, label_expr, total="1L"):
    return spark.range(num_rows, numPartitions=5).selectExpr(
        "id AS registro_id",
        f"{label_expr} AS glosa_causa",
        f"{total} AS total",
        "make_date(2020 + id % 2, 1, 1) AS fecha",
        "string(null) AS zona",
        "string(null) AS tipo_establecimiento",
    )


def test_cardinalities_cover_all_rollup_levels_and_null_groups(spark, odd):
    labels_by_group = defaultdict(list)
    for year, zone, label in collect_sorted_rows(
        odd.records, F.year("fecha"), "zona", LABEL
    ):
        for group in [("all", None, None), ("year", year, None), ("zone", year, zone)]:
            labels_by_group[group].append(label)
    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(approx_label_cardinality(spark, odd.data_dir))
    }
    assert actual.keys() == labels_by_group.keys()
    for group, labels in labels_by_group.items():
        exact = [
            len(set(values) - {None, ""}) for values in (labels, map(plain_key, labels))
        ]
        assert actual[group][0] == len(labels)
        assert actual[group][1:] == pytest.approx(exact, abs=2)


def test_sketches_merge_without_double_counting(spark):
    records = generate_records(spark, 60_000, "concat('a', id div 4, ' (', id, ')')")
    sketch_df = sketches.label_sketches(records)
    overall = (
        sketches.estimate_label_cardinality(sketch_df.union(sketch_df))
        .filter("level = 'all'")
        .first()
    )
    assert (overall.n_spellings, overall.n_keys) == pytest.approx(
        (60_000, 15_000), rel=0.05
    )


def test_finds_frequent_keys_in_long_tailed_data(spark, resolver):
    label_expr = """CASE WHEN id < 600 THEN 'just enough' WHEN id % 7 = 0 THEN 'common'
                    WHEN id > 59700 THEN 'too rare' ELSE concat('tail ', id) END"""
    records = generate_records(spark, 60_000, label_expr)
    exact = Counter(collect_sorted_rows(records, F.year("fecha"), F.upper(LABEL)))
    ignored = generate_records(spark, 3000, "array('Influenza', '', NULL)[int(id % 3)]")
    actual = collect_sorted_rows(
        sketches.find_frequent_unmapped_keys(records.union(ignored), resolver)
    )
    assert [row[:2] for row in actual] == sorted(
        key for key, n in exact.items() if n >= 300
    )
    for year, key, estimate, unmapped_count in actual:
        assert unmapped_count == 30_000
        assert abs(estimate - exact[year, key]) <= 0.005 * unmapped_count


def test_quantile_rank_error_is_within_half_a_percent(spark, odd):
    generated = generate_records(
        spark, 40_000, "'Tos'", total="pmod(xxhash64(id), 100000) - 10"
    )
    records = odd.records.unionByName(generated, allowMissingColumns=True)
    clinical = clinical_only(curate(records, odd.resolver)).filter("total >= 0")
    totals = defaultdict(list)
    for code, facility_type, total in collect_sorted_rows(
        clinical, CODE, "tipo_establecimiento", "total"
    ):
        totals[code, facility_type].append(total)
    actual = collect_sorted_rows(
        sketches.estimate_visit_quantiles(records, odd.resolver)
    )
    assert {row[:2]: row[2] for row in actual} == {
        key: len(group) for key, group in totals.items()
    }
    for code, facility_type, n, *estimates in actual:
        for q, estimate in zip(sketches.QUANTILES.values(), estimates):
            min_rank = max(1, math.floor((q - 0.005) * n))
            max_rank = math.ceil((q + 0.005) * n)
            assert estimate in totals[code, facility_type][min_rank - 1 : max_rank]


def test_outlier_detection_excludes_each_record_from_its_peer_group(spark, tmp_path):
    baseline = [record(0, "Gripe", total=n % 5) for n in range(500)]
    borderline = [record(1, "Gripe", total=41), record(2, "Gripe", total=40)]
    small_group = [
        record(7, "Gripe", total=n % 3, tipo_establecimiento="POST") for n in range(20)
    ]
    small_group += [record(8, "Gripe", total=999, tipo_establecimiento=" post ")]
    exempt = [record(3, "Gripe", total=None), record(4, "Suma pulmón", total=999)]
    exempt += [
        record(5, "Gripe", total=999, tipo_establecimiento="Lone"),
        record(6, "?", total=99),
    ]
    awkward.write_tables(
        tmp_path, **{RECORDS: baseline + borderline + small_group + exempt}
    )
    outliers = implausible_counts(spark, str(tmp_path))
    assert collect_sorted_rows(outliers, RECORD_ID, CODE, "total", "p99", "peers") == [
        (1, "1E32", 41, 4, 501),
        (8, "1E32", 999, 2, 20),
    ]


def test_sample_draws_distinct_units_per_stratum_regardless_of_row_order(odd):
    units_by_stratum = defaultdict(set)
    for row in collect_sorted_rows(
        curate(odd.records, odd.resolver), CODE, F.year("fecha"), RECORD_ID, LABEL
    ):
        units_by_stratum[row[:2]].add(row[2:])
    sample = collect_sorted_rows(reviews.review_sample(odd.records, odd.resolver))
    for stratum, units in units_by_stratum.items():
        stratum_sample = [row[2:] for row in sample if row[:2] == stratum]
        sample_size = min(20, len(units))
        assert [row[0] for row in stratum_sample] == list(range(1, sample_size + 1))
        assert len({row[1:3] for row in stratum_sample} & units) == sample_size
        assert {row[3:] for row in stratum_sample} == {
            (len(units), len(units) / sample_size)
        }
    assert (
        collect_sorted_rows(
            reviews.review_sample(odd.records.repartition(7), odd.resolver)
        )
        == sample
    )


def test_sample_is_not_biased_toward_low_ids_or_duplicates(spark, resolver):
    records = generate_records(spark, 20_000, "'Influenza'")
    with_duplicates = records.union(records.filter("registro_id < 10000"))
    sample = collect_sorted_rows(
        reviews.review_sample(with_duplicates, resolver, size=400), RECORD_ID
    )
    assert len(sample) == 800
    assert 0.44 < statistics.mean(record_id < 10_000 for (record_id,) in sample) < 0.56
