"""Test the skew-handling operators and the physical plans used for large tables."""

from itertools import accumulate
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from causebridge.operators import joins
from causebridge.operators.components import connected_components
from causebridge.operators.curation import curate
from causebridge.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    fits_broadcast,
    lookup_join,
)
from causebridge.operators.keys import SPELLING_COUNTS_SETTING
from causebridge.operators.ordering import top_per_group, with_running_totals
from causebridge.operators.screening import flag_duplicates
from causebridge.operators.skew import find_hot_keys, salted_join
from causebridge.queries import coverage, labels, series, visits
from tests.support import (
    sort_rows,
    utc_datetime,
    record,
    make_records_df,
    collect_sorted_rows,
    settings,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(("how", "nulls_match"), [("left", False), ("left_anti", True)])
def test_lookup_join_matches_plain_join(spark, any_route, how, nulls_match):
    facts = spark.range(90).selectExpr(
        "id", "if(id < 30, 1, if(id < 50, null, id)) AS k"
    )
    lookup = spark.range(70).selectExpr("nullif(id, 0) AS k", "-id AS v")
    join_condition = (
        facts.k.eqNullSafe(lookup.k) if nulls_match else facts.k == lookup.k
    )
    expected = facts.join(lookup, join_condition, how).drop(lookup.k)
    assert collect_sorted_rows(
        lookup_join(facts, lookup, ["k"], how, nulls_match=nulls_match)
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize("any_route", ["shuffle"], indirect=True)
@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_lookup_join_excludes_unmatched_facts_from_shuffle(spark, any_route, how):
    facts = spark.range(-1000, 1000).selectExpr("id", "nullif(id, 7) AS k")
    lookup = spark.range(-1000, 1000, 100).selectExpr("int(id) AS k")
    expected = collect_sorted_rows(facts.join(lookup, "k", how), "id", "k")
    with patch.object(joins, "find_hot_keys", wraps=find_hot_keys) as hot_keys_spy:
        assert collect_sorted_rows(lookup_join(facts, lookup, ["k"], how)) == expected
    assert hot_keys_spy.call_args.args[0].count() == 20
    with patch.object(joins, "_SIEVE_WORDS", 1):
        assert collect_sorted_rows(lookup_join(facts, lookup, ["k"], how)) == expected


@pytest.mark.parametrize("any_route", ["hot keys"], indirect=True)
def test_salted_join_splits_hot_key_and_matches_plain_join(spark, any_route):
    facts = spark.range(0, 90, 1, 9).selectExpr(
        "id", "if(id % 2 = 0, 1, nullif(id, 7)) AS k"
    )
    lookup = spark.range(70).selectExpr("id div 2 AS k", "-id AS v")
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        joined = salted_join(facts, lookup, ["k"], "left")
        assert collect_sorted_rows(joined) == collect_sorted_rows(
            facts.join(lookup, "k", "left")
        )
        assert (
            len(
                {
                    partition
                    for k, partition in collect_sorted_rows(
                        joined, "k", F.spark_partition_id()
                    )
                    if k == 1
                }
            )
            > 1
        )


def test_split_isolates_only_hot_key_rows(spark):
    df = spark.range(900_000).selectExpr("if(id % 3 = 0, -1, id) AS k")
    hot_rows, other_rows = find_hot_keys(df, ["k"]).split(df, ["k"])
    assert collect_sorted_rows(hot_rows.groupBy("k").count()) == [(-1, 300_000)]
    assert other_rows.count() == 600_000
    assert find_hot_keys(other_rows, ["k"]) is None


def test_broadcast_size_estimate_includes_string_bytes(spark):
    with settings(spark, {BROADCAST_LIMIT_SETTING: 1000}):
        assert fits_broadcast(spark.range(2).selectExpr("repeat('x', 400)"))
        assert not fits_broadcast(spark.range(2).selectExpr("repeat('x', 600)"))


def test_flags_all_but_one_earliest_duplicate_of_hot_key(spark, any_route):
    duplicates = [
        record(1, None, recibido_en=utc_datetime(2022, 1, 1 + n % 3)) for n in range(60)
    ]
    flagged = flag_duplicates(
        make_records_df(spark, [*duplicates, record(1, "Other"), record(2)])
    )
    counts = (
        flagged.filter("glosa_causa IS NULL")
        .groupBy(F.day("recibido_en"), "is_repeat")
        .count()
    )
    assert collect_sorted_rows(counts) == [
        (1, False, 1),
        (1, True, 19),
        (2, True, 20),
        (3, True, 20),
    ]
    assert (
        collect_sorted_rows(flagged.filter("glosa_causa IS NOT NULL"), "is_repeat")
        == [(False,)] * 2
    )


def test_running_totals_carry_across_partitions(spark):
    df = spark.range(500).selectExpr("id", "id * 37 % 11 AS n")
    ordered = sorted(df.collect(), key=lambda row: (-row["n"], row["id"]))
    expected = zip(
        (row["id"] for row in ordered), accumulate(row["n"] for row in ordered)
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        totals = with_running_totals(df, [F.desc("n"), "id"], {"so_far": F.col("n")})
        assert collect_sorted_rows(totals, "id", "so_far") == sort_rows(expected)


def test_connected_components_merges_chains_and_stars_across_batches(spark):
    rng = Random(0)
    nodes = rng.sample(range(-(10**12), 10**12), 900)
    chain = nodes[:600]
    star = nodes[600:898]
    pair = nodes[898:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        tuple(pair),
        tuple(pair),
    ]
    rng.shuffle(edges)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1}):
        components = connected_components(
            spark.createDataFrame(edges, "a long, b long")
        )
    groups = components.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert collect_sorted_rows(groups, "nodes") == sort_rows(
        [sorted(group)] for group in (chain, star, pair)
    )


def test_curation_avoids_record_shuffles_and_python_udfs(odd, plan_of):
    plan = plan_of(curate(odd.records, odd.named_resolver))
    exchanges = [node for node in plan.split("\n\n") if ") Exchange" in node]
    assert "BroadcastHashJoin" in plan
    assert not [node for node in exchanges if "registro_id" in node]
    assert not [name for name in ("SortMergeJoin", "Python", "Arrow") if name in plan]


def test_coverage_scans_one_column_once(spark, odd, plan_of):
    plan = plan_of(coverage.coverage_by_precision(spark, odd.data_dir))
    assert plan.count("emergency_records") == 1
    assert "ReadSchema: struct<glosa_causa:string>" in plan


def test_precomputed_spelling_counts_avoid_a_scan_without_changing_results(
    spark, odd, plan_of, tmp_path
):
    counts = labels.normalize_label(spark, odd.data_dir).withColumn(
        "glosa_norm", F.lit("STALE")
    )
    counts.union(counts).write.parquet(path := str(tmp_path / "counts"))
    with settings(spark, {SPELLING_COUNTS_SETTING: path}):
        extract = visits.clinical_only(spark, odd.data_dir)
    assert plan_of(extract).count("emergency_records") == 1
    assert collect_sorted_rows(extract) == collect_sorted_rows(
        visits.clinical_only(spark, odd.data_dir)
    )


def test_study_period_filter_is_pushed_down(spark, odd, plan_of):
    plan = plan_of(series.weekly_group_series(spark, odd.data_dir))
    assert (
        "GreaterThanOrEqual(fecha,2019-01-01), LessThanOrEqual(fecha,2025-12-31)"
        in plan
    )


@pytest.mark.parametrize(
    "query", [coverage.coverage_drop_alerts, series.operational_activity]
)
def test_null_filters_are_pushed_down(spark, odd, plan_of, query):
    assert "IsNotNull(establecimiento), IsNotNull(fecha)" in plan_of(
        query(spark, odd.data_dir)
    )


def test_top_per_group_applies_partial_limit_before_shuffle(odd, plan_of):
    plan = plan_of(top_per_group(odd.records, ["zona"], ["registro_id"], 3, "place"))
    assert "row_number(), 3, Partial" in plan
