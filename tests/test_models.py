"""The learnt results, against held-out data and against data made up with a known answer."""

from datetime import date
from itertools import product
from random import Random
from statistics import mean, median
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from causebridge.operators import form_structure, peers
from causebridge.operators.classifier import predict_codes, train_model
from causebridge.operators.form_structure import infer_form_structure
from causebridge.operators.outliers import detect_coding_outliers
from causebridge.operators.reviews import compute_coder_agreement
from causebridge.operators.trends import detect_series_breaks
from causebridge.plans.suggestions import evaluate_model, suggest_codes
from causebridge.queries.inputs import REVIEWS, InputTables
from causebridge.queries.quality import form_structure_inference
from causebridge.queries.suggestions import HOLDOUT_START, label_code_classifier
from causebridge.queries.visits import facility_mix_clusters, peer_coding_outliers
from causebridge.schema import CODE, KEY, LABEL
from causebridge.sources.scratch import materialize
from tests import awkward
from tests.support import (
    add_typos,
    plain_key,
    record,
    make_records_from_labels,
    make_records_df,
    collect_sorted_rows,
)


def test_the_label_model_is_accurate_on_later_reviews(spark, data_root, warehouse):
    predictions = label_code_classifier(
        spark, str(data_root / "sf0.01"), warehouse.root
    ).collect()
    hits = [
        row.predicted_code == row.codigo_asignado
        for row in predictions
        if row.codigo_asignado
    ]
    assert len(hits) >= 100
    assert mean(hits) >= 0.9
    reported = warehouse.report("model_accuracy").read().first()
    assert tuple(reported) == pytest.approx((len(hits), mean(hits)))


def test_held_out_reviews_do_not_influence_the_model(odd, warehouse):
    reviews = odd.read(REVIEWS)
    assigned = F.when(F.col("revisado_en") < HOLDOUT_START, F.col("codigo_asignado"))
    tampered = reviews.withColumn(
        "codigo_asignado", assigned.otherwise("LEAK")
    ).repartition(3)
    first, second = (
        collect_sorted_rows(
            evaluate_model(warehouse, odd.resolver, df, HOLDOUT_START).drop(
                "codigo_asignado"
            )
        )
        for df in (reviews, tampered)
    )
    later = [
        row for row in awkward.tables()[REVIEWS] if row["revisado_en"] >= HOLDOUT_START
    ]
    usable = {row["revision_id"] for row in later if plain_key(row["glosa_causa"])}
    assert first == second
    assert [row[0] for row in first] == sorted(usable)


def test_slips_get_their_code_with_more_confidence_than_strangers(
    spark, odd, resolver, warehouse
):
    random = Random(5)
    codes = dict(collect_sorted_rows(resolver, KEY, CODE))
    slips = {
        plain_key(add_typos(random, key, n)): codes[key]
        for key in codes
        for n in (1, 2, 2, 2)
    }
    slips = {key: code for key, code in slips.items() if key not in codes}
    strangers = [
        "MORDEDURA DE PERRO EN LA MANO",
        "CONTROL DE EMBARAZO",
        "\N{AMBULANCE}",
    ]
    records = make_records_from_labels(
        spark, [*slips, *strangers, None, "", "Influenza"]
    )
    suggestions = suggest_codes(
        warehouse, records, resolver, odd.read(REVIEWS).filter("false")
    )
    found = {row[KEY]: row for row in suggestions.collect()}

    assert found.keys() == {*slips, *strangers}
    assert all(row.suggested_code in codes.values() for row in found.values())
    assert all(0 <= row.confidence <= 1 for row in found.values())
    assert mean(found[key].suggested_code == code for key, code in slips.items()) >= 0.9
    usual_confidence = mean(found[key].confidence for key in slips)
    assert all(found[key].confidence < usual_confidence / 2 for key in strangers)


def test_a_label_reviewed_endlessly_does_not_crowd_out_its_code(
    spark, resolver, warehouse
):
    reviews = spark.range(20_000).selectExpr(
        "id AS revision_id", "'Pulmones' AS glosa_causa", "'BA41' AS codigo_asignado"
    )
    records = make_records_from_labels(spark, ["Infarto agudo miocadrio", "Pulmonez"])
    suggestions = suggest_codes(warehouse, records, resolver, reviews)
    assert collect_sorted_rows(suggestions, "suggested_code") == [("BA41",)] * 2


def test_a_wording_keeps_its_code_beside_thousands_of_spellings_of_another(
    spark, resolver
):
    random = Random(3)
    wording = "COVID-19, virus identificado"
    spellings = set()
    while len(spellings) < 5000:
        spellings.add(add_typos(random, wording, 2))
    rows = [(number, label, "RA01.0") for number, label in enumerate(sorted(spellings))]
    reviews = spark.createDataFrame(
        rows, ["revision_id", "glosa_causa", "codigo_asignado"]
    )
    keys = spark.createDataFrame(
        [("COVID 19 CONFIRMADO",), ("COVID 19 CONFIRMDO",)], [KEY]
    )
    predictions = predict_codes(keys, materialize(train_model(resolver, reviews)))
    assert collect_sorted_rows(predictions, "predicted_code") == [("RA01.0",)] * 2


def test_no_coder_establishes_their_own_verdict(spark):
    votes = [(1, "A"), (1, "A"), (1, "A"), (2, "B"), (3, "B"), (4, None), (None, "B")]
    rows = [(number, coder, "Tos", code) for number, (coder, code) in enumerate(votes)]
    reviews = spark.createDataFrame(
        rows, ["revision_id", "revisor_id", LABEL, "codigo_asignado"]
    )
    assert collect_sorted_rows(compute_coder_agreement(reviews.union(reviews))) == [
        (1, 3, 0, 3, 0.0),
        (2, 1, 0, 0, None),
        (3, 1, 0, 0, None),
        (4, 1, 1, 0, None),
        (None, 1, 0, 1, 1.0),
    ]


def run_clustering(spark, points, **options):
    rows = [(number, 1, point) for number, point in enumerate(points.tolist())]
    mixes = spark.createDataFrame(
        rows, "establecimiento long, visits long, mix array<double>"
    )
    found = collect_sorted_rows(peers.cluster_case_mixes(mixes, **options))
    return np.array([row[2] for row in found]), np.array([row[3] for row in found])


def squared_error(points, labels):
    return sum(
        np.var(points[labels == n], axis=0).sum() * sum(labels == n)
        for n in set(labels)
    )


def assert_converged(points, labels, distances):
    numbers = list(dict.fromkeys(labels))
    means = np.array([points[labels == number].mean(axis=0) for number in numbers])
    to_means = np.linalg.norm(points[:, None] - means, axis=2)
    assert numbers == list(range(1, len(numbers) + 1))
    assert distances == pytest.approx(
        to_means[np.arange(len(points)), labels - 1], abs=1e-9
    )
    assert (distances <= to_means.min(axis=1) + 0.001).all()


def test_clusters_are_as_good_as_the_best_of_all_divisions(spark):
    points = np.random.default_rng(1).dirichlet(np.ones(4), 8)
    labels, distances = run_clustering(spark, points, k=3)
    best = min(
        squared_error(points, np.array(split)) for split in product(range(3), repeat=8)
    )
    assert_converged(points, labels, distances)
    assert squared_error(points, labels) == pytest.approx(best)


def test_rare_outlying_groups_are_found_among_ten_thousand_mixes(spark):
    truth = np.repeat(np.arange(5), [8000, 2000, 3, 2, 1])
    points = np.eye(5)[truth] + np.random.default_rng(2).normal(
        0, 0.002, (len(truth), 5)
    )
    labels, distances = run_clustering(spark, points)
    assert_converged(points, labels, distances)
    assert (labels == truth + 1).all()


def test_there_are_no_more_clusters_than_distinct_mixes(spark):
    labels, distances = run_clustering(
        spark, np.array([[0.0, 1.0], [1.0, 0.0], [0.0, 1.0]])
    )
    assert (labels.tolist(), distances.tolist()) == ([1, 2, 1], [0, 0, 0])
    assert len(run_clustering(spark, np.empty((0, 2)))[0]) == 0


def test_a_mix_counts_only_positive_clinical_visits(spark, resolver):
    rows = [record(total=3), record(total=-1), record(establecimiento=None)]
    rows += [record(2, "Diarrea aguda"), record(3, "Total demanda"), record(4, "Tos")]
    mixes = peers.compute_case_mixes(make_records_df(spark, rows), resolver)
    assert collect_sorted_rows(mixes) == [(1, 4, [0, 0.25, 0, 0.75, 0, 0])]


def test_outliers_are_judged_by_the_exact_median_and_spread_of_the_others(
    spark, resolver
):
    random = Random(4)
    members = {1: range(1), 2: range(1, 3), 3: range(3, 10), 4: range(10, 18)}
    misses = {facility: random.randrange(4) for facility in range(18)} | {5: 90}
    rows = [
        record(1, label, establecimiento=facility)
        for facility, count in misses.items()
        for label in ["Influenza"] * 10 + [None] * count
    ]
    pairs = [
        (facility, number) for number, group in members.items() for facility in group
    ]
    clusters = spark.createDataFrame(pairs, "establecimiento long, cluster_no int")
    found = sorted(
        detect_coding_outliers(
            make_records_df(spark, rows), resolver, clusters
        ).collect()
    )
    for facility, number in pairs[1:]:
        others = [
            misses[n] / (misses[n] + 10) for n in members[number] if n != facility
        ]
        spread = median(abs(share - median(others)) for share in others)
        row = found[facility]
        assert (row.peers, row.peer_unmapped, row.unmapped_spread) == pytest.approx(
            (len(others), median(others), spread)
        )
    assert found[0][2] == 0 and found[0][6:] == (None,) * 6
    assert found[5].unmapped_outlier and not found[5].residual_outlier


def test_the_sample_facilities_are_clustered_and_compared(spark, data_root):
    folder = str(data_root / "sf0.01")
    clusters = collect_sorted_rows(
        facility_mix_clusters(spark, folder), "establecimiento", "cluster_no"
    )
    assert list(dict.fromkeys(number for _, number in clusters)) == [1, 2, 3, 4, 5]
    assert (
        collect_sorted_rows(
            peer_coding_outliers(spark, folder), "establecimiento", "cluster_no"
        )
        == clusters
    )


@pytest.mark.parametrize(
    ("counts", "month"),
    [([1] * 8 + [9] * 9, 9), ([7] * 17, 7), ([1] * 5 + [9] * 6, None)],
)
def test_a_break_is_the_best_or_else_the_earliest_split(spark, resolver, counts, month):
    days = [date(2020 + n // 12, n % 12 + 1, 5) for n in range(len(counts))]
    rows = [record(fecha=day, total=count) for day, count in zip(days, counts)]
    rows += [record(2, "IRA Alta", fecha=day, total=3) for day in days]
    found = collect_sorted_rows(
        detect_series_breaks(make_records_df(spark, rows), resolver), "break_month"
    )
    assert found == ([(date(2020, month, 1),)] * 2 if month else [])


@pytest.mark.parametrize("any_route", ["broadcast", "hot keys"], indirect=True)
def test_subtotals_and_their_parts_are_recovered_from_noisy_forms(spark, any_route):
    random, rows = Random(6), []
    for form in range(600):
        counts = {
            line: random.randrange(6) for line in ("A", "B", "C", "X", "Y", "DESK")
        }
        counts["FIRST" if form % 3 else "FIRST, OLD"] = (
            counts["A"] + counts["B"] + counts["C"]
        )
        counts["SECOND"] = counts["X"] + counts["Y"]
        for line, count in counts.items():
            label = (
                line
                if random.random() > 0.03
                else random.choice([None, f"slip {len(rows)}"])
            )
            total = count if random.random() > 0.01 else random.choice([None, -1, 999])
            rows += [record(len(rows), label, formulario_id=form, total=total)] * (
                1 + form % 2
            )
    found = infer_form_structure(make_records_df(spark, rows))
    assert set(
        collect_sorted_rows(found.filter("NOT judged"), "forms", "es_total")
    ) == {(1, None)}
    assert collect_sorted_rows(
        found.filter("judged"), KEY, "es_total", "grupo", "part_of"
    ) == [
        *(
            (line, False, "FIRST", whole)
            for line in "ABC"
            for whole in ("FIRST", "FIRST, OLD")
        ),
        ("DESK", False, None, None),
        ("FIRST", True, "FIRST", None),
        ("FIRST, OLD", True, "FIRST", None),
        ("SECOND", True, "SECOND", None),
        *((line, False, "SECOND", "SECOND") for line in "XY"),
    ]


def test_a_rare_form_is_learnt_among_many_forms_and_thousands_of_lines(spark):
    kind = "CASE WHEN id < 60 THEN 'new' WHEN id < 20060 THEN 'old' ELSE string(id % 700) END"
    counts = ["1 + pmod(hash(id), 9) AS a", "1 + pmod(hash(-id), 9) AS b"]
    forms = spark.range(20_060 + 700 * 15).selectExpr(
        "id AS formulario_id", f"{kind} k", *counts
    )
    lines = "stack(3, 'a ' || k, a, 'b ' || k, b, 'sum ' || k, a + b) AS (glosa_causa, total)"
    found = collect_sorted_rows(
        infer_form_structure(forms.selectExpr("formulario_id", lines)), KEY, "part_of"
    )
    assert len(found) == 3 * 702
    assert {("A NEW", "SUM NEW"), ("B NEW", "SUM NEW"), ("SUM NEW", None)} <= set(found)
    assert all(
        whole == f"SUM {key[2:]}" for key, whole in found if not key.startswith("SUM")
    )


def test_a_new_line_is_learnt_under_a_subtotal_that_many_other_forms_share(spark):
    forms = spark.range(100_060).selectExpr(
        "id AS formulario_id",
        "1 + pmod(hash(id), 9) AS a",
        "1 + pmod(hash(-id), 9) AS b",
        "if(id < 60, 1 + id % 9, 0) AS c",
    )
    lines = "stack(4, 'a', a + 0L, 'b', b + 0L, 'new', c, 'sum', a + b + c) (glosa_causa, total)"
    found = infer_form_structure(forms.selectExpr("formulario_id", lines))
    assert collect_sorted_rows(
        found, KEY, "forms", "grupo", "part_of", "agreement"
    ) == [
        ("A", 100_060, "SUM", "SUM", 1),
        ("B", 100_060, "SUM", "SUM", 1),
        ("NEW", 60, "SUM", "SUM", 1),
        ("SUM", 100_060, "SUM", None, None),
    ]


def test_a_form_id_that_holds_every_line_counts_without_being_paired(spark):
    kinds = 400
    placeholder = f"id < {kinds}"
    forms = spark.range(kinds * 16).selectExpr(
        f"if({placeholder}, 0, id) AS formulario_id",
        f"id % {kinds} AS k",
        "1 + pmod(hash(id), 9) AS a",
        "1 + pmod(hash(-id), 9) AS b",
        f"if({placeholder} AND id % 2 = 1, 3, 0) AS slip",
    )
    lines = "stack(3, 'a ' || k, a, 'b ' || k, b, 'sum ' || k, a + b + slip) (glosa_causa, total)"
    with patch.object(
        form_structure, "_meetings", wraps=form_structure._meetings
    ) as pairing:
        found = infer_form_structure(forms.selectExpr("formulario_id", lines))
    assert pairing.call_args.args[0].filter("formulario_id = 0").isEmpty()
    assert set(
        collect_sorted_rows(found.filter("NOT es_total"), KEY, "part_of", "agreement")
    ) == {
        (f"{part} {kind}", f"SUM {kind}", 15 / 16 if kind % 2 else 1)
        for kind in range(kinds)
        for part in "AB"
    }


def make_forms_with_subtotal(spark):
    counts = "transform(sequence(0, 11), n -> pmod(hash(id, n), 9)) AS counts"
    lines = "posexplode(array_append(counts, aggregate(counts, 0, (a, b) -> a + b))) AS (n, total)"
    cells = (
        spark.range(400)
        .selectExpr("id", counts)
        .selectExpr("id AS formulario_id", lines)
    )
    return cells.withColumn(LABEL, F.expr("if(n = 12, 'sum', 'line ' || n)"))


def test_what_is_stored_grows_with_the_lines_and_not_with_their_meetings(spark):
    def cells_in(table):
        lists = [
            F.size(name) for name, kind in table.dtypes if kind.startswith("array")
        ]
        return table.agg(F.sum(sum(lists, F.lit(1)))).first()[0] or 0

    records = make_forms_with_subtotal(spark)
    with patch.object(form_structure, "materialize", wraps=materialize) as storing:
        infer_form_structure(records)
    assert (
        max(cells_in(call.args[0]) for call in storing.call_args_list)
        <= 1.1 * records.count()
    )


def test_small_blocks_and_sparse_products_give_the_whole_structure(spark):
    with patch.multiple(form_structure, _BLOCK_MEETINGS=10_000, _DENSE_PARTS=4):
        found = infer_form_structure(make_forms_with_subtotal(spark))
    assert collect_sorted_rows(found, KEY, "part_of", "agreement") == [
        *sorted((f"LINE {n}", "SUM", 1) for n in range(12)),
        ("SUM", None, None),
    ]


def test_the_learnt_structure_agrees_with_the_dictionary_it_never_saw(spark, data_root):
    inputs = InputTables(spark, str(data_root / "sf0.01"))
    truth = {
        row[KEY]: row for row in inputs.resolver.filter(f"{CODE} <> 'OP00'").collect()
    }
    learnt = form_structure_inference(spark, inputs.data_dir).filter("judged")
    found = [row for row in learnt.collect() if row[KEY] in truth]
    flags = {row[KEY]: row.es_total == truth[row[KEY]].es_total for row in found}
    groups = {
        row[KEY]: row.grupo in truth
        and truth[row.grupo].grupo_gestion_red == truth[row[KEY]].grupo_gestion_red
        for row in found
    }
    assert len(flags) >= 60
    assert mean(flags.values()) >= 0.95
    assert mean(groups.values()) >= 0.9
