"""Tests for quality filtering. The low-quality texts are intentionally corrupted."""

import math

import pyarrow.parquet as pq
import pytest

from causebridge.llm import queries
from causebridge.llm.quality import (
    Reference,
    assess_quality,
    drop_low_quality,
    fit_references,
)
from tests.llm.support import (
    LANGUAGES,
    assert_no_python_udfs,
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    run_reference_sql,
    table,
    words,
)

CLEAN = [
    (n, generate_text(n, 60 + 9 * n, lang), lang)
    for n, lang in enumerate([*LANGUAGES] * 12)
]
JUNK = [
    "### ".join(words(generate_text(1))),
    generate_text(2).upper(),
    " ".join(word for word in words(generate_text(3, 400)) if len(word) > 6),
    " ".join(str(number**3) for number in range(100)),
]


def distance(p: list[float], q: list[float]) -> float:
    pairs = [*zip(p, q), *zip(q, p)]
    return math.sqrt(sum(a * math.log2(2 * a / (a + b)) for a, b in pairs if a) / 2)


def test_metrics_match_reference_sql_on_edge_cases_and_thresholds(spark, folder_with):
    vocab = [f"w{n}" for n in range(75)]
    texts = [
        " ".join(tokens) for tokens in (vocab[:49], vocab[:50], vocab + vocab[:25])
    ]
    texts += [" ".join(vocab + vocab[:26]), "a a a", "a a a a"]
    texts += ["a b\n \na b\n \na b\r\n#*$%&|<>@"]
    rows = make_edge_case_rows() + list(enumerate(texts + JUNK + ["la " * 50_000], 100))
    result_df = queries.quality_rules(spark, folder_with(rows))
    metrics = collect_multiset(result_df, *result_df.columns[:7])
    assert metrics == run_reference_sql("quality_measures", table(rows))
    assert [
        row[6] for row in sorted(m for m in metrics if m[0] in range(100, 104))
    ] == [
        True,
        False,
        False,
        True,
    ]
    assert_no_python_udfs(result_df)


def test_class_and_word_distances_match_jensen_shannon(spark):
    class_probs = [0.7, 0.15, 0.05, 0.0, 0.1, 0.0]
    references = [
        Reference("xx", class_probs, ["the", "of", "and"], [0.3, 0.2, 0.1]),
        Reference("yy", [0, 0, 0, 1, 0, 0], ["der"], [0.5]),
    ]
    docs_df = documents(spark, [(1, "the the of Ab7, ©é " * 20), (2, "too short")])
    result_df = assess_quality(docs_df, references)
    actual = sorted(
        collect_multiset(result_df, "row.doc_id", "class_distance", "word_distance")
    )
    class_distance = distance(
        [count / 19 for count in (10, 5, 1, 1, 1, 1)], class_probs
    )
    word_distance = distance([0.4, 0.2, 0, 0.4], [0.3, 0.2, 0.1, 0.4])
    assert actual[0] == pytest.approx((1, class_distance, word_distance))
    assert actual[1] == (2, None, None)


def test_keeps_only_clean_text_when_most_documents_are_low_quality(spark):
    mislabelled = [
        (50, generate_text(50, 200, "cc"), "aa"),
        (51, generate_text(51, 200, "bb"), None),
    ]
    low_quality = [(100 + n, JUNK[n % 2], "aa") for n in range(80)] + [
        (98, JUNK[2], "aa"),
        (99, JUNK[3]),
    ]
    docs_df = documents(spark, CLEAN + mislabelled + low_quality)
    references = fit_references(docs_df)
    assert [reference.lang for reference in references] == [*LANGUAGES, None]
    assert set(references[0].words[:8]) == set(LANGUAGES["aa"][0])
    filtered_df = drop_low_quality(docs_df, references)
    assert filtered_df.columns == docs_df.columns
    assert sorted(collect_multiset(filtered_df, "doc_id", "kept")) == [
        (row[0], "kept") for row in CLEAN + mislabelled
    ]


def test_keeps_clean_text_when_language_count_exceeds_broadcast_limit(
    spark, folder_with
):
    common = [(n, generate_text(n, 200), f"dialect {n // 2}") for n in range(2 * 256)]
    rare = [
        (1000, generate_text(1, 2000, "bb"), "bb"),
        (1001, generate_text(2, 2000, "cc"), None),
    ]
    low_quality = [(1002, generate_text(3, 2000, "bb").upper(), "bb")]
    result_df = queries.quality_rules(spark, folder_with(common + rare + low_quality))
    expected = [(row[0], row not in low_quality) for row in common + rare + low_quality]
    assert sorted(collect_multiset(result_df, "doc_id", "kept")) == expected


def test_applies_only_count_rules_without_references(spark):
    docs_df = documents(spark, [(1, JUNK[0]), (2, None)])
    assert fit_references(docs_df) == []
    assert sorted(
        collect_multiset(assess_quality(docs_df, []), "row.doc_id", "kept")
    ) == [(1, True), (2, False)]


def test_quality_predictions_match_held_out_labels(spark, data_root):
    data_dir = data_root / "sf0.01"
    labels = (
        pq.read_table(data_dir / "labels.parquet")
        .to_pandas()
        .set_index("doc_id")
        .quality
    )
    predictions = queries.quality_rules(spark, str(data_dir)).collect()
    eval_rows = [
        row for row in predictions if row.doc_id in labels and not row.base_failed
    ]
    is_correct = [row.kept == labels[row.doc_id] for row in eval_rows]
    assert len(is_correct) > 300
    assert sum(is_correct) >= 0.99 * len(is_correct)
