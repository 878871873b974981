import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from causebridge.llm import queries
from causebridge.llm.language_id import (
    TrainingConfig,
    fit_language_id_model,
    predict_languages,
)
from tests.llm.support import (
    LANGUAGES,
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
)

LABELLED = [
    (100 + n, generate_text(n, 80, lang), lang)
    for n, lang in enumerate([*LANGUAGES] * 15)
]


def kernel(a: str, b: str) -> float:
    x, y = (
        {f" {t} "[i : i + n] for n in (1, 2) for i in range(len(t) + 3 - n)}
        for t in (a, b)
    )
    return len(x & y) / (len(x) * len(y)) ** 0.5


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(spark):
    examples = [("abab", "x"), ("abba c", "x"), ("cdcd", "y"), ("dcc a", "y")]
    texts = ["ab cd", "abd", "c"]
    gram = np.array([[kernel(a, b) for a, _ in examples] for b, _ in examples])
    targets = np.array([[lang == "x", lang == "y"] for _, lang in examples], float)
    coefficients = np.linalg.solve(gram + 0.1 * 4 * np.eye(4), targets)
    raw_scores = (
        np.array([[kernel(text, a) for a, _ in examples] for text in texts])
        @ coefficients
    )

    model = fit_language_id_model(
        documents(spark, [(0, *row) for row in examples]), TrainingConfig(2, ridge=0.1)
    )
    actual = sorted(
        predict_languages(documents(spark, list(enumerate(texts))), model).collect()
    )
    assert [row.lang_pred for row in actual] == [
        "xy"[best] for best in raw_scores.argmax(axis=1)
    ]
    expected_scores = raw_scores.max(axis=1) / raw_scores.clip(0).sum(axis=1)
    assert [row.score for row in actual] == pytest.approx(expected_scores, abs=1e-4)


def test_predicts_known_language_or_undetermined_for_edge_cases(spark, folder_with):
    long_prefix_row = (9, "." * 100_000 + generate_text(1, 100, "cc"))
    rows = queries.language_id(
        spark, folder_with([*make_edge_case_rows(), long_prefix_row, *LABELLED])
    ).collect()
    assert len(rows) == len(make_edge_case_rows()) + 1 + len(LABELLED)
    assert {(row.doc_id, row.score) for row in rows if row.lang_pred == "und"} == {
        (doc_id, 0) for doc_id in (1, 2, 3, 8, None)
    }
    assert all(
        row.lang_pred in (*LANGUAGES, "und") and 0 <= row.score <= 1 for row in rows
    )
    assert {(9, "cc"), *(row[::2] for row in LABELLED)} <= {
        (r.doc_id, r.lang_pred) for r in rows
    }


def test_held_out_labels_do_not_leak_into_training(spark, folder_with):
    held_out_ids = {n for n, _, _ in LABELLED if zlib.crc32(b"%d" % n) % 4 == 2}
    rows = [
        (n, text, "leak" if n in held_out_ids else lang) for n, text, lang in LABELLED
    ]
    actual = collect_multiset(
        queries.language_id(spark, folder_with(rows)), "held_out", "lang_pred"
    )
    assert actual.keys() == {
        (held_out, lang) for held_out in (True, False) for lang in LANGUAGES
    }


def test_small_sample_retains_rare_language_in_skewed_data(spark):
    docs_df = documents(
        spark, [(1, generate_text(1), "aa")] * 300 + LABELLED[:30:3] + LABELLED[2:3]
    )
    model = fit_language_id_model(docs_df, TrainingConfig(examples_per_language=3))
    predictions_df = predict_languages(documents(spark, LABELLED[5::3]), model)
    assert collect_multiset(predictions_df, "lang_pred") == {("cc",): 14}


@pytest.mark.parametrize("rows", [[], [(1, "no label")]])
def test_predicts_undetermined_without_labels(spark, folder_with, rows):
    actual = queries.language_id(spark, folder_with(rows)).collect()
    assert [(row.lang_pred, row.score) for row in actual] == [("und", 0)] * len(rows)


def test_held_out_accuracy_on_sample_corpus(spark, data_root):
    data_dir = data_root / "sf0.01"
    labels = (
        pq.read_table(data_dir / "documents.parquet")
        .to_pandas()
        .set_index("doc_id")
        .lang
    )
    rows = queries.language_id(spark, str(data_dir)).where("held_out").collect()
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in rows]) >= 0.98
