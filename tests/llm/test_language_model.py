import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from causebridge.llm import hmm, queries
from causebridge.llm.batches import lengths_to_offsets
from causebridge.llm.language_model import (
    TrainingConfig,
    fit_language_model,
    load_language_model,
    save_language_model,
    score_documents,
    score_with_model,
)
from tests.llm.support import (
    LANGUAGES,
    documents,
    make_edge_case_rows,
    generate_text,
    words,
)

SEQUENCES = [[0], [1, 2, 0, 3, 3], [2, 2], [3, 1, 0, 0, 2]]
SYMBOLS = np.concatenate(SEQUENCES)
OFFSETS = lengths_to_offsets([*map(len, SEQUENCES)])
UNIGRAM = np.array([0.4, 0.3, 0.2, 0.1])


def random_model() -> hmm.HmmTables:
    rng = np.random.default_rng(0)
    start, *transition = rng.dirichlet(np.ones(3), 4)
    return hmm.HmmTables(start, np.array(transition), rng.dirichlet(np.ones(4), 3).T)


def path_probabilities(model: hmm.HmmTables, sequence: list[int]) -> dict[tuple, float]:
    return {
        path: model.start[path[0]]
        * math.prod(model.transition[step] for step in pairwise(path))
        * math.prod(model.emission[pair] for pair in zip(sequence, path))
        for path in product(range(3), repeat=len(sequence))
    }


def test_forward_backward_matches_sum_over_all_state_paths():
    model = random_model()
    expected = hmm.HmmTables(*map(np.zeros_like, model))
    likelihoods = []
    for sequence in SEQUENCES:
        paths = path_probabilities(model, sequence)
        likelihoods.append(sum(paths.values()))
        for path, probability in paths.items():
            posterior = probability / likelihoods[-1]
            expected.start[path[0]] += posterior
            for step in pairwise(path):
                expected.transition[step] += posterior
            for pair in zip(sequence, path):
                expected.emission[pair] += posterior
    assert hmm.log10_likelihoods(model, SYMBOLS, OFFSETS) == pytest.approx(
        np.log10(likelihoods)
    )
    counts = hmm.expected_counts(model, SYMBOLS, OFFSETS)
    assert np.vstack(counts) == pytest.approx(np.vstack(expected))


def test_scaling_prevents_underflow_on_long_sequences():
    model = random_model()._replace(emission=np.tile(UNIGRAM[:, None], 3))
    actual = hmm.log10_likelihoods(model, np.full(20_000, 3), np.array([0, 20_000]))
    assert actual == pytest.approx([-20_000])


def test_baum_welch_recovers_true_parameters():
    transition = np.array([[0.95, 0.05], [0.1, 0.9]])
    emission = np.array([[0.6, 0.05], [0.3, 0.05], [0.05, 0.3], [0.05, 0.6]])
    rng = np.random.default_rng(0)
    state = 0
    observations = []
    for _ in range(20_000):
        observations.append(rng.choice(4, p=emission[:, state]))
        state = rng.choice(2, p=transition[state])
    symbols = np.array(observations)
    offsets = np.arange(0, 20_001, 100)

    model = hmm.initialize_model(UNIGRAM, 2, seed=0)
    for _ in range(60):
        model = hmm.reestimate_model(
            hmm.expected_counts(model, symbols, offsets), UNIGRAM
        )
    order = np.argsort(-model.emission[0])
    assert model.emission[:, order] == pytest.approx(emission, abs=0.02)
    assert model.transition[order][:, order] == pytest.approx(transition, abs=0.02)


def compute_expected_scores(rows: list[tuple]) -> list[tuple]:
    tokenized = [
        (
            n,
            n is not None and zlib.crc32(b"%d" % n) % 7 == 2,
            [*words(text, lower=True), ""],
        )
        for n, text, *_ in rows
    ]
    counts = Counter(
        token for _, held_out, tokens in tokenized if not held_out for token in tokens
    )
    total = counts.total() + len(counts) + 1
    return [
        (
            doc_id,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        + (sum(math.log10((counts[token] + 1) / total) for token in tokens),)
        for doc_id, held_out, tokens in tokenized
    ]


def test_counts_and_base_scores_match_reference_on_edge_cases(
    spark, folder_with, hot_keys
):
    rows = make_edge_case_rows() + [
        (n, f"{generate_text(n, 30)} {'y' * 99}") for n in range(10, 40)
    ]
    actual = queries.language_model_scores(spark, folder_with(rows)).collect()
    expected = compute_expected_scores(rows)
    sorted_results = (
        sorted(result, key=lambda row: (str(row[:5]), row[5]))
        for result in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_results, strict=True):
        assert actual_row[:5] == expected_row[:5]
        assert actual_row.base_score == pytest.approx(expected_row[5])
        assert -math.inf < actual_row.score < 0
    assert any(row.held_out for row in actual)


def test_hmm_learns_languages_regardless_of_broadcast_vocabulary_size(spark):
    rows = [
        (n, generate_text(n, 150, lang)) for n, lang in enumerate([*LANGUAGES] * 40)
    ]
    interleaved_text = " ".join(
        map(" ".join, zip(*(words(generate_text(0, 50, lang)) for lang in LANGUAGES)))
    )
    docs_df = documents(spark, [*rows, (-1, interleaved_text)])

    def score_held_out(head_words: int) -> list:
        config = TrainingConfig(
            8, 3, emitted_words=100, head_words=head_words, stretch_tokens=64
        )
        scores_df = score_documents(docs_df, F.col("doc_id") < 9, config)
        return sorted(scores_df.filter("held_out").collect())

    multilingual, *monolingual = small_head_rows = score_held_out(100)
    assert all(row.score > row.base_score + 10 for row in monolingual)
    assert multilingual.perplexity > max(row.perplexity for row in monolingual)
    for row, small_head_row in zip(score_held_out(5000), small_head_rows, strict=True):
        assert row.score == pytest.approx(small_head_row.score)


def test_fitted_model_matches_held_out_scores_on_new_corpus(spark, tmp_path):
    train_rows = [(n, generate_text(n, 80)) for n in range(10, 40)]
    eval_rows = [
        (1, None),
        (2, ""),
        (3, generate_text(3)),
        (4, generate_text(4, lang="cc")),
    ]
    config = TrainingConfig(3, 2, emitted_words=20, head_words=50)
    model = fit_language_model(documents(spark, train_rows), config)
    actual = sorted(score_with_model(documents(spark, eval_rows), model).collect())
    combined_df = score_documents(
        documents(spark, train_rows + eval_rows, 5), F.col("doc_id") < 10, config
    )
    expected = sorted(combined_df.filter("held_out").drop("held_out").collect())
    assert np.array(actual) == pytest.approx(np.array(expected))
    assert actual[2].perplexity < actual[3].perplexity

    save_language_model(model, path := str(tmp_path / "model"))
    loaded_model = load_language_model(spark, path)
    assert (
        sorted(score_with_model(documents(spark, eval_rows), loaded_model).collect())
        == actual
    )


@pytest.mark.parametrize("rows", [[], [(1, "never seen"), (2, None)]])
def test_handles_empty_training_set(spark, rows):
    scores = score_documents(
        documents(spark, rows), F.lit(True), TrainingConfig(iterations=1)
    ).collect()
    assert [(r.n_known, r.train_tokens, r.base_score) for r in scores] == [
        (0, 0, 0)
    ] * len(rows)
    assert all(-math.inf < row.score < 0 for row in scores)
