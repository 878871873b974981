"""Language identification by kernel ridge regression on a string kernel.

The kernel is the blended spectrum presence kernel: the number of character n-grams, of all lengths
up to a limit, that two texts share, normalized so that self-similarity is 1. The Nystrom method
approximates each one-versus-rest function using the kernel against a few landmark texts. Training
sums small matrices across partitions; prediction is one matrix product per batch, with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from causebridge.llm import columns
from causebridge.llm.batches import flatten_bytes
from causebridge.llm.storage import materialize
from causebridge.operators.ordering import top_per_group
from causebridge.sources.scratch import scratch_scope

UNDETERMINED = "und"

_HASH_BITS = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TEXTS_PER_BATCH = 128
_CHARACTERS_PER_BATCH = 2**16
_MIN_LANDMARKS_PER_LANGUAGE = 4


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. At most ``examples_per_language`` untruncated texts are used per language."""

    longest_ngram: int = 4
    examples_per_language: int = 1000
    landmarks: int = 256
    ridge: float = 1e-5
    max_languages: int = 512
    seed: int = 0


DEFAULT_TRAINING_CONFIG = TrainingConfig()


@dataclass(frozen=True)
class LanguageIdModel:
    """A trained language classifier.

    ``weights`` is the product of the landmarks' n-gram features and their coefficients, with one
    column per language. The kernel is an inner product, so precomputing it does not change scores.
    """

    languages: tuple[str, ...]
    longest_ngram: int
    weights: np.ndarray


def fit_language_id_model(
    docs: DataFrame, training: TrainingConfig = DEFAULT_TRAINING_CONFIG
) -> LanguageIdModel:
    """Train on rows with a non-null ``lang`` and at least one letter; duplicate texts count once."""
    lang = F.col("lang").cast("string")
    labelled = docs.filter(lang.isNotNull()).select(lang.alias("lang"), columns.text())
    hashed_texts = labelled.filter(_has_letter(F.col("text"))).withColumn(
        "lot", F.xxhash64(F.lit(training.seed), "text")
    )
    with scratch_scope():
        # Sample on the hashes alone, so that only the sampled texts are shuffled.
        hashes = materialize(hashed_texts.select("lang", "lot").distinct())
        language_counts = dict(
            hashes.groupBy("lang").count().take(training.max_languages + 1)
        )
        if len(language_counts) > training.max_languages:
            raise ValueError(
                f"more than {training.max_languages} languages; raise max_languages"
            )
        languages, weights = tuple(sorted(language_counts)), np.zeros((0, 0))
        if languages:
            sampled_hashes = _sample_per_language(
                hashes, language_counts, training.examples_per_language
            )
            examples = materialize(
                hashed_texts.join(
                    F.broadcast(sampled_hashes), ["lang", "lot"]
                ).distinct()
            )
            weights = _solve_kernel_ridge(examples, languages, training)
    return LanguageIdModel(languages, training.longest_ngram, weights)


def predict_languages(docs: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Predict each document's language using only its full text.

    Returns one row per input row: ``doc_id, lang_pred, score``. ``score`` is the predicted
    language's share of the positive one-versus-rest scores; ties go to the first language. A text
    that is null or has no letters gets ``und`` with score 0, as does every text if the model had no
    training data. Duplicate rows get the same prediction. Empty input produces empty output.
    """
    if not model.languages:
        default_cols = F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        return docs.select(columns.doc_id(), *default_cols)

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            scores = _project_features(
                _ngram_presence(batch["text"], model.longest_ngram), model.weights
            )
            positive_scores = np.maximum(scores, 0, dtype=np.float64)
            confidence = positive_scores.max(axis=1) / np.maximum(
                positive_scores.sum(axis=1), 1e-300
            )
            predicted_lang = np.array(model.languages)[scores.argmax(axis=1)]
            has_letter = batch["has_letter"].to_numpy(zero_copy_only=False)
            predictions = [
                np.where(has_letter, predicted_lang, UNDETERMINED),
                confidence * has_letter,
            ]
            yield pa.record_batch(
                [batch["doc_id"], *predictions], ["doc_id", "lang_pred", "score"]
            )

    has_letter = _has_letter(columns.text()).alias("has_letter")
    texts = docs.select(columns.doc_id(), columns.text(), has_letter)
    return texts.mapInArrow(
        predict_partition, "doc_id long, lang_pred string, score double"
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _sample_per_language(
    hashes: DataFrame, language_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Return each language's ``sample_size`` lowest hashes with their ``rank``.

    A prefilter drops most other rows before the sort.
    """
    oversample_size = sample_size + 6 * sample_size**0.5 + 20
    text_count = columns.nested_literal(language_counts, "map<string, long>")[
        F.col("lang")
    ]
    candidates = hashes.filter(
        (F.col("lot") / 2.0**64 + 0.5) * text_count <= oversample_size
    )
    return top_per_group(candidates, ["lang"], ["lot"], sample_size, "rank")


def _solve_kernel_ridge(
    examples: DataFrame, languages: tuple[str, ...], training: TrainingConfig
) -> np.ndarray:
    """Solve (K'K + ridge * n * L) c = K'Y and return the n-gram weights.

    K is the kernel matrix between examples and landmarks, and L is the one among landmarks.
    """
    longest_ngram = training.longest_ngram

    def pack_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            rows = np.packbits(_ngram_presence(batch["text"], longest_ngram), axis=1)
            yield pa.record_batch({"bits": [row.tobytes() for row in rows]})

    landmarks_per_language = max(
        training.landmarks // len(languages), _MIN_LANDMARKS_PER_LANGUAGE
    )
    landmarks_df = examples.filter(F.col("rank") <= landmarks_per_language).mapInArrow(
        pack_features, "bits binary"
    )
    landmark_bits = np.array(
        [np.frombuffer(row.bits, np.uint8) for row in sorted(landmarks_df.collect())]
    )
    active_features = np.flatnonzero(np.unpackbits(np.bitwise_or.reduce(landmark_bits)))
    n_landmarks = len(landmark_bits)
    n_cols = len(landmark_bits) + len(languages)

    def build_landmark_matrix() -> np.ndarray:
        presence = np.unpackbits(landmark_bits, axis=1)[:, active_features].astype(
            np.float32
        )
        presence /= np.sqrt(presence.sum(axis=1, keepdims=True))
        return presence.T

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_landmarks, n_cols))
        landmarks = build_landmark_matrix()
        for batch in _split_batches(batches):
            kernel = _project_features(
                _ngram_presence(batch["text"], longest_ngram),
                landmarks,
                active_features,
            )
            targets = np.equal.outer(batch["lang"].to_pylist(), languages)
            total += kernel.T @ np.hstack([kernel, targets])
        cells = np.flatnonzero(np.triu(total))
        yield pa.record_batch({"cell": cells, "value": total.ravel()[cells]})

    partial_sums = examples.mapInArrow(accumulate_moments, "cell long, value double")
    cells, values = partial_sums.groupBy("cell").sum("value").toArrow().columns
    sums = np.bincount(
        cells.to_numpy(), values.to_numpy(), n_landmarks * n_cols
    ).reshape(n_landmarks, n_cols)
    upper = sums[:, :n_landmarks]
    landmarks = build_landmark_matrix()
    penalty = training.ridge * examples.count() * (landmarks.T @ landmarks)
    system = upper + np.triu(upper, 1).T + penalty
    coefficients = np.linalg.lstsq(system, sums[:, n_landmarks:], rcond=1e-9)[0]
    weights = np.zeros((2**_HASH_BITS, len(languages)), np.float32)
    weights[active_features] = landmarks @ coefficients.astype(np.float32)
    return weights


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _TEXTS_PER_BATCH):
            yield batch.slice(start, _TEXTS_PER_BATCH)


def _ngram_presence(texts: pa.Array, longest_ngram: int) -> np.ndarray:
    """Return a boolean matrix of the hashed n-grams present in each lowercased text."""
    data, offsets = flatten_bytes(texts)
    presence = np.zeros((len(texts), 2**_HASH_BITS), bool)
    for row, (start, stop) in zip(presence, pairwise(offsets.tolist())):
        text = f" {data[start:stop].tobytes().decode(errors='replace').lower()} "
        for chunk_start in range(0, len(text), _CHARACTERS_PER_BATCH):
            chunk = text[
                chunk_start : chunk_start + _CHARACTERS_PER_BATCH + longest_ngram - 1
            ]
            code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
            hashes = np.ones(len(code_points) + 1, np.uint32)
            for length in range(min(longest_ngram, len(code_points))):
                hashes = (hashes[:-1] + code_points[length:]) * _HASH_MULTIPLIER
                row[(hashes >> (32 - _HASH_BITS)).astype(np.intp)] = True
    return presence


def _project_features(
    presence: np.ndarray,
    matrix: np.ndarray,
    feature_indices: np.ndarray | slice = slice(None),
) -> np.ndarray:
    """Multiply L2-normalized presence vectors by ``matrix``, whose rows match ``feature_indices``."""
    norms = np.sqrt([np.count_nonzero(row) for row in presence])
    return presence[:, feature_indices].astype(np.float32) @ matrix / norms[:, None]
