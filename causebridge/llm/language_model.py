"""Score documents with a hidden Markov language model trained on the corpus itself.

Each text is tokenized into words, with A-Z lowercased, followed by an end token. The states emit
the end token, the frequent words, and one catch-all symbol whose probability is split among all
other words by their add-one smoothed counts. The model therefore defines a proper distribution
over the whole vocabulary plus one unknown word.

All counts cover every training document. Only a bounded set of the most frequent words (the head)
is broadcast; counts for the remaining words (the tail) are looked up with a shuffle join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from causebridge.llm import columns, hmm
from causebridge.llm.batches import (
    to_binary_array,
    flatten_bytes,
    tokenize_lowercase,
    lengths_to_offsets,
    split_by_size,
    split_batches,
    segment_sums,
)
from causebridge.llm.storage import keeps_only_its_result, materialize
from causebridge.operators.skew import estimate_hot_key_sizes, salted_join
from causebridge.sources.scratch import scratch_scope
from causebridge.sources.tables import StoredTable

_END, _OTHER, _FIRST_WORD = 0, 1, 2
# Together with the number of head words, this bounds the broadcast size.
_HEAD_WORD_BYTES = 64
# Words rarer than one in N tokens are excluded from the head, which bounds the size of the sort.
_HEAD_CANDIDATES = 2**22
_SYMBOLS_PER_BATCH = 2**18
_ENCODED_SCHEMA = (
    "doc_id long, held_out boolean, symbols binary, n_head long, head_log double,"
    " spelling_log double, tail array<string>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training settings.

    ``emitted_words`` is the number of words with their own emission symbol. To bound memory,
    Baum-Welch splits long texts into chunks of ``stretch_tokens`` and trains on every chunk; scoring
    never splits a text. ``head_words`` only controls which words are broadcast rather than joined.
    """

    states: int = 8
    iterations: int = 5
    emitted_words: int = 2**14
    head_words: int = 2**18
    stretch_tokens: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if self.emitted_words > min(self.head_words, 2**16 - _FIRST_WORD):
            raise ValueError("emitted words must fit into the head and into 16 bits")


DEFAULT_TRAINING_CONFIG = TrainingConfig()


@dataclass(frozen=True)
class Vocabulary:
    """Training ``counts`` for all words, the ``head`` by descending count, and corpus totals."""

    counts: DataFrame
    head: pa.Table
    emitted: int
    documents: int
    tokens: int
    types: int

    def symbol_masses(self) -> np.ndarray:
        """Return each symbol's add-one smoothed count; the catch-all includes the unknown word."""
        word_counts = self.head["count"].to_numpy()[: self.emitted] + 1
        end_count = self.documents + 1
        other_count = max(
            self.tokens + self.types + 1 - end_count - word_counts.sum(), 1
        )
        return np.concatenate([[end_count, other_count], word_counts]).astype(
            np.float64
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: its vocabulary and HMM probability tables."""

    vocabulary: Vocabulary
    tables: hmm.HmmTables


def fit_language_model(
    docs: DataFrame, training: TrainingConfig = DEFAULT_TRAINING_CONFIG
) -> LanguageModel:
    """Train a model on all rows for ``score_with_model``. It is valid until the application ends."""
    texts = _select_texts(docs, held_out=F.lit(False))
    vocabulary = count_words(texts, training)
    with scratch_scope():
        tables = train(materialize(encode(texts, vocabulary)), vocabulary, training)
    return LanguageModel(vocabulary, tables)


def save_language_model(model: LanguageModel, path: str) -> None:
    """Save the word counts as a table, with the bounded-size HMM tables in its marker metadata."""
    vocabulary = model.vocabulary
    metadata = {
        "head_words": len(vocabulary.head),
        "emitted_words": vocabulary.emitted,
        "tables": [table.tolist() for table in model.tables],
    }
    StoredTable(vocabulary.counts.sparkSession, path).overwrite(
        vocabulary.counts, metadata
    )


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a saved model, which produces identical scores. Fails if the save did not complete."""
    table = StoredTable(spark, path)
    metadata = table.current().notes
    vocabulary = _build_vocabulary(
        table.read(), metadata["head_words"], metadata["emitted_words"]
    )
    return LanguageModel(vocabulary, hmm.HmmTables(*map(np.array, metadata["tables"])))


@keeps_only_its_result
def score_with_model(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score another corpus, exactly as ``score_documents`` scores held-out rows."""
    encoded = materialize(
        encode(_select_texts(docs, held_out=F.lit(True)), model.vocabulary)
    )
    return _score_texts(encoded, model).drop("held_out")


@keeps_only_its_result
def score_documents(
    docs: DataFrame,
    held_out: Column,
    training: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Train on the rows that are not ``held_out``, and score every row.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, perplexity``.
    ``score`` is the text's log10 probability under the model, and ``base_score`` is the same under
    an add-one smoothed unigram baseline. A null or empty text has only the end token. Duplicate rows
    are each counted and scored. Without training rows, all tokens are unknown. Empty input produces
    empty output.
    """
    texts = _select_texts(docs, held_out)
    vocabulary = count_words(texts.filter(~F.col("held_out")), training)
    encoded = materialize(encode(texts, vocabulary))
    tables = train(encoded.filter(~F.col("held_out")), vocabulary, training)
    return _score_texts(encoded, LanguageModel(vocabulary, tables))


def _select_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    is_held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    return docs.select(columns.doc_id(), is_held_out, columns.text())


def _score_texts(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each text as its HMM likelihood times the conditional probability of its catch-all words."""
    vocabulary = model.vocabulary
    scored = _with_likelihood(encoded.drop("tail"), model.tables)
    joined = scored.join(_aggregate_tail_words(encoded, vocabulary), "row", "left")
    tail_log = F.zeroifnull("tail_log")
    n_tokens = F.col("n_tokens")
    log_count_sum = F.col("head_log") + tail_log + math.log10(vocabulary.documents + 1)
    log_other_mass = math.log10(vocabulary.symbol_masses()[_OTHER])
    score = (
        F.col("likelihood")
        + F.col("spelling_log")
        + tail_log
        - F.col("n_other") * log_other_mass
    )
    log_total_mass = math.log10(vocabulary.tokens + vocabulary.types + 1)
    return joined.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_head") + F.zeroifnull("n_tail") + min(vocabulary.documents, 1)).alias(
            "n_known"
        ),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (log_count_sum - n_tokens * log_total_mass).alias("base_score"),
        score.alias("score"),
        F.pow(F.lit(10.0), -score / n_tokens).alias("perplexity"),
    )


def count_words(texts: DataFrame, training: TrainingConfig) -> Vocabulary:
    """Count the tokens in a non-null ``text`` column; the empty string represents the end token."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, limit=2**23):
            words, indices, _ = tokenize_lowercase(batch["text"])
            yield pa.record_batch({"word": words, "count": np.bincount(indices)})
            yield pa.record_batch(
                {"word": pa.array([""], words.type), "count": [len(batch)]}
            )

    partial_counts = texts.select("text").mapInArrow(
        count_tokens, "word string, count long"
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    return _build_vocabulary(counts, training.head_words, training.emitted_words)


def _build_vocabulary(
    counts: DataFrame, head_words: int, emitted_words: int
) -> Vocabulary:
    count, word = F.col("count"), F.col("word")
    totals = counts.agg(
        F.sum(F.when(word == "", count)), F.sum(count), F.count("*")
    ).first()
    n_documents, n_tokens, n_types = (total or 0 for total in totals)
    min_count = max(2, n_tokens // _HEAD_CANDIDATES)
    frequent_words = counts.filter(
        (count >= min_count) & F.octet_length(word).between(1, _HEAD_WORD_BYTES)
    )
    head = frequent_words.orderBy(count.desc(), word).limit(head_words).toArrow()
    return Vocabulary(
        counts, head, min(len(head), emitted_words), n_documents, n_tokens, n_types
    )


def encode(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each text as 16-bit ``symbols``, with its head-word aggregates and ``tail`` words.

    ``row`` is a stable id once the result is materialized.
    """
    head_broadcast = texts.sparkSession.sparkContext.broadcast(vocabulary.head)
    n_emitted = vocabulary.emitted

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head_words = head_broadcast.value["word"].combine_chunks()
        log_counts = np.log10(
            np.append(head_broadcast.value["count"].to_numpy(), 0) + 1
        )
        for batch in split_batches(batches, limit=2**22):
            words, indices, offsets = tokenize_lowercase(batch["text"])
            ranks = (
                pc.index_in(words, head_words)
                .fill_null(len(head_words))
                .to_numpy()[indices]
            )
            in_tail = ranks == len(head_words)
            is_other = ranks >= n_emitted
            token_log_counts = log_counts[ranks]
            symbols = np.where(is_other, _OTHER, ranks + _FIRST_WORD).astype("<u2")
            symbols_with_end = np.insert(symbols, offsets[1:], _END)
            tail_offsets = lengths_to_offsets(in_tail)[offsets]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "symbols": to_binary_array(
                        symbols_with_end, offsets + np.arange(len(offsets))
                    ),
                    "n_head": np.diff(offsets - tail_offsets),
                    "head_log": segment_sums(token_log_counts, offsets),
                    "spelling_log": segment_sums(token_log_counts * is_other, offsets),
                    "tail": pa.ListArray.from_arrays(
                        tail_offsets, words.take(indices[in_tail])
                    ),
                }
            )

    return texts.mapInArrow(encode_partition, _ENCODED_SCHEMA).withColumn(
        "row", F.monotonically_increasing_id()
    )


def train(
    encoded: DataFrame, vocabulary: Vocabulary, training: TrainingConfig
) -> hmm.HmmTables:
    """Run Baum-Welch. Each iteration scans once and sums expected counts across partitions."""
    masses = vocabulary.symbol_masses()
    unigram = masses / masses.sum()
    model = hmm.initialize_model(unigram, training.states, training.seed)
    for _ in range(training.iterations):
        model = hmm.reestimate_model(
            _expected_counts(encoded, model, training.stretch_tokens), unigram
        )
    return model


def _unpack_sequences(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(batch["symbols"])
    return data.view("<u2").astype(np.intp), offsets // 2


def _expected_counts(
    encoded: DataFrame, model: hmm.HmmTables, chunk_size: int
) -> hmm.HmmTables:
    """Compute the expected start, transition and emission counts (the E-step).

    The three tables are stacked for the shuffle, with one column per state; all-zero rows are omitted.
    """
    n_states = len(model.start)
    shape = np.vstack(model).shape
    state_cols = [f"state_{state}" for state in range(n_states)]
    model_broadcast = encoded.sparkSession.sparkContext.broadcast(tuple(model))

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_model = hmm.HmmTables(*model_broadcast.value)
        total = np.zeros(shape)
        for batch in split_batches(batches, "symbols"):
            symbols, offsets = _unpack_sequences(batch)
            chunk_starts = [
                np.arange(*bounds, chunk_size) for bounds in zip(offsets, offsets[1:])
            ]
            chunk_offsets = np.concatenate([*chunk_starts, offsets[-1:]])
            for span in split_by_size(np.diff(chunk_offsets), _SYMBOLS_PER_BATCH):
                span_offsets = chunk_offsets[span.start : span.stop + 1]
                span_symbols = symbols[span_offsets[0] : span_offsets[-1]]
                total += np.vstack(
                    hmm.expected_counts(
                        current_model, span_symbols, span_offsets - span_offsets[0]
                    )
                )
        row_indices = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch(
            [row_indices, *total[row_indices].T], names=["line", *state_cols]
        )

    schema = ", ".join(["line long", *(f"{name} double" for name in state_cols)])
    partial_counts = encoded.select("symbols").mapInArrow(accumulate_counts, schema)
    row_indices, *sums = (
        partial_counts.groupBy("line").sum(*state_cols).toArrow().columns
    )
    model_broadcast.destroy()
    stacked = np.zeros(shape)
    stacked[row_indices.to_numpy()] = np.column_stack(sums)
    return hmm.HmmTables(stacked[0], stacked[1 : n_states + 1], stacked[n_states + 1 :])


def _with_likelihood(encoded: DataFrame, model: hmm.HmmTables) -> DataFrame:
    """Replace ``symbols`` with ``n_tokens``, ``n_other`` and the sequence's log10 ``likelihood``."""
    passthrough_schema = encoded.drop("symbols").schema.toDDL()

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "symbols"):
            symbols, offsets = _unpack_sequences(batch)
            yield (
                batch.drop_columns("symbols")
                .append_column("n_tokens", np.diff(offsets))
                .append_column(
                    "n_other", np.diff(lengths_to_offsets(symbols == _OTHER)[offsets])
                )
                .append_column(
                    "likelihood", hmm.log10_likelihoods(model, symbols, offsets)
                )
            )

    # Batch texts of similar length together: a batch takes one step per token of its longest text.
    by_length = encoded.sortWithinPartitions(F.length("symbols"))
    return by_length.mapInArrow(
        score_partition,
        f"{passthrough_schema}, n_tokens long, n_other long, likelihood double",
    )


def _aggregate_tail_words(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count each text's in-vocabulary tail words and sum the log10 of their smoothed counts."""
    tail_words = encoded.select("row", F.explode("tail").alias("word"))
    known_words = salted_join(
        tail_words,
        vocabulary.counts,
        ["word"],
        sizes=estimate_hot_key_sizes(tail_words, ["word"]),
    )
    log_count = F.log10(F.col("count") + 1)
    return known_words.groupBy("row").agg(
        F.count("*").alias("n_tail"), F.sum(log_count).alias("tail_log")
    )
