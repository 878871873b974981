"""Word shingle sets as arrays of 64-bit hashes, with rarest-first ordering for prefix filtering."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from causebridge.llm.batches import tokenize_lowercase, split_batches

# A prefix is extended by a margin: the overlap required for a link divided by this value.
PREFIX_MARGIN_DIVISOR = 25

_FREQUENCY_TABLE_SIZE = 2**22
_FREQUENCY_SAMPLE_ONE_IN = 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    A text shorter than ``width`` words yields one shingle, or none if it has no words.
    """
    vocabulary, indices, offsets = tokenize_lowercase(texts)
    vocabulary_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary_bytes), np.uint64
    )[indices]
    # Zero-pad each text so that a short text still forms a complete shingle.
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    padded = np.zeros(len(word_hashes) + width * (len(texts) + 1), np.uint64)
    padded[np.arange(len(word_hashes)) + width * text_indices] = word_hashes
    hashes = padded[:-width].copy()
    for shift in range(1, width):
        hashes = (hashes ^ (hashes >> 32)) * _HASH_MULTIPLIER + padded[
            shift : shift - width
        ]
    shingle_sets = []
    for text_index, (start, stop) in enumerate(pairwise(offsets.tolist())):
        first = start + width * text_index
        count = max(stop - start - width + 1, min(stop - start, 1))
        sorted_hashes = np.sort(hashes[first : first + count])
        shingle_sets.append(
            np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )
        )
    return shingle_sets


def build_frequency_table(texts_df: DataFrame, width: int) -> np.ndarray:
    """Build a fixed-size table of approximate shingle log frequencies from a sample.

    The table does not affect which links are found. Accurate frequencies prevent common passages
    from generating candidate pairs.
    """

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles = np.concatenate(build_shingle_sets(batch["text"], width))
            yield pa.record_batch({"shingle": shingles.view(np.int64)})

    sample_df = texts_df.select("text").filter(
        F.xxhash64("text") % _FREQUENCY_SAMPLE_ONE_IN == 0
    )
    counts_df = (
        sample_df.mapInArrow(extract_shingles, "shingle long")
        .groupBy("shingle")
        .count()
    )
    slot = F.pmod("shingle", F.lit(_FREQUENCY_TABLE_SIZE)).cast("int").alias("slot")
    log_frequency = F.log2(F.max("count")).cast("byte").alias("level")
    log_frequencies = (
        counts_df.filter(F.col("count") > 1).groupBy(slot).agg(log_frequency).toArrow()
    )
    table = np.zeros(_FREQUENCY_TABLE_SIZE, np.int8)
    table[log_frequencies["slot"].to_numpy()] = log_frequencies["level"].to_numpy()
    return table


def select_prefix(
    shingles: np.ndarray, frequency_table: np.ndarray, threshold_percent: int
) -> np.ndarray:
    """Return the ``size - min_overlap + 1 + margin`` rarest shingles of a set for prefix filtering.

    The prefixes of two linked sets then share at least ``min(margin_a, margin_b) + 1`` shingles.
    """
    min_overlap = -(-threshold_percent * len(shingles) // 100)
    order = np.argsort(frequency_table[shingles % len(frequency_table)], kind="stable")
    return shingles[
        order[: len(shingles) - min_overlap + 1 + min_overlap // PREFIX_MARGIN_DIVISOR]
    ]
