"""SentencePiece encoding and decoding, with large documents distributed across tasks.

Each text is split into chunks at fixed byte offsets. Each chunk yields a transfer matrix of best
scores from its entry states to its exit states. A tree reduction of these matrices with max-plus
products determines the state at every boundary, and each chunk is then backtracked independently.
A single-chunk text has no internal boundary, so it is backtracked map-side without a shuffle.
Token ids do not depend on the chunk size.
"""

import hashlib
import math
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from causebridge.llm import columns
from causebridge.llm.batches import (
    to_binary_array,
    flatten_bytes,
    split_by_size,
    split_batches,
)
from causebridge.llm.piece_lattice import START, Lattice, Matrix, State
from causebridge.llm.piece_model import SPACE_MARK, PieceModel
from causebridge.llm.storage import materialize
from causebridge.operators.skew import salted_join

CHUNK_BYTES = 2**16

_IDS_PER_BATCH = 2**20
_CHUNK_SCHEMA = "digest binary, chunk int, before binary, body binary, after binary"
_MATRIX_ENTRY_TYPE = "struct<entering: array<int>, leaving: array<int>, score: double>"
_MATRIX_ENTRY_ARROW_TYPE = pa.struct(
    {
        "entering": pa.list_(pa.int32()),
        "leaving": pa.list_(pa.int32()),
        "score": pa.float64(),
    }
)


def encode_documents(
    docs_df: DataFrame,
    model: PieceModel,
    chunk_bytes: int = CHUNK_BYTES,
    verify: bool = False,
) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, text ``digest`` and token ``ids`` per input row.

    Null or empty text yields no ids. Out-of-vocabulary characters fall back to byte pieces. As in
    SentencePiece, U+2581 is treated as a space. Duplicate rows get the same ids, and duplicates of
    a multi-chunk text are encoded only once. Empty input yields empty output. With ``verify``, a
    ``round_trip`` column indicates whether the ids decode to exactly the original text.
    """
    max_piece_bytes = max(map(len, model.ids))
    if chunk_bytes < max_piece_bytes:
        raise ValueError(
            f"a chunk must hold the longest piece, {max_piece_bytes} bytes"
        )
    text = columns.text()
    prefix = F.when(text != "", " " if model.leading_space else "").otherwise("")
    body = F.concat(prefix, F.replace(text, F.lit(SPACE_MARK), F.lit(" "))).cast(
        "binary"
    )
    is_large = F.octet_length(text) > chunk_bytes
    small_df, large_df = (
        docs_df.filter(condition).select(
            columns.doc_id(), columns.digest(), body.alias("body")
        )
        for condition in (~is_large, is_large)
    )
    spans_df = _align_chunk_boundaries(
        materialize(_split_into_chunks(large_df, chunk_bytes, max_piece_bytes)), model
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("chunk", "ids")))
    merged_df = (
        _encode_spans(spans_df, model)
        .groupBy("digest")
        .agg(F.flatten(sorted_chunks.ids).alias("ids"))
    )
    if verify:
        decoded_digest = F.unhex(F.sha2(decode_ids(F.col("ids"), model), 256))
        merged_df = merged_df.withColumn(
            "round_trip", decoded_digest == F.col("digest")
        )
    encoded_large_df = salted_join(large_df.drop("body"), merged_df, ["digest"])
    return _encode_spans(small_df, model, verify).unionByName(encoded_large_df)


def decode_ids(ids: Column, model: PieceModel) -> Column:
    """Decode an array of token ids. Null yields an empty string, and an unknown id raises an error.

    Control pieces are dropped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    decoder = _make_decoder(model)

    @F.arrow_udf("string")
    def decode_udf(id_arrays: pa.Array) -> pa.Array:
        id_arrays = id_arrays.fill_null([])
        slices = split_by_size(id_arrays.value_lengths().to_numpy(), _IDS_PER_BATCH)
        return pa.chunked_array(
            (decoder(id_arrays[batch_slice]) for batch_slice in slices), pa.string()
        ).combine_chunks()

    return decode_udf(ids)


def max_plus_product(left: Matrix, right: Matrix) -> Matrix:
    """Combine the transfer matrices of two adjacent spans. Missing entries are minus infinity."""
    product: Matrix = {}
    for (entry_state, left_exit), left_score in left.items():
        for (right_entry, exit_state), right_score in right.items():
            if left_exit == right_entry and left_score + right_score > product.get(
                (entry_state, exit_state), -math.inf
            ):
                product[entry_state, exit_state] = left_score + right_score
    return product


def find_boundary_states(matrices: Sequence[Matrix]) -> list[State]:
    """Return the best path's state at each chunk boundary, from the start of a text to its end.

    The up-sweep multiplies adjacent matrices level by level. The down-sweep uses the entry and exit
    states of each product to recover the state between its factors.
    """
    levels = [list(matrices)]
    while len(level := levels[-1]) > 1:
        products = [max_plus_product(a, b) for a, b in zip(level[::2], level[1::2])]
        levels.append(products + level[2 * len(products) :])
    (root_matrix,) = levels.pop()
    states = [(START, 0), max(root_matrix, key=root_matrix.get)[1]]
    for level in reversed(levels):
        level_states = states[:1]
        for index, exit_state in enumerate(states[1:]):
            if len(factors := level[2 * index : 2 * index + 2]) == 2:
                level_states.append(
                    _best_middle_state(*factors, level_states[-1], exit_state)
                )
            level_states.append(exit_state)
        states = level_states
    return states


def _best_middle_state(
    left: Matrix, right: Matrix, entry_state: State, exit_state: State
) -> State:
    candidates = [
        middle
        for start, middle in left
        if start == entry_state and (middle, exit_state) in right
    ]
    return max(
        candidates,
        key=lambda middle: left[entry_state, middle] + right[middle, exit_state],
    )


def _make_decoder(model: PieceModel) -> Callable[[pa.ListArray], list[str]]:
    surfaces = pa.array(model.surfaces, pa.binary())
    prefix = " " if model.leading_space else ""

    def decode_batch(id_arrays: pa.ListArray) -> list[str]:
        list_offsets = id_arrays.offsets.to_numpy()
        data, byte_offsets = flatten_bytes(surfaces.take(id_arrays.flatten()))
        raw_texts = to_binary_array(
            data, byte_offsets[list_offsets - list_offsets[0]]
        ).to_pylist()
        return [raw.decode(errors="replace").removeprefix(prefix) for raw in raw_texts]

    return decode_batch


def _lazy_lattice(model: PieceModel) -> Callable[[], Lattice]:
    """Return a cached lattice factory, so empty partitions skip building the lookup tables."""
    return cache(partial(Lattice, model))


def _split_into_chunks(large_df: DataFrame, chunk_size: int, overlap: int) -> DataFrame:
    """Split each distinct text into chunks, distributed across tasks.

    Each chunk includes ``overlap`` bytes of context on both sides.
    """

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "body"):
            for digest, body in zip(
                batch["digest"].to_pylist(), batch["body"].to_pylist()
            ):
                starts = range(0, len(body), chunk_size)
                yield pa.record_batch(
                    {
                        "digest": [digest] * len(starts),
                        "chunk": np.arange(len(starts), dtype=np.int32),
                        "before": [
                            body[max(start - overlap, 0) : start] for start in starts
                        ],
                        "body": [body[start : start + chunk_size] for start in starts],
                        "after": [
                            body[start + chunk_size : start + chunk_size + overlap]
                            for start in starts
                        ],
                    }
                )

    return (
        large_df.select("digest", "body")
        .mapInArrow(split_texts, _CHUNK_SCHEMA)
        .distinct()
    )


def _align_chunk_boundaries(chunks_df: DataFrame, model: PieceModel) -> DataFrame:
    """Align both ends of each chunk's ``body`` to piece boundaries on the best path."""

    def compute_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_lattice = _lazy_lattice(model)
        for batch in split_batches(batches, "body"):
            texts = list(
                zip(*(batch[name].to_pylist() for name in ("before", "body", "after")))
            )
            entries = [
                [(*states, score) for states, score in matrix.items()]
                for matrix in get_lattice().transfer_matrices(texts)
            ]
            matrix_array = pa.array(entries, pa.list_(_MATRIX_ENTRY_ARROW_TYPE))
            yield batch.select(["digest", "chunk"]).append_column(
                "matrix", matrix_array
            )

    def compute_offsets(chunk_table: pa.Table) -> pa.Table:
        chunk_table = chunk_table.sort_by("chunk")
        chunk_matrices = [
            {(tuple(e["entering"]), tuple(e["leaving"])): e["score"] for e in entries}
            for entries in chunk_table["matrix"].to_pylist()
        ]
        offsets = pa.array(
            [offset for _, offset in find_boundary_states(chunk_matrices)], pa.int32()
        )
        offset_table = chunk_table.drop_columns("matrix").append_column(
            "skip", offsets[:-1]
        )
        return offset_table.append_column("extend", offsets[1:])

    matrices_df = chunks_df.mapInArrow(
        compute_matrices,
        f"digest binary, chunk int, matrix array<{_MATRIX_ENTRY_TYPE}>",
    )
    # Group size is bounded: a text has at most 2**31 bytes, with only a few small rows per chunk.
    offsets_df = matrices_df.groupBy("digest").applyInArrow(
        compute_offsets, "digest binary, chunk int, skip int, extend int"
    )
    length = F.length("body") + F.col("extend") - F.col("skip")
    span = F.substring(F.concat("body", "after"), F.col("skip") + 1, length)
    return chunks_df.join(offsets_df, ["digest", "chunk"]).select(
        "digest", "chunk", span.alias("body")
    )


def _encode_spans(
    spans_df: DataFrame, model: PieceModel, verify: bool = False
) -> DataFrame:
    """Replace each ``body`` with the token ``ids`` on its best path.

    Unchunked texts are verified in the same pass to avoid a second Python worker per task.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_lattice = _lazy_lattice(model)
        decoder = _make_decoder(model)
        for batch in split_batches(batches, "body", 2**22):
            batch = batch.drop_columns("body").append_column(
                "ids", get_lattice().encode(batch["body"])
            )
            if verify:
                digests = [
                    hashlib.sha256(text.encode()).digest()
                    for text in decoder(batch["ids"])
                ]
                digest_matches = pc.equal(batch["digest"], pa.array(digests))
                batch = batch.append_column("round_trip", digest_matches)
            yield batch

    added_fields = "ids array<int>, round_trip boolean" if verify else "ids array<int>"
    return spans_df.mapInArrow(
        encode_batches, f"{spans_df.drop('body').schema.toDDL()}, {added_fields}"
    )
