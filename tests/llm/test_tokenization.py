import random
from functools import reduce
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from causebridge.llm import queries
from causebridge.llm.piece_lattice import Lattice
from causebridge.llm.piece_model import load_piece_model
from causebridge.llm.tokenization import (
    find_boundary_states,
    decode_ids,
    encode_documents,
    max_plus_product,
)
from tests.llm.support import documents, make_edge_case_rows, generate_text

FRAGMENTS = [
    *"a= \n-.é漢🙂𝒳\x00",
    "  ",
    "the",
    "ing",
    "tion",
    "<s>",
    "====",
    "aaaaa",
    "ов",
    "\r\n",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), min_size=1, max_size=150).map("".join)
# Repetitive strings where the tokens at one end depend on the characters at the other.
RUNS = [
    " " * 333,
    "a" * 301,
    "=" * 257 + "x",
    "ab" * 150,
    "theinternationalisation" * 15,
]


@pytest.fixture(scope="module")
def model_file(tokenizer_dir) -> Path:
    return Path(tokenizer_dir, queries.PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module")
def lattice(pieces):
    return Lattice(pieces)


def compute_transfer_matrices(lattice, data: bytes, chunk_size: int):
    chunks = [
        (data[:i], data[i : i + chunk_size], data[i + chunk_size : i + 2 * chunk_size])
        for i in range(0, len(data), chunk_size)
    ]
    return lattice.transfer_matrices(chunks)


def encode_in_chunks(lattice, text: str, chunk_size: int = 50) -> list[int]:
    data = f" {text}".encode()
    states = find_boundary_states(compute_transfer_matrices(lattice, data, chunk_size))
    splits = [i * chunk_size + offset for i, (_, offset) in enumerate(states)]
    return (
        lattice.encode(pa.array([data[a:b] for a, b in pairwise(splits)]))
        .flatten()
        .to_pylist()
    )


def best_score(model, text: str) -> float:
    best = [0.0]
    for end in range(1, len(text) + 1):
        pieces = (
            (start, text[start:end].encode()) for start in range(max(end - 16, 0), end)
        )
        in_vocab = [
            (start, model.ids[piece]) for start, piece in pieces if piece in model.ids
        ]
        best.append(
            max(best[start] + model.scores[piece_id] for start, piece_id in in_vocab)
        )
    return best[-1]


@settings(max_examples=150, deadline=None)
@given(
    TEXTS
    | st.sampled_from(RUNS)
    | st.text(min_size=1).filter(lambda text: "▁" not in text)
)
def test_full_and_chunked_encoding_match_sentencepiece(lattice, library, text):
    assert lattice.encode(pa.array([f" {text}"])).to_pylist() == [library.encode(text)]
    assert encode_in_chunks(lattice, text) == library.encode(text)


def test_encoding_random_piece_sequences_matches_sentencepiece(
    lattice, library, pieces
):
    rng, vocab = random.Random(0), list(pieces.ids)
    texts = [b"".join(rng.choices(vocab, k=6)).decode() for _ in range(20_000)]
    ids = lattice.encode(pa.array([f" {text}" for text in texts])).to_pylist()
    assert ids == library.encode(texts)


def test_transfer_matrix_product_is_associative(lattice):
    matrices = compute_transfer_matrices(
        lattice, ("a" * 130 + " " * 140 + generate_text(1)).encode(), 50
    )
    right_fold = reduce(
        lambda right, left: max_plus_product(left, right), reversed(matrices)
    )
    assert reduce(max_plus_product, matrices) == right_fold != {}


def test_unigram_segmentation_is_optimal(model_file, tmp_path):
    # The appended protobuf field overrides the model type in the trainer spec.
    (path := tmp_path / "unigram.model").write_bytes(
        model_file.read_bytes() + b"\x12\x02\x18\x01"
    )
    model = load_piece_model(str(path))
    processor = SentencePieceProcessor(model_file=str(path))
    lattice = Lattice(model)
    assert not model.is_bpe
    for text in [*RUNS[1:], generate_text(1), generate_text(2, lang="bb")]:
        ids, reference_ids = encode_in_chunks(lattice, text), processor.encode(text)
        assert processor.decode(ids) == text
        assert sum(model.scores[i] for i in ids) == best_score(model, f" {text}")
        assert sum(model.scores[i] for i in ids) >= sum(
            model.scores[i] for i in reference_ids
        )


def test_rejects_model_with_lossy_normalization(model_file, tmp_path):
    # The appended protobuf field enables removal of extra whitespace.
    (path := tmp_path / "lossy.model").write_bytes(
        model_file.read_bytes() + b"\x1a\x02\x20\x01"
    )
    with pytest.raises(ValueError, match="lossless"):
        load_piece_model(str(path))


def test_distributed_chunked_encoding_matches_sentencepiece(
    spark, pieces, library, hot_keys
):
    texts = [
        *RUNS,
        generate_text(1, 400, "cc"),
        "𝒳🙂" * 60,
        "a▁b",
        *[generate_text(2)] * 6,
        "",
        None,
    ]
    encoded = encode_documents(
        documents(spark, list(enumerate(texts))), pieces, chunk_bytes=64
    )
    assert dict(encoded.select("doc_id", "ids").collect()) == {
        doc_id: library.encode(text or "") for doc_id, text in enumerate(texts)
    }


def test_edge_case_rows_round_trip(spark, folder_with, library):
    rows = queries.piece_encoding(spark, folder_with(make_edge_case_rows())).collect()
    assert all(row.round_trip for row in rows)
    assert sorted(row.ids for row in rows) == sorted(
        library.encode(r[1] or "") for r in make_edge_case_rows()
    )
    assert queries.piece_encoding(spark, folder_with([])).count() == 0


def test_decoding_drops_control_tokens_and_replaces_invalid_utf8(
    spark, pieces, library
):
    sequences = [[1, *library.encode("Hi there"), 2], [pieces.byte_ids[0xE2]], [], None]
    ids_df = spark.createDataFrame([(ids,) for ids in sequences], "ids array<int>")
    texts = [
        row[0] for row in ids_df.select(decode_ids(F.col("ids"), pieces)).collect()
    ]
    assert texts == ["Hi there", "�", "", ""]
