import os

import pyarrow.parquet as pq
import pytest

from causebridge.llm.queries import load_default_piece_model
from causebridge.operators.skew import HOT_KEY_SETTING
from tests.llm.support import table
from tests.support import settings


@pytest.fixture
def folder_with(tmp_path_factory):
    """Provide a factory that writes ``documents`` to a new directory and returns that directory."""

    def write_documents(rows: list[tuple]) -> str:
        corpus_dir = tmp_path_factory.mktemp("corpus")
        pq.write_table(table(rows), corpus_dir / "documents.parquet")
        return str(corpus_dir)

    return write_documents


@pytest.fixture
def hot_keys(spark):
    """Treat any key with more than three rows as hot, and disable automatic broadcast joins."""
    with settings(
        spark, {HOT_KEY_SETTING: 3, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the vocabularies")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def pieces(tokenizer_dir):
    return load_default_piece_model(tokenizer_dir)
