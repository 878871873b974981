"""Named corpus queries, each applying one operator to a full table in the input directory."""

import os
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from causebridge.llm import columns
from causebridge.llm.chat import format_conversations
from causebridge.llm.exact_dedup import find_duplicates
from causebridge.llm.jaccard_join import near_duplicate_groups
from causebridge.llm.language_id import fit_language_id_model, predict_languages
from causebridge.llm.language_model import score_documents
from causebridge.llm.mixing import MixPlan, Source, mix_sources
from causebridge.llm.piece_model import PieceModel, load_piece_model
from causebridge.llm.quality import assess_quality, fit_references
from causebridge.llm.sharding import assign_shards
from causebridge.llm.tokenization import encode_documents
from causebridge.sources import files

SHARDS = 8
PIECE_MODEL_FILE = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (3, 1, 2)


def read_input_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def build_default_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus, capped at two epochs, with weights assigned round-robin."""

    def assign_weights(sources: Sequence[Source]) -> dict[Source, float]:
        return dict(zip(sources, cycle(SOURCE_WEIGHTS)))

    return mix_sources(docs, assign_weights, budget=1.5, max_epochs=2)


def load_default_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the 32,000-piece vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    model_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return load_piece_model(files.join(model_dir, PIECE_MODEL_FILE))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on six of seven folds of the corpus."""
    return score_documents(
        read_input_table(spark, data_dir), held_out=columns.in_fold(7, 2)
    )


def piece_encoding(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    docs = read_input_table(spark, data_dir)
    model = load_default_piece_model(tokenizer_dir)
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    encoded = encode_documents(docs, model, verify=True)
    return encoded.select("doc_id", "ids", n_tokens, "round_trip")


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with training spans, dropping prefixes of longer ones."""
    return format_conversations(read_input_table(spark, data_dir, "conversations"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the largest id among documents with identical text."""
    sha256 = F.lower(F.hex("digest")).alias("text_sha256")
    dedup_results = find_duplicates(read_input_table(spark, data_dir))
    return dedup_results.select("doc_id", "keep_id", "group_size", "kept", sha256)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and flags, using references fitted on the corpus."""
    docs = read_input_table(spark, data_dir)
    assessed = assess_quality(
        docs.select("doc_id", "text", "lang"), fit_references(docs)
    )
    return assessed.select("row.doc_id", *assessed.columns[1:])


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the corpus from training."""
    docs = read_input_table(spark, data_dir)
    held_out = columns.in_fold(4, 2)
    predictions = predict_languages(docs, fit_language_id_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words the default mix selects from each document, and their slots."""
    documents = build_default_mix(read_input_table(spark, data_dir)).documents
    return documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "slots"
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position after a uniform shuffle into shards of equal row count."""
    text_bytes = columns.text().cast("binary")
    sharded = assign_shards(read_input_table(spark, data_dir), SHARDS)
    return sharded.select("row.doc_id", "row.text", "shard", "slot").select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the smallest id in its connected component and its link count."""
    groups = near_duplicate_groups(read_input_table(spark, data_dir), count_links=True)
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")
