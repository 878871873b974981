"""From raw documents to token ids: filter, de-duplicate twice, mix the sources, and encode.

Each stage takes the Spark session, the previous stage's output and the input directory. All stages
but the last preserve their input columns. The first stage drops null and empty texts, and the second
drops duplicate rows. An empty input produces an empty output at every stage.
"""

import json
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from causebridge.llm.exact_dedup import drop_duplicates
from causebridge.llm.jaccard_join import drop_near_duplicates
from causebridge.llm.mixing import get_mixed_documents
from causebridge.llm.quality import drop_low_quality, fit_references
from causebridge.llm.queries import (
    read_input_table,
    build_default_mix,
    load_default_piece_model,
)
from causebridge.llm.stages import run_stages
from causebridge.llm.storage import materialize
from causebridge.llm.tokenization import encode_documents
from causebridge.session import create_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short, repetitive or unlike the corpus's own prose."""
    return drop_low_quality(docs, fit_references(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, keeping the row with the largest ID."""
    return drop_duplicates(docs)


def jaccard_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times, interleaving sources according to their weights."""
    return get_mixed_documents(docs, build_default_mix(docs))


def piece_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return ``doc_id, ids, n_tokens``."""
    encoded_df = encode_documents(docs, load_default_piece_model())
    return encoded_df.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("jaccard_join", jaccard_join),
    ("source_mixing", source_mixing),
    ("piece_encoding", piece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output."""
    docs = read_input_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Write each stage's result to the output directory and print the row counts as JSON."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--out", required=True, help="the folder for one table per stage"
    )
    parser.add_argument(
        "--resume", action="store_true", help="keep finished, up-to-date stages"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or create_session()
    print(json.dumps(run_stages(spark, STAGES, args.data, args.out, args.resume)))


if __name__ == "__main__":
    main()
