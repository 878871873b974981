"""Queries that suggest codes for unmapped labels."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from causebridge.operators import proposals, reviews, similarity
from causebridge.operators.classification import coded_entries
from causebridge.plans.suggestions import evaluate_model, suggest_codes
from causebridge.queries.inputs import REVIEWS, InputTables, open_warehouse
from causebridge.schema import LABEL, RECORD_ID

# Reviews at or after this timestamp form the holdout set for the label model.
HOLDOUT_START = datetime(2025, 1, 1, tzinfo=UTC)


def loose_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match unmapped keys to dictionary keys, ignoring accents, punctuation and whitespace."""
    inputs = InputTables(spark, data_dir)
    return similarity.find_loose_matches(inputs.unknown_keys, inputs.resolver)


def nearest_dictionary_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three dictionary keys within edit distance 3 of each unmapped key."""
    inputs = InputTables(spark, data_dir)
    return similarity.find_nearest_labels(inputs.unknown_keys, inputs.resolver)


def spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster keys connected by single-character edits."""
    inputs = InputTables(spark, data_dir)
    return similarity.cluster_spellings(inputs.records, inputs.resolver)


def similar_master_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the full classification for titles similar to each unmapped key."""
    inputs = InputTables(spark, data_dir)
    return similarity.find_similar_titles(
        inputs.unknown_keys, coded_entries(inputs.sheet)
    )


def proposed_dictionary_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose entries for unmapped keys that are clear spelling variants of dictionary keys."""
    inputs = InputTables(spark, data_dir)
    return proposals.propose_entries(
        inputs.records, inputs.resolver, inputs.read(REVIEWS)
    )


def coder_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each human coder's abstention rate and agreement with established consensus codes."""
    return reviews.compute_coder_agreement(InputTables(spark, data_dir).read(REVIEWS))


def curate_with_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign codes to unmapped records using the coders' majority vote."""
    inputs = InputTables(spark, data_dir)
    records = inputs.records.select(RECORD_ID, LABEL)
    return reviews.curate_with_reviews(records, inputs.resolver, inputs.read(REVIEWS))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample twenty records per code and year for clinical review."""
    inputs = InputTables(spark, data_dir)
    return reviews.review_sample(inputs.records, inputs.resolver)


def label_code_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the label model on reviews before ``HOLDOUT_START`` and predict on the holdout set."""
    inputs = InputTables(spark, data_dir)
    warehouse = open_warehouse(spark, out_dir)
    return evaluate_model(
        warehouse, inputs.resolver, inputs.read(REVIEWS), HOLDOUT_START
    )


def suggest_unmapped_codes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return a predicted code and confidence score for each unmapped key."""
    inputs = InputTables(spark, data_dir)
    warehouse = open_warehouse(spark, out_dir)
    return suggest_codes(
        warehouse, inputs.records, inputs.resolver, inputs.read(REVIEWS)
    )
