"""Train, evaluate and apply the label model. Predictions are never written to the curated table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from causebridge.errors import InvalidDataError
from causebridge.operators.classifier import (
    accuracy,
    predict_codes,
    predict_reviews,
    train_model,
)
from causebridge.operators.curation import unmapped_keys
from causebridge.plans.build import report_metrics
from causebridge.plans.warehouse import Warehouse
from causebridge.sources.tables import StoredTable


def evaluate_model(
    warehouse: Warehouse, resolver: DataFrame, reviews: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on reviews before ``cutoff``; write and return predictions for the holdout reviews."""
    is_train = F.col("revisado_en") < F.lit(cutoff)
    model = _train_and_save_model(
        warehouse.table("models", "evaluation"), resolver, reviews.filter(is_train)
    )
    predictions = warehouse.report("model_predictions")
    summary = warehouse.report("model_accuracy")
    predictions.overwrite(predict_reviews(reviews.filter(~is_train), model))
    summary.overwrite(accuracy(predictions.read()))
    report_metrics("label model", summary.read())
    return predictions.read()


def suggest_codes(
    warehouse: Warehouse, records: DataFrame, resolver: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Train on all reviews; write and return a code and confidence for every unmapped key."""
    model = _train_and_save_model(
        warehouse.table("models", "suggestion"), resolver, reviews
    )
    predictions = predict_codes(unmapped_keys(records, resolver), model)
    suggestions = warehouse.table("suggested_codes")
    suggestions.overwrite(
        predictions.withColumnRenamed("predicted_code", "suggested_code")
    )
    return suggestions.read()


def _train_and_save_model(
    table: StoredTable, resolver: DataFrame, reviews: DataFrame
) -> DataFrame:
    table.overwrite(train_model(resolver, reviews))
    model = table.read()
    if model.isEmpty():
        raise InvalidDataError(
            "neither the dictionary nor the reviews hold a coded label"
        )
    return model
