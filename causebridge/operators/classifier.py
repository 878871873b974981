"""Predict codes for misspelt labels with a naive Bayes model over character trigrams.

Classes are wordings rather than codes: each is a dictionary key plus similar reviewed spellings.
This stops a frequently reviewed wording from diluting the trigrams of the code's other wordings.

The model is a table with one row per trigram and class, so training is an aggregation, scoring is
a join, and neither the vocabulary nor the set of codes has to fit on one machine. Weights are
integers, which makes their sums, and thus the predictions, independent of partitioning.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from causebridge.functions.columns import sum_columns
from causebridge.functions.lines import has_key
from causebridge.functions.text import character_ngrams
from causebridge.operators.fanout import spread, with_row_ids
from causebridge.operators.joins import lookup_join
from causebridge.operators.keys import common_spellings, label_keys, with_cached_key
from causebridge.operators.reviews import ASSIGNED_CODE, count_review_votes
from causebridge.schema import CODE, KEY, LABEL
from causebridge.sources.scratch import materialize

# Number of review votes that a dictionary entry counts as.
DICTIONARY_WEIGHT = 5
# Probability assigned to a trigram never observed with a code.
SMOOTHING = 1e-4
# Minimum trigram Jaccard similarity for assigning a reviewed key to a wording.
MIN_SIMILARITY = 0.3
# Reviews that match none of their code's wordings form an outlier class. Many are mislabelled, so
# the class is penalised with this pseudo-count of non-matching trigrams.
OUTLIER_PENALTY = 100

_FIXED_POINT_SCALE = 10_000


def _trigrams() -> Column:
    """Return the key's trigrams, including start and end markers."""
    return character_ngrams(F.concat(F.lit("^"), KEY, F.lit("$")), 3)


def train_model(resolver: DataFrame, reviews: DataFrame) -> DataFrame:
    """Train the model on the resolver's keys and the coded reviews.

    ``evidence`` is a trigram's log-likelihood for a ``wording``, relative to that of an unseen
    trigram. ``presence`` is its relative frequency in that wording's spellings. Each key is
    weighted by the square root of its votes so that heavily reviewed keys do not dominate.
    """
    dictionary_votes = resolver.select(
        KEY, CODE, F.lit(DICTIONARY_WEIGHT).alias("votes")
    )
    damped_votes = F.col("votes") / F.sqrt(F.sum("votes").over(Window.partitionBy(KEY)))
    examples = spread(
        count_review_votes(reviews).unionByName(dictionary_votes), KEY
    ).withColumns(
        {"votes": F.ceil(damped_votes * _FIXED_POINT_SCALE), "grams": _trigrams()}
    )
    trigram_counts = materialize(
        _with_nearest_wording(examples, resolver)
        .select(F.explode("grams").alias("gram"), CODE, "wording", "is_stray", "votes")
        .groupBy("gram", CODE, "wording", "is_stray")
        .agg(*sum_columns("votes"))
    )
    votes = F.col("votes")
    class_stats = trigram_counts.groupBy("wording").agg(
        F.sum(votes).alias("all"), F.max(votes).alias("support")
    )
    penalty = F.col("is_stray").cast("int") * OUTLIER_PENALTY * _FIXED_POINT_SCALE
    evidence = F.log1p(votes / (F.col("all") + penalty) / SMOOTHING)
    return lookup_join(trigram_counts, class_stats, ["wording"]).select(
        "gram",
        CODE,
        "wording",
        F.floor(evidence * _FIXED_POINT_SCALE).alias("evidence"),
        F.floor(votes / F.col("support") * _FIXED_POINT_SCALE).alias("presence"),
        "support",
    )


def _with_nearest_wording(examples: DataFrame, resolver: DataFrame) -> DataFrame:
    """Assign each key to its code's most similar ``wording``; flag outliers with ``is_stray``."""

    def score_similarity(candidate: Column) -> Column:
        overlap = F.size(F.array_intersect("grams", candidate.grams))
        similarity = overlap / F.size(F.array_union("grams", candidate.grams))
        return F.struct(similarity.alias("likeness"), candidate[KEY].alias(KEY))

    wordings = F.collect_list(F.struct(KEY, _trigrams().alias("grams"))).alias(
        "wordings"
    )
    joined = lookup_join(examples, resolver.groupBy(CODE).agg(wordings), [CODE])
    scored = joined.withColumn(
        "nearest", F.array_max(F.transform("wordings", score_similarity))
    )
    wording = F.when(F.col("nearest.likeness") >= MIN_SIMILARITY, F.col("nearest")[KEY])
    return scored.withColumns(
        {"wording": F.xxhash64(CODE, wording), "is_stray": wording.isNull()}
    )


def predict_codes(keys: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_code`` and a ``confidence`` from 0 to 1 to a table of distinct keys.

    Confidence is high only if the key is similar to that code's labels and the margin over the
    runner-up is large. A key with no known trigrams gets the highest-support code and confidence 0.
    """
    keys_with_ids = with_row_ids(keys.withColumn("_grams", _trigrams()), "_id")
    trigrams = spread(keys_with_ids, "_id").select(
        "_id", F.explode("_grams").alias("gram")
    )
    rank_window = Window.partitionBy("_id").orderBy(F.desc("evidence"), CODE)
    top_predictions = (
        lookup_join(trigrams, model.drop("support"), ["gram"], "inner")
        .groupBy("_id", CODE, "wording")
        .agg(*sum_columns("evidence", "presence"))
        .groupBy("_id", CODE)
        .agg(F.max("evidence").alias("evidence"), F.max("presence").alias("presence"))
        .withColumn(
            "lead", F.col("evidence") - F.lead("evidence", default=0).over(rank_window)
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") == 1)
        .select(
            "_id",
            F.struct(F.col(CODE).alias("code"), "presence", "lead").alias("_best"),
        )
    )
    similarity_score = F.col("_best.presence") / _FIXED_POINT_SCALE / F.size("_grams")
    margin_score = F.tanh(
        F.col("_best.lead") / _FIXED_POINT_SCALE / F.sqrt(F.size("_grams"))
    )
    fallback_code = model.agg(F.max(F.struct("support", CODE))[CODE]).scalar()
    return keys_with_ids.join(top_predictions, "_id", "left").select(
        *keys.columns,
        F.coalesce("_best.code", fallback_code).alias("predicted_code"),
        F.zeroifnull(similarity_score * margin_score).alias("confidence"),
    )


def predict_reviews(reviews: DataFrame, model: DataFrame) -> DataFrame:
    """Return the assigned and predicted codes for each distinct review with a non-empty key."""
    keys = label_keys(reviews).filter(has_key()).select(KEY).distinct()
    distinct_reviews = reviews.select("revision_id", LABEL, ASSIGNED_CODE).distinct()
    predictions = materialize(predict_codes(keys, model))
    keyed = with_cached_key(distinct_reviews, spellings=common_spellings(reviews))
    return lookup_join(keyed, predictions, [KEY], "inner").drop(KEY)


def accuracy(predicted_reviews: DataFrame) -> DataFrame:
    """Return one row with the number of coded reviews and the model's accuracy on them."""
    is_correct = F.col("predicted_code") == F.col(ASSIGNED_CODE)
    return predicted_reviews.agg(
        F.count(ASSIGNED_CODE).alias("coded_reviews"),
        F.avg(is_correct.cast("int")).alias("accuracy"),
    )
