"""Propose dictionary entries for unmapped labels that have an unambiguous match."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from causebridge.functions.columns import most_frequent, sum_columns
from causebridge.functions.lines import has_key, is_mapped
from causebridge.operators.curation import aggregate_by_label
from causebridge.operators.ordering import first_per_group
from causebridge.operators.reviews import find_majority_verdicts, count_review_votes
from causebridge.operators.similarity import find_loose_matches, edit_distance_join
from causebridge.schema import CODE, ENTRY_MAPPING_COLUMNS, KEY, LABEL
from causebridge.sources.scratch import materialize

# Beyond this edit distance, a label is as likely to be a different cause as a typo.
MAX_EDIT_DISTANCE = 2
# A single edit can change the meaning of a shorter word, such as an abbreviation or a grade.
MIN_WORD_LENGTH = 5


def propose_entries(
    records: DataFrame, resolver: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Propose an entry for each unmapped key that is a spelling variant of a known key.

    A key qualifies if it differs from a known key only in accents, punctuation and spacing, or by
    one typo in each of at most two long words. All known keys that match it, loosely or within two
    edits, must have the same mapping. If coders have voted on the key, their majority must agree
    with that code, and the proposal is marked ``confirmed``. The proposal copies the mapping under
    the key's most frequent spelling, so adding it maps exactly the key's ``records``.
    """
    unmapped = materialize(
        aggregate_by_label(records, resolver)
        .filter(has_key() & ~is_mapped())
        .groupBy(KEY)
        .agg(
            *sum_columns("records"),
            most_frequent(F.col(LABEL), F.col("records")).alias("spelling")
        )
    )
    loose_matches = find_loose_matches(unmapped, resolver).select(
        KEY, "candidate", F.lit(True)
    )
    fuzzy_matches = edit_distance_join(unmapped, resolver, MAX_EDIT_DISTANCE).select(
        KEY, "candidate", _is_simple_typo()
    )
    mappings = resolver.select(KEY, F.struct(*ENTRY_MAPPING_COLUMNS)).toDF(
        "candidate", "means"
    )
    key_window = Window.partitionBy(KEY)
    unambiguous = (
        loose_matches.union(fuzzy_matches)
        .toDF(KEY, "candidate", "is_plain")
        .join(mappings, "candidate")
        .withColumn(
            "agreed", F.min("means").over(key_window) == F.max("means").over(key_window)
        )
        .filter("agreed AND is_plain")
    )
    confirmed = F.equal_null("verdict", F.col("means")[CODE])
    return (
        first_per_group(unambiguous, [KEY], "candidate")
        .join(unmapped, KEY)
        .join(find_majority_verdicts(reviews), KEY, "left")
        .join(
            count_review_votes(reviews)
            .select(KEY, F.lit(True).alias("voted"))
            .distinct(),
            KEY,
            "left",
        )
        .filter(F.col("voted").isNull() | confirmed)
        .select(
            F.col("spelling").alias("glosa_original"),
            "means.*",
            F.col("candidate").alias("respells"),
            "records",
            confirmed.alias("confirmed"),
        )
    )


def _is_simple_typo() -> Column:
    """Check that only the candidate's long words changed, each by one edit or transposition."""
    changed_words = F.array_except(F.split("candidate", " "), F.split(KEY, " "))
    same_letters = F.sort_array(F.split(KEY, "")) == F.sort_array(
        F.split("candidate", "")
    )
    num_typos = F.when(same_letters, 1).otherwise(F.col("distance"))
    return (num_typos <= F.size(changed_words)) & F.forall(
        changed_words, lambda w: F.length(w) >= MIN_WORD_LENGTH
    )
