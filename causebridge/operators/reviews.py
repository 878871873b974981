"""Sample records for manual review and derive codes from the coders' majority verdicts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from causebridge.functions.columns import named, present, sum_columns
from causebridge.functions.dates import care_year
from causebridge.functions.lines import has_key, is_mapped
from causebridge.operators.curation import coded
from causebridge.operators.joins import lookup_join
from causebridge.operators.keys import common_spellings, with_cached_key, with_key
from causebridge.operators.ordering import top_per_group
from causebridge.schema import CODE, KEY, LABEL, RECORD_ID
from causebridge.sources.scratch import materialize

ASSIGNED_CODE = "codigo_asignado"


def count_review_votes(reviews: DataFrame) -> DataFrame:
    """Count the ``votes`` for each key and code. Duplicate reviews are counted once."""
    by_spelling = (
        reviews.filter(present(ASSIGNED_CODE))
        .groupBy(LABEL, F.col(ASSIGNED_CODE).alias(CODE))
        .agg(F.count_distinct("revision_id").alias("votes"))
    )
    return (
        with_key(by_spelling)
        .filter(has_key())
        .groupBy(KEY, CODE)
        .agg(*sum_columns("votes"))
    )


def find_majority_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the keys for which one code, the ``verdict``, has more than half of the ``votes``."""
    return (
        count_review_votes(reviews)
        .groupBy(KEY)
        .agg(
            F.max(F.struct("votes", CODE)).alias("leader"), F.sum("votes").alias("cast")
        )
        .filter(2 * F.col("leader.votes") > F.col("cast"))
        .select(KEY, F.col("leader")[CODE].alias("verdict"), "leader.votes")
    )


def compute_coder_agreement(reviews: DataFrame, min_coders: int = 2) -> DataFrame:
    """Compute each coder's total and uncoded reviews and leave-one-out agreement rate.

    Agreement is measured against the other coders' majority verdict. Each coder with a non-null id
    gets one vote per distinct code they assigned to a key. A verdict requires votes from at least
    ``min_coders`` other coders, and more than half of the other coders' votes.
    """
    deduplicated = reviews.select(
        "revision_id", "revisor_id", LABEL, ASSIGNED_CODE
    ).distinct()
    keyed = materialize(
        with_cached_key(deduplicated, spellings=common_spellings(reviews)).drop(LABEL)
    )
    votes = (
        keyed.filter(has_key() & present(ASSIGNED_CODE)).drop("revision_id").distinct()
    )
    by_code = votes.groupBy(KEY, ASSIGNED_CODE).agg(
        F.count("revisor_id").alias("votes")
    )
    # The collected list is bounded: each key has at most one entry per code.
    entries = F.collect_list(F.struct("votes", ASSIGNED_CODE))
    vote_counts = by_code.groupBy(KEY).agg(entries.alias("all"))
    codes_by_coder = votes.groupBy(KEY, "revisor_id").agg(
        F.collect_set(ASSIGNED_CODE).alias("own")
    )

    def exclude_own_vote(entry: Column) -> Column:
        is_own = present("revisor_id") & F.array_contains("own", entry[ASSIGNED_CODE])
        return entry.withField("votes", entry.votes - is_own.cast("int"))

    other_votes = F.transform("all", exclude_own_vote)
    top_entry = F.array_max(other_votes)
    total_votes = F.aggregate(
        other_votes, F.lit(0).cast("long"), lambda acc, entry: acc + entry.votes
    )
    verdicts = materialize(
        lookup_join(codes_by_coder, materialize(vote_counts), [KEY])
        .filter((top_entry.votes >= min_coders) & (2 * top_entry.votes > total_votes))
        .select(KEY, "revisor_id", top_entry[ASSIGNED_CODE].alias("verdict"))
    )
    agrees = F.col(ASSIGNED_CODE) == F.col("verdict")
    return (
        lookup_join(keyed, verdicts, [KEY, "revisor_id"], nulls_match=True)
        .groupBy("revisor_id")
        .agg(
            F.count("*").alias("reviews"),
            F.count_if(F.col(ASSIGNED_CODE).isNull()).alias("gave_up"),
            F.count(agrees).alias("compared"),
            F.avg(agrees.cast("int")).alias("agreement"),
        )
    )


def curate_with_reviews(
    records: DataFrame, resolver: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Add each record's code and its ``source``: the dictionary, falling back to a verdict."""
    verdicts = materialize(
        find_majority_verdicts(reviews).join(resolver, KEY, "left_anti")
    )
    source = (
        F.when(is_mapped(), "dictionary")
        .when(F.col("verdict").isNotNull(), "review")
        .otherwise("none")
    )
    coded_records = coded(records, resolver.select(KEY, CODE))
    return lookup_join(coded_records, verdicts, [KEY]).select(
        *map(named, coded_records.drop(KEY, CODE).columns),
        F.coalesce(CODE, "verdict").alias(CODE),
        source.alias("source"),
        "votes",
    )


def review_sample(
    records: DataFrame, resolver: DataFrame, size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible stratified random sample of ``size`` records per code and year.

    The sampling unit is a distinct (record id, label) pair. Units with the lowest hashes are
    selected, so the sample is unaffected by row order or task retries. ``weight`` is the number of
    units that each sampled unit represents.
    """
    stratum = [CODE, "year"]
    spellings = materialize(common_spellings(records))
    population = coded(records, resolver, spellings).select(
        CODE, care_year(), RECORD_ID, LABEL
    )
    # Hash the label to shrink the shuffle. It only needs to distinguish labels within a record id.
    num_units = F.count_distinct(RECORD_ID, F.xxhash64(LABEL))
    sizes = materialize(
        population.groupBy(*stratum).agg(num_units.alias("stratum_size"))
    )
    sample_hash = F.xxhash64(F.lit(seed), RECORD_ID, LABEL)
    # Prefilter to low hashes before sorting. Fewer than ``size`` pass with probability below 1e-40.
    has_low_hash = (sample_hash / 2.0**64 + 0.5) * F.col(
        "stratum_size"
    ) <= 4 * size + 100
    candidates = lookup_join(
        population, sizes, stratum, "inner", nulls_match=True
    ).filter(has_low_hash)
    sampled = top_per_group(
        candidates.distinct(), stratum, [sample_hash, RECORD_ID, LABEL], size, "draw_no"
    )
    weight = F.try_divide("stratum_size", F.least("stratum_size", F.lit(size))).alias(
        "weight"
    )
    return sampled.select(*stratum, "draw_no", RECORD_ID, LABEL, "stratum_size", weight)
