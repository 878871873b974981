"""Fuzzy match suggestions for labels missing from the dictionary. Curation uses exact matches only.

To avoid cross joins, each function joins on blocking keys that every true match is guaranteed to
share, so no match is missed. ``unmapped`` is the output of ``curation.unmapped_keys``.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from causebridge.functions.columns import evaluate_once, sum_columns
from causebridge.functions.lines import has_key
from causebridge.functions.text import character_ngrams, loose_form
from causebridge.operators.classification import deduplicate_codes
from causebridge.operators.components import connected_components
from causebridge.operators.fanout import spread, with_row_ids
from causebridge.operators.joins import broadcast_if_small, lookup_join
from causebridge.operators.keys import label_keys, with_key
from causebridge.operators.ordering import top_per_group
from causebridge.schema import CODE, KEY, STEM_CODE
from causebridge.sources.scratch import materialize

# Number of rare trigrams two strings must share before their full trigram sets are compared.
_MIN_PREFIX_MATCHES = 3


def find_loose_matches(unmapped: DataFrame, resolver: DataFrame) -> DataFrame:
    """Match unmapped keys to resolver keys, ignoring accents, punctuation and spacing."""
    window = Window.partitionBy("loose")
    candidates = (
        resolver.select(
            F.col(KEY).alias("candidate"), CODE, loose_form(KEY).alias("loose")
        )
        .filter(F.col("loose") != "")
        .withColumn("ambiguous", F.min(CODE).over(window) != F.max(CODE).over(window))
    )
    normalized = unmapped.withColumn("loose", evaluate_once(loose_form(KEY)))
    matches = lookup_join(normalized, candidates, ["loose"], "inner")
    return matches.select(KEY, "candidate", CODE, "records", "ambiguous")


def edit_distance_join(
    unmapped: DataFrame, resolver: DataFrame, max_distance: int
) -> DataFrame:
    """Join each unmapped key to every resolver ``candidate`` within ``max_distance`` edits.

    Each resolver key is split into ``max_distance + 1`` segments. A match must contain at least
    one segment unchanged near its original position, so segments serve as join keys (Pass-Join;
    Li, Deng, Wang and Feng, VLDB 2011).
    """
    segment = F.col("piece")
    length = F.length("candidate")
    length_diff = F.col("growth")

    def offset(index: Column) -> Column:
        return F.floor(length * index / (max_distance + 1)).cast("int")

    remaining_edits = max_distance - segment
    segments = (
        resolver.select(F.col(KEY).alias("candidate"), CODE)
        .withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(max_distance))))
        .withColumn(
            "growth", F.explode(F.sequence(F.lit(-max_distance), F.lit(max_distance)))
        )
        .withColumn("shift", F.explode(F.sequence(-segment, segment)))
        .filter(F.abs(length_diff - F.col("shift")) <= remaining_edits)
        .withColumn("width", offset(segment + 1) - offset(segment))
        .select(
            "candidate",
            CODE,
            (length + length_diff).alias("key_length"),
            F.struct(
                (offset(segment) + F.col("shift") + 1).alias("start"), "width"
            ).alias("place"),
            F.substr("candidate", offset(segment) + 1, "width").alias("text"),
        )
    )
    positions = segments.select("key_length", "place").distinct()
    keys_with_length = unmapped.withColumn("key_length", F.length(KEY))
    probes = lookup_join(
        keys_with_length, positions, ["key_length"], "inner"
    ).withColumn("text", F.substr(KEY, "place.start", "place.width"))
    return (
        lookup_join(probes, segments, ["key_length", "place", "text"], "inner")
        .select(KEY, "records", "candidate", CODE)
        .distinct()
        .withColumn(
            "distance", evaluate_once(F.levenshtein(KEY, "candidate", max_distance))
        )
        .filter(F.col("distance") >= 0)
    )


def find_nearest_labels(
    unmapped: DataFrame, resolver: DataFrame, max_distance: int = 3, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` nearest candidates per unmapped key, with their rank in ``choice``."""
    matches = edit_distance_join(unmapped, resolver, max_distance)
    nearest = top_per_group(matches, [KEY], ["distance", "candidate"], top_n, "choice")
    return nearest.select(KEY, "choice", "candidate", "distance", CODE, "records")


def find_similar_titles(
    unmapped: DataFrame, master: DataFrame, threshold: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Match unmapped keys to master titles with trigram Jaccard similarity >= ``threshold``."""
    keys = with_row_ids(_with_trigrams(unmapped.select(KEY)), "id")
    entries = spread(
        deduplicate_codes(master).select(STEM_CODE, "descripcion"), "descripcion"
    )
    titles = with_row_ids(
        _with_trigrams(with_key(entries, "descripcion")).drop(KEY), "id"
    )
    intersection_size = F.size(F.array_intersect("grams", "title_grams"))
    union_size = F.size("grams") + F.size("title_grams") - F.col("shared")
    return (
        _generate_candidate_pairs(keys, titles, threshold)
        .join(keys.hint("merge"), "id")
        .join(
            titles.withColumnsRenamed({"id": "title_id", "grams": "title_grams"}),
            "title_id",
        )
        .withColumn("shared", evaluate_once(intersection_size))
        .filter(
            F.col("shared") * threshold.denominator >= union_size * threshold.numerator
        )
        .select(
            KEY,
            STEM_CODE,
            "descripcion",
            (F.col("shared") / union_size).alias("similarity"),
        )
    )


def _with_trigrams(df: DataFrame) -> DataFrame:
    return df.filter(F.length(KEY) >= 3).withColumn("grams", character_ngrams(KEY, 3))


def _generate_candidate_pairs(
    keys: DataFrame, titles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return a small superset of the ``(id, title_id)`` pairs that meet ``threshold``.

    Uses prefix and positional filtering (Xiao, Wang, Lin and Yu, WWW 2008): with trigrams sorted
    rarest first, similar sets must share some early enough to still reach the required overlap.
    This also prunes common trigrams, which would be hot join keys.
    """
    gram_counts = (
        titles.select(F.explode("grams").alias("gram")).groupBy("gram").count()
    )
    gram_counts = broadcast_if_small(materialize(gram_counts))
    num = threshold.numerator
    denom = threshold.denominator

    def select_prefix_grams(df: DataFrame) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("id").orderBy("count", "gram"))
        # Upper bound on the overlap if this trigram is among the first matches.
        max_overlap = F.least(F.col("size") - rank + _MIN_PREFIX_MATCHES, "size")
        return (
            spread(df, "id")
            .select("id", F.size("grams").alias("size"), "grams")
            .select("id", "size", F.explode("grams").alias("gram"))
            .join(gram_counts, "gram", "left")
            .select("gram", "id", "size", max_overlap.alias("reach"))
            .filter(F.col("reach") * denom >= F.col("size") * num)
        )

    def meets_threshold(overlap: Column) -> Column:
        return overlap * (num + denom) >= (F.col("size") + F.col("title_size")) * num

    index = materialize(
        select_prefix_grams(titles).toDF(
            "gram", "title_id", "title_size", "title_reach"
        )
    )
    return (
        select_prefix_grams(keys)
        .join(broadcast_if_small(index), "gram")
        .filter(meets_threshold(F.least("reach", "title_reach")))
        .groupBy("id", "title_id", "size", "title_size")
        .count()
        .filter(
            (F.col("count") >= _MIN_PREFIX_MATCHES) | meets_threshold(F.col("count"))
        )
        .select("id", "title_id")
    )


def build_one_edit_edges(keys: DataFrame) -> DataFrame:
    """Build ``node`` edges ``(a, b)`` that directly or transitively link all keys one edit apart.

    Two keys are within one edit if and only if they share the prefix and suffix around a wildcard
    matching zero or one character. Keys with the same wildcard pattern form a clique, so each only
    needs an edge to the smallest node id. Patterns are compared by a 128-bit fingerprint: the XOR
    of the hashes of each character and its position, indexed from the start in the prefix and from
    the end in the suffix. Cumulative XORs yield all of a key's fingerprints in linear time.
    """
    prefix_window = (
        Window.partitionBy("node")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    full_window = prefix_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Append a sentinel so that an insertion at the end of the key is handled like any other.
    characters = F.regexp_extract_all(F.concat(KEY, F.lit("$")), F.lit("(?s)."), 0)
    insertion_hashes, substitution_hashes = [], []
    for half in ("high", "low"):
        forward = F.xxhash64(F.lit(half), "place", "character")
        backward = F.xxhash64(
            F.lit(half), F.col("place") - F.col("length") - 1, "character"
        )
        prefix = F.bit_xor(forward).over(prefix_window).bitwiseXOR(forward)
        suffix = (
            F.bit_xor(backward)
            .over(prefix_window)
            .bitwiseXOR(F.bit_xor(backward).over(full_window))
        )
        substitution_hashes.append(prefix.bitwiseXOR(suffix).alias(half))
        insertion_hashes.append(
            prefix.bitwiseXOR(suffix).bitwiseXOR(backward).alias(half)
        )
    substitution = F.when(
        F.col("place") < F.col("length"), F.struct(*substitution_hashes)
    )
    return (
        spread(keys, "node")
        .select("node", F.length(KEY).alias("length"), KEY)
        .select("node", "length", F.posexplode(characters).alias("place", "character"))
        .select(
            "node", F.array(F.struct(*insertion_hashes), substitution).alias("holes")
        )
        .select("node", F.inline("holes"))
        .dropna()
        # Keys sharing a pattern differ in one character, so the alphabet bounds the window size.
        .withColumn("first", F.min("node").over(Window.partitionBy("high", "low")))
        .filter(F.col("first") != F.col("node"))
        .select(F.col("first").alias("a"), F.col("node").alias("b"))
    )


def cluster_spellings(records: DataFrame, resolver: DataFrame) -> DataFrame:
    """Cluster record and resolver keys into connected components linked by single-character edits.

    ``family`` is the smallest key in the cluster. ``family_code`` is set only if the cluster's
    resolver keys all map to the same code.
    """
    key_counts = (
        label_keys(records).filter(has_key()).groupBy(KEY).agg(*sum_columns("records"))
    )
    keys = with_row_ids(
        key_counts.join(resolver.select(KEY, CODE), KEY, "full"), "node"
    )
    components = connected_components(materialize(build_one_edit_edges(keys)))
    members = keys.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    clusters = members.groupBy("component").agg(
        F.min(KEY).alias("family"),
        F.count("*").alias("family_size"),
        F.when(F.min(CODE) == F.max(CODE), F.min(CODE)).alias("family_code"),
    )
    return lookup_join(members, materialize(clusters), ["component"]).select(
        KEY,
        "family",
        "family_size",
        F.zeroifnull("records").alias("records"),
        "family_code",
    )
