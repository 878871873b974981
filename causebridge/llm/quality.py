"""Quality filters based on simple counts and distance from per-language reference distributions.

Each text is described by two histograms: the proportions of six character classes, and the relative
frequencies of a language's most common words. Each is compared with the language references by
Jensen-Shannon distance, from 0 (identical) to 1 (disjoint). Documents are scored row by row using
only DataFrame functions. References for the most common languages are sent to every task; any
others are joined to their documents.
"""

import string
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from causebridge.functions.columns import evaluate_once
from causebridge.llm import columns
from causebridge.llm.storage import materialize
from causebridge.operators.joins import lookup_join
from causebridge.operators.ordering import top_per_group

CHARACTER_CLASSES = ("letter", "space", "capital", "digit", "punctuation", "symbol")

# Lowercase and caseless letters, combining marks and whitespace make up nearly all prose.
# Java matches an explicit list of ASCII characters much faster than ranges, so strip those first.
_PLAIN_ASCII = f"[{string.ascii_lowercase}{columns.WHITESPACE}]+"
_PLAIN_OTHER = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
_CAPITALS = r"\p{Lu}\p{Lt}"
_DIGITS = r"\p{N}"
_PUNCTUATION = r""".,;:!?'"()¡¿、。，\p{Pd}\p{Pi}\p{Pf}"""
_COUNTED_SYMBOLS = "#*$%&|<>"

# Minimum proportions of plain characters and distinct words for a text to count toward a reference.
_PROSE_PLAIN, _PROSE_DISTINCT = 0.8, 0.2
_COMMON_WORD_LENGTH = 6
# Proportions are summed as fixed-point integers so the result does not depend on summation order.
_FIXED_POINT_SCALE = 2**24
_REFERENCES_SCHEMA = (
    "array<struct<classes: array<double>, words: array<string>, shares: array<double>>>"
)


@dataclass(frozen=True)
class Reference:
    """A language's mean relative frequencies of character ``classes`` and common ``words``."""

    lang: str | None
    classes: list[float]
    words: list[str]
    shares: list[float]


class References(list[Reference]):
    """The references sent to every task, with any remaining ones in the ``others`` DataFrame."""

    def __init__(self, shared: Iterable[Reference], others: DataFrame | None = None):
        super().__init__(shared)
        self.others = others


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a text.

    The guard values are minimum lengths, below which a histogram is too noisy to use. For longer
    texts, sampling noise still adds ``constant / length`` to the squared distance, and the noise
    values compensate for that constant.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.22
    class_guard_chars: int = 200
    class_noise_chars: float = 20
    max_word_distance: float = 0.38
    word_guard_words: int = 50
    word_noise_words: float = 4


DEFAULT_THRESHOLDS = QualityThresholds()


def fit_references(
    docs: DataFrame,
    n_common_words: int = 32,
    max_languages: int = 256,
    thresholds: QualityThresholds = DEFAULT_THRESHOLDS,
) -> References:
    """Fit a reference for each value of ``lang``, including null.

    References for the ``max_languages`` most common languages are collected to the driver; the rest
    stay in a materialized table.

    All prose-like documents are weighted equally. Short, repetitive and symbol-heavy texts are
    excluded, so they cannot skew a reference however many there are. A language's common words are
    its most frequent words of up to six characters, without normalization.
    """
    texts = docs.select(F.col("lang").cast("string").alias("lang"), columns.text())
    totals = _sum_shares_by_language(
        _with_class_shares(_with_words(texts)), n_common_words, thresholds
    )
    references_df = materialize(_mean_shares(totals))
    top_rows = references_df.orderBy(F.desc("weight"), "lang").take(max_languages + 1)
    shared = [Reference(*row[1:]) for row in top_rows[:max_languages]]
    shared.sort(key=lambda reference: (reference.lang is None, reference.lang or ""))
    if len(top_rows) == len(shared):
        return References(shared)
    shared_langs = columns.nested_literal(
        [reference.lang for reference in shared], "array<string>"
    )
    is_shared = F.exists(shared_langs, lambda lang: F.equal_null(lang, "lang"))
    return References(shared, references_df.filter(~is_shared).drop("weight"))


def assess_quality(
    docs: DataFrame,
    references: Sequence[Reference],
    thresholds: QualityThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return each input row as the struct ``row``, with its quality metrics and a ``kept`` flag.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line) and ``n_repeat_words`` (words in repeated trigrams).
    ``base_failed`` flags too few words or too many repeated words. ``class_distance`` is measured
    to the nearest reference, and ``word_distance`` to the reference sharing the most words with the
    text. If the text is below the guard length or there are no references, a distance is null and
    its check passes. ``lang`` is required only if the references have ``others``, in which case
    each row is also compared with the reference for its own language.

    Null text is treated as empty and fails. Duplicate rows get identical results, and empty input
    produces empty output.
    """
    texts = docs.select(F.struct("*").alias("row"), columns.text())
    has_others = isinstance(references, References) and references.others is not None
    if has_others:
        texts = _with_language_reference(texts, references.others)
    metrics_df = _with_repetition_counts(_with_class_shares(_with_words(texts)))
    distances_df = _with_distances(metrics_df, references, has_others, thresholds)
    n_words = F.col("n_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )

    def exceeds_threshold(
        distance_col: str, threshold: float, noise: float, length_col: str
    ) -> Column:
        adjusted_threshold = F.sqrt(
            threshold**2 + noise / F.greatest(length_col, F.lit(1))
        )
        return F.zeroifnull(distance_col) > adjusted_threshold

    distance_failed = exceeds_threshold(
        "class_distance",
        thresholds.max_class_distance,
        thresholds.class_noise_chars,
        "n_chars",
    ) | exceeds_threshold(
        "word_distance",
        thresholds.max_word_distance,
        thresholds.word_noise_words,
        "n_words",
    )
    return distances_df.select(
        "row",
        "n_words",
        "word_chars",
        _count_characters(_COUNTED_SYMBOLS).alias("n_symbols"),
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~distance_failed).alias("kept"),
        "class_distance",
        "word_distance",
    )


def drop_low_quality(
    docs: DataFrame,
    references: Sequence[Reference],
    thresholds: QualityThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all their original columns."""
    assessed = assess_quality(docs, references, thresholds)
    flagged = assessed.select("row", evaluate_once(F.col("kept")).alias("kept"))
    return flagged.filter("kept").select("row.*")


def jensen_shannon_distance(p: Column, q: Column) -> Column:
    """Compute the base-2 Jensen-Shannon distance between two equal-length probability arrays."""

    def kl_term(prob: Column, other_prob: Column) -> Column:
        return F.when(
            prob > 0, prob * F.log2(2 * prob / (prob + other_prob))
        ).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: kl_term(a, b) + kl_term(b, a))
    return F.sqrt(F.greatest(_array_sum(terms) / 2, F.lit(0.0)))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _with_words(texts: DataFrame) -> DataFrame:
    non_plain_chars = F.regexp_replace(
        F.regexp_replace("text", _PLAIN_ASCII, ""), _PLAIN_OTHER, ""
    )
    return texts.withColumn("words", columns.words(F.col("text"))).withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "word_chars": F.length(F.array_join("words", "")).cast("long"),
            "n_chars": F.length("text").cast("long"),
            "marked": non_plain_chars,
        }
    )


def _count_characters(characters: str) -> Column:
    """Count matching characters in ``marked``, which holds only a text's non-plain characters."""
    return F.length(F.regexp_replace("marked", f"[^{characters}]+", "")).cast("long")


def _with_class_shares(texts: DataFrame) -> DataFrame:
    """Add ``classes``, the proportion of characters in each of ``CHARACTER_CLASSES``."""
    n_chars = F.col("n_chars")
    word_chars = F.col("word_chars")
    n_non_plain = F.length("marked")
    patterns = {"capital": _CAPITALS, "digit": _DIGITS, "punctuation": _PUNCTUATION}
    with_counts = texts.withColumns(
        {name: _count_characters(pattern) for name, pattern in patterns.items()}
    )
    pattern_counts = [F.col(name) for name in patterns]
    counts = [
        word_chars - n_non_plain,
        n_chars - word_chars,
        *pattern_counts,
        n_non_plain - sum(pattern_counts),
    ]
    shares = F.array(*(count / F.greatest(n_chars, F.lit(1)) for count in counts))
    return with_counts.withColumn("classes", shares)


def _with_repetition_counts(texts: DataFrame) -> DataFrame:
    """Add ``n_dup_lines`` and ``n_repeat_words``, sorting trigrams so duplicates are adjacent."""
    n_trigrams = F.greatest(F.size("words") - 2, F.lit(0))
    shifted = [
        F.slice("words", shift, n_trigrams).alias(name)
        for shift, name in enumerate("abc", 1)
    ]
    starts = F.slice(F.sequence(F.lit(0), n_trigrams), 1, n_trigrams).alias("start")
    lines = F.filter(
        F.split("text", "\n"), lambda line: line.rlike(f"[^{columns.WHITESPACE}]")
    )
    trigrams = F.col("windows")

    def equals_next(i: Column) -> Column:
        current = trigrams[i]
        following = F.get(trigrams, i + 1)
        return (
            (current.c == following.c)
            & (current.b == following.b)
            & (current.a == following.a)
        )

    def get_pair_word_positions(i: Column) -> Column:
        return F.array(
            *(
                trigrams[i + step].start + offset
                for step in (0, 1)
                for offset in (0, 1, 2)
            )
        )

    repeated_positions = F.flatten(
        F.transform(F.filter(starts, equals_next), get_pair_word_positions)
    )
    with_arrays = texts.withColumns(
        {"windows": F.sort_array(F.arrays_zip(*shifted, starts)), "lines": lines}
    )
    return with_arrays.withColumns(
        {
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast(
                "long"
            ),
            "n_repeat_words": F.size(F.array_distinct(repeated_positions)).cast("long"),
        }
    )


def _with_language_reference(texts: DataFrame, references_df: DataFrame) -> DataFrame:
    """Add ``own``, the reference for the row's ``lang``, or null if ``references_df`` has none."""
    with_lang = texts.withColumn("lang", F.col("row.lang").cast("string"))
    lookup_df = references_df.select(
        "lang", F.struct("classes", "words", "shares").alias("own")
    )
    return lookup_join(with_lang, lookup_df, ["lang"], nulls_match=True)


def _with_word_shares(
    texts: DataFrame, is_common: Callable[[Column], Column]
) -> DataFrame:
    """Add ``word_shares``, a map from the text's common words to their relative frequencies."""
    common_words = F.sort_array(F.filter("words", is_common))
    starts = F.transform("present", lambda word: F.array_position("common", word))
    with_offsets = (
        texts.withColumn("common", common_words)
        .withColumn("present", F.array_distinct("common"))
        .withColumn("edges", F.array_append(starts, F.size("common").cast("long") + 1))
    )
    offsets = F.col("edges")
    n_words = F.col("n_words")
    shares = F.transform(
        "present", lambda _, i: (offsets[i + 1] - offsets[i]) / n_words
    )
    return with_offsets.withColumn(
        "word_shares", evaluate_once(F.map_from_arrays("present", shares))
    )


def _with_distances(
    texts: DataFrame,
    references: Sequence[Reference],
    has_joined_reference: bool,
    thresholds: QualityThresholds,
) -> DataFrame:
    def is_common(word: Column) -> Column:
        is_shared = word.isin(*vocabulary)
        return (
            is_shared | F.array_contains("own.words", word)
            if has_joined_reference
            else is_shared
        )

    def append_remainder(shares: Column) -> Column:
        return F.array_append(shares, F.greatest(1 - _array_sum(shares), F.lit(0.0)))

    def compute_class_distance(reference: Column) -> Column:
        return jensen_shannon_distance(F.col("classes"), reference.classes)

    def compute_word_distance(reference: Column) -> Column:
        doc_shares = F.transform(
            reference.words, lambda word: F.zeroifnull(F.col("word_shares")[word])
        )
        return jensen_shannon_distance(
            append_remainder(doc_shares), append_remainder(reference.shares)
        )

    candidates = columns.nested_literal(
        [asdict(reference) for reference in references], _REFERENCES_SCHEMA
    )
    if has_joined_reference:
        candidates = F.concat(candidates, F.array_compact(F.array("own")))
    vocabulary = sorted({word for reference in references for word in reference.words})
    has_enough_chars = F.col("n_chars") >= thresholds.class_guard_chars
    has_enough_words = F.col("n_words") >= thresholds.word_guard_words
    overlaps = F.transform(
        candidates,
        lambda reference: F.size(F.array_intersect(reference.words, "present")),
    )
    best_matches = F.filter(
        candidates, lambda _, i: F.col("overlaps")[i] == F.array_max("overlaps")
    )
    with_overlaps = _with_word_shares(texts, is_common).withColumn("overlaps", overlaps)
    return with_overlaps.withColumns(
        {
            "class_distance": F.when(
                has_enough_chars,
                F.array_min(F.transform(candidates, compute_class_distance)),
            ),
            "word_distance": F.when(
                has_enough_words,
                F.array_min(F.transform(best_matches, compute_word_distance)),
            ),
        }
    )


def _sum_shares_by_language(
    texts: DataFrame, n_common_words: int, thresholds: QualityThresholds
) -> DataFrame:
    """Sum the character class and common word proportions per language in a single pass."""
    n_words = F.col("n_words")
    classes = F.col("classes")
    position = F.col("position")
    is_prose = (
        (n_words >= max(thresholds.min_words, 1))
        & (classes[0] + classes[1] >= _PROSE_PLAIN)
        & (F.size(F.array_distinct("words")) >= _PROSE_DISTINCT * n_words)
    )
    bin_names = F.when(
        is_prose, F.concat(F.lit(list(CHARACTER_CLASSES)), F.col("words"))
    )
    bins = texts.select(
        "lang", "n_words", "classes", F.posexplode(bin_names).alias("position", "bin")
    )
    is_class = position < len(CHARACTER_CLASSES)
    share = (
        F.when(is_class, classes[position]).otherwise(1 / n_words) * _FIXED_POINT_SCALE
    ).cast("long")
    eligible_bins = bins.filter(is_class | (F.length("bin") <= _COMMON_WORD_LENGTH))
    totals = eligible_bins.groupBy("lang", is_class.alias("is_class"), "bin").agg(
        F.sum(share).alias("share")
    )
    top_n = max(n_common_words, len(CHARACTER_CLASSES))
    ranked = top_per_group(
        totals, ["lang", "is_class"], [F.desc("share"), "bin"], top_n, "rank"
    )
    return ranked.filter(F.col("is_class") | (F.col("rank") <= n_common_words))


def _mean_shares(totals: DataFrame) -> DataFrame:
    """Return one row per language with its ``weight`` followed by the ``Reference`` fields."""
    is_class = F.col("is_class")
    weight = F.col("weight")
    classes = F.collect_list(F.when(is_class, F.struct("bin", "share")))
    words = F.collect_list(F.when(~is_class, F.struct("rank", "bin", "share")))
    aggregated = totals.groupBy("lang").agg(
        # Each document's class proportions sum to one, so this is a fixed-point document count.
        F.sum(F.when(is_class, F.col("share"))).alias("weight"),
        F.map_from_entries(classes).alias("by_class"),
        F.sort_array(words).alias("by_rank"),
    )
    return aggregated.select(
        weight,
        "lang",
        F.array(
            *(F.col("by_class")[name] / weight for name in CHARACTER_CLASSES)
        ).alias("classes"),
        F.col("by_rank.bin").alias("words"),
        F.transform("by_rank.share", lambda share: share / weight).alias("shares"),
    )
