"""Add matching keys to rows, caching common spellings to avoid repeated normalisation.

Normalisation costs far more than a hash lookup, and labels come from forms, so a few thousand
spellings cover nearly all records.
"""

import math

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from causebridge.functions.columns import evaluate_once, named, sum_columns
from causebridge.functions.text import normalize_label
from causebridge.schema import KEY, LABEL
from causebridge.sources.tables import read_parquet

SPELLING_COUNTS_SETTING = "spark.causebridge.spellingCounts"

# Together these cap the broadcast of common spellings at about 30 MB for any input.
MAX_COMMON_SPELLINGS = 30_000
MAX_COMMON_SPELLING_BYTES = 256
FILES_TO_FILL_CACHE = 200


def with_key(df: DataFrame, label_col: str = LABEL, key_col: str = KEY) -> DataFrame:
    """Add the key by normalising every row; suited to data already grouped by label."""
    return df.withColumn(key_col, evaluate_once(normalize_label(named(label_col))))


def spelling_counts(records: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Count ``records`` per distinct raw label, including null."""
    return records.groupBy(named(label_col).alias(LABEL)).agg(
        F.count("*").alias("records")
    )


def label_keys(records: DataFrame) -> DataFrame:
    """Return each distinct raw label with its key and record count."""
    return with_key(spelling_counts(records)).select(LABEL, KEY, "records")


def common_spellings(records: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Return the most frequent spellings and their keys as a bounded cache for ``with_cached_key``.

    If ``spark.causebridge.spellingCounts`` points to saved ``spelling_counts`` output, that is read
    instead of the records. Keys are always recomputed, so a stale table only affects performance.
    """
    return (
        _sample_spelling_counts(records, label_col)
        .filter(
            (F.col("records") > 1)
            & (F.octet_length(LABEL) <= MAX_COMMON_SPELLING_BYTES)
        )
        .orderBy(F.desc("records"), LABEL)
        .limit(MAX_COMMON_SPELLINGS)
        .select(LABEL, normalize_label(LABEL).alias(KEY))
    )


def _sample_spelling_counts(records: DataFrame, label_col: str) -> DataFrame:
    spark = records.sparkSession
    if path := spark.conf.get(SPELLING_COUNTS_SETTING, None):
        return (
            read_parquet(spark, path, [LABEL, "records"])
            .groupBy(LABEL)
            .agg(*sum_columns("records"))
        )
    return spelling_counts(_sample_files(records), label_col)


def _sample_files(records: DataFrame) -> DataFrame:
    """Sample input files by file name hash to bound the cost of populating the cache."""
    sample_modulus = math.ceil(len(records._jdf.inputFiles()) / FILES_TO_FILL_CACHE)
    if sample_modulus <= 1:
        return records
    try:
        file_name = records.metadataColumn("_metadata")["file_name"]
        return records.filter(F.xxhash64(file_name) % sample_modulus == 0)
    except AnalysisException:
        # File metadata is unavailable after a union or an aggregation.
        return records


def with_cached_key(
    records: DataFrame,
    label_col: str = LABEL,
    key_col: str = KEY,
    spellings: DataFrame | None = None,
) -> DataFrame:
    """Add the same key as ``with_key`` using a broadcast cache, without shuffling the records.

    Common spellings are looked up, and cache misses are normalised inline. ``spellings`` is a
    precomputed result of ``common_spellings``; if omitted, it is computed first. A stream cannot be
    scanned in advance, so it only uses a cache if one is passed in.
    """
    if spellings is None:
        if records.isStreaming:
            return with_key(records, label_col, key_col)
        spellings = common_spellings(records, label_col)
    label = named(label_col)
    cache = spellings.select(
        F.col(LABEL).alias("_spelling"), F.col(KEY).alias("_cached_key")
    )
    return (
        records.join(F.broadcast(cache), label == F.col("_spelling"), "left")
        .withColumn(
            key_col, evaluate_once(F.coalesce("_cached_key", normalize_label(label)))
        )
        .drop("_spelling", "_cached_key")
    )
