"""Utilities for mitigating data skew caused by hot keys or heavily duplicated rows."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from causebridge.functions.columns import named
from causebridge.sources.scratch import materialize

HOT_KEY_SETTING = "spark.causebridge.hotKeyRows"

_DEFAULT_HOT_KEY_THRESHOLD = 100_000
# Caps the broadcast size. Any key beyond the cap holds at most 1 / _MAX_HOT_KEYS of the rows.
_MAX_HOT_KEYS = 100_000
# Expected number of sampled rows for a key at the threshold when estimating key sizes.
_SAMPLES_PER_HOT_KEY = 100
# Maximum number of keys salted per join, and the number of salt buckets per key.
_MAX_SALTED_KEYS = 1024
_SALT_BUCKETS = 1024


def _get_hot_key_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(HOT_KEY_SETTING, str(_DEFAULT_HOT_KEY_THRESHOLD))
    )


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*map(named, keys))


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys that have too many rows for a single task."""

    hashes: DataFrame

    def split(self, df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with a hot key and all remaining rows."""
        hashes = F.broadcast(self.hashes)
        is_hot = _key_hash(keys) == F.col("_hot")
        return df.join(hashes, is_hot, "left_semi"), df.join(
            hashes, is_hot, "left_anti"
        )


def estimate_hot_key_sizes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate ``rows`` per hot key from a minimal sample and materialize the result."""
    fraction = _SAMPLES_PER_HOT_KEY / max(
        _get_hot_key_threshold(df), _SAMPLES_PER_HOT_KEY
    )
    sample = df.select(*map(named, keys)).sample(fraction, seed=0)
    sizes = sample.groupBy(*map(named, keys)).agg(
        (F.count("*") / fraction).alias("rows")
    )
    return materialize(sizes.filter(F.col("rows") > _get_hot_key_threshold(df)))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Detect hot keys by sampling the key columns in one scan; return ``None`` if there are none.

    Sampling affects routing, never results. Hashes are materialized so both branches agree.
    """
    threshold = _get_hot_key_threshold(df)
    fraction = _SAMPLES_PER_HOT_KEY / max(threshold, _SAMPLES_PER_HOT_KEY)
    sizes = (
        df.select(_key_hash(keys).alias("_hot"))
        .sample(fraction, seed=0)
        .groupBy("_hot")
        .count()
    )
    ranked_hashes = sizes.filter(F.col("count") > threshold * fraction).orderBy(
        F.desc("count")
    )
    hashes = materialize(ranked_hashes.limit(_MAX_HOT_KEYS).select("_hot"))
    return None if hashes.isEmpty() else HotKeys(hashes)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Shuffle-join two large tables, salting the hot keys in ``facts``.

    Fact rows with a hot key are salted by input partition, and matching lookup rows are replicated
    to every salt bucket. Only hashes of the hottest keys are broadcast. ``sizes`` optionally gives
    fact counts per key in ``rows``. ``how`` can be any join type that is evaluated per fact row.
    """
    if sizes is None:
        sizes = facts.groupBy(*keys).agg(F.count("*").alias("rows"))
    hot_keys = sizes.filter(F.col("rows") > _get_hot_key_threshold(facts))
    ranked = hot_keys.select(_key_hash(keys).alias("_hot"), "rows").orderBy(
        F.desc("rows"), "_hot"
    )
    hot_hashes = F.broadcast(ranked.limit(_MAX_SALTED_KEYS).select("_hot").distinct())
    num_buckets = F.when(F.col("_hot").isNull(), 1).otherwise(_SALT_BUCKETS)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        flagged = df.join(hot_hashes, _key_hash(keys) == F.col("_hot"), "left")
        return flagged.withColumn("_salt", salt).drop("_hot")

    left = add_salt(facts, F.spark_partition_id() % num_buckets)
    right = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_buckets - 1)))
    return left.join(right, [*keys, "_salt"], how).drop("_salt")


def aggregate_in_one_shuffle(
    df: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys | None,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    num_partitions: int | None = None,
) -> DataFrame:
    """Apply ``aggregate_fn``, a chain of aggregations that each group by at least ``keys``.

    Non-hot keys are repartitioned once and need no further shuffle. Hot keys use Spark's default
    plan, with a partial aggregation and a shuffle for each step. If ``num_partitions`` is not
    given, Spark chooses the partition count.
    """
    repartition_args = [num_partitions, *keys] if num_partitions else keys
    if hot_keys is None:
        return aggregate_fn(df.repartition(*repartition_args))
    hot_rows, other_rows = hot_keys.split(df, keys)
    return aggregate_fn(other_rows.repartition(*repartition_args)).union(
        aggregate_fn(hot_rows)
    )


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``keys``, which must determine all other columns.

    Streaming ``dropDuplicates`` shuffles every duplicate of a row to the same state partition.
    Deduplicating within each Arrow batch first limits the skew from heavily duplicated rows.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(list(keys))
