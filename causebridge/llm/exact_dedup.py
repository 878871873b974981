"""Exact deduplication against a minimal perfect hash index of previously seen texts.

The index is a DataFrame with one row per shard, so it can be saved as Parquet and reused for later
deliveries. Texts are never shuffled, and all duplicates of a text share a single lookup.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from causebridge.llm import columns
from causebridge.llm.batches import to_binary_array, flatten_bytes
from causebridge.llm.perfect_hash import digests_to_keys, build_levels, lookup_slots
from causebridge.llm.rows import select_documents, with_copy_numbers
from causebridge.llm.storage import keeps_only_its_result, materialize
from causebridge.operators.skew import salted_join

DIGESTS_PER_SHARD = 2**17

_MIN_SHARDS = 256
_INDEX_SCHEMA = "shard long, levels array<binary>, digests binary, winners array<long>"
_LOOKUP_RESULT_SCHEMA = "digest binary, keep_id long, rows long, in_history boolean"


def build_index(
    history: DataFrame, shard_digests: int = DIGESTS_PER_SHARD
) -> DataFrame:
    """Index the distinct texts of ``history``, with up to about ``shard_digests`` per shard.

    A shard stores its perfect hash ``levels`` and, in slot order, the full ``digests`` and the
    ``winners``: each text's canonical (largest) ``doc_id``. An empty history gives an empty index.
    """
    return _index_fingerprints(
        materialize(_compute_fingerprints(history)), shard_digests
    )


@keeps_only_its_result
def extend_index(
    index: DataFrame, delivery: DataFrame, shard_digests: int = DIGESTS_PER_SHARD
) -> DataFrame:
    """Return a new index that also covers ``delivery``, without needing the historical texts.

    Indexed texts keep their canonical id; new texts get the id that ``find_duplicates`` keeps.
    Shards are rebuilt from their digests and grow in number as they fill. Either input may be empty.
    """
    existing = index.select("digests", "winners").mapInArrow(
        _iter_index_entries, "doc_id long, digest binary"
    )
    combined = existing.withColumn("is_known", F.lit(True)).unionByName(
        _compute_fingerprints(delivery).withColumn("is_known", F.lit(False))
    )
    canonical_id = F.max(F.struct("is_known", "doc_id")).doc_id.alias("doc_id")
    return _index_fingerprints(
        materialize(combined.groupBy("digest").agg(canonical_id)), shard_digests
    )


def find_duplicates(
    docs: DataFrame,
    index: DataFrame | None = None,
    shard_digests: int = DIGESTS_PER_SHARD,
) -> DataFrame:
    """Return ``doc_id, digest, keep_id, group_size, kept, in_history`` for each row of ``docs``.

    A text whose digest exactly matches the one in its slot is a duplicate, and the canonical id
    from the index is kept. Other texts are grouped by digest, keeping the largest ``doc_id``.
    Without an ``index``, the upper half of the id range serves as the history. It takes precedence
    over the lower half, so the largest id of every text is kept.

    Null text is treated as empty, and null ids rank last. If the canonical row repeats, exactly one
    copy is ``kept``. ``group_size`` counts the rows of ``docs``. Empty input gives empty output.
    """
    fingerprints = with_copy_numbers(_compute_fingerprints(docs))
    row_count, min_id, max_id = fingerprints.agg(
        F.count("*"), F.min("doc_id"), F.max("doc_id")
    ).first()
    if index is None:
        midpoint = ((min_id or 0) + (max_id or 0)) // 2
        index = _index_fingerprints(
            fingerprints.filter(F.col("doc_id") > midpoint), shard_digests
        )
    lookup_results = materialize(
        _answers(_group_by_digest(fingerprints), row_count, index, shard_digests)
    )
    is_canonical = F.equal_null("doc_id", "keep_id") & (F.col("copy") == 0)
    return salted_join(
        fingerprints, lookup_results, ["digest"], sizes=lookup_results
    ).select(
        "doc_id",
        "digest",
        "keep_id",
        F.col("rows").alias("group_size"),
        is_canonical.alias("kept"),
        "in_history",
    )


def drop_duplicates(docs: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Return the rows that ``find_duplicates`` keeps, with all their columns."""
    canonical_rows = find_duplicates(docs, index).filter("kept")
    return select_documents(docs, canonical_rows.withColumn("times", F.lit(1)))


def _compute_fingerprints(docs: DataFrame) -> DataFrame:
    return docs.select(columns.doc_id(), columns.digest())


def _group_by_digest(fingerprints: DataFrame) -> DataFrame:
    return fingerprints.groupBy("digest").agg(
        F.max("doc_id").alias("winner"), F.count("*").alias("rows")
    )


def _hash_bucket(salt: str, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(salt), "digest"), F.lit(num_buckets))


def _index_fingerprints(fingerprints: DataFrame, shard_digests: int) -> DataFrame:
    num_shards = max(_MIN_SHARDS, math.ceil(fingerprints.count() / shard_digests))
    by_shard = (
        _group_by_digest(fingerprints)
        .withColumn("shard", _hash_bucket("shard", num_shards))
        .groupBy("shard")
    )
    return materialize(
        by_shard.applyInArrow(_build_shard, _INDEX_SCHEMA).withColumn(
            "shards", F.lit(num_shards)
        )
    )


def _build_shard(groups: pa.Table) -> pa.Table:
    keys = _digest_keys(groups)
    levels = build_levels(keys)
    slot_order = np.argsort(lookup_slots(levels, keys))
    canonical_ids = groups["winner"].combine_chunks().take(slot_order)
    return pa.table(
        {
            "shard": groups["shard"][:1],
            "levels": [levels],
            "digests": [keys[slot_order].tobytes()],
            "winners": pa.ListArray.from_arrays([0, len(keys)], canonical_ids),
        }
    )


def _iter_index_entries(shards: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one batch per shard with the canonical id and digest of every slot."""
    for batch in shards:
        for digests, canonical_ids in zip(batch["digests"], batch["winners"]):
            keys = digests_to_keys(digests.as_py())
            digest_array = to_binary_array(
                keys.ravel(), keys.shape[1] * np.arange(len(keys) + 1)
            )
            yield pa.record_batch(
                {"doc_id": canonical_ids.values, "digest": digest_array}
            )


def _answers(
    groups: DataFrame, max_groups: int, index: DataFrame, shard_digests: int
) -> DataFrame:
    """Look up at most ``max_groups`` groups, replicating shards if they exceed index capacity."""
    num_shards = index.agg(F.max("shards")).first()[0] or _MIN_SHARDS
    num_replicas = max_groups // (num_shards * shard_digests) + 1
    probes = groups.withColumns(
        {
            "shard": _hash_bucket("shard", num_shards),
            "copy": _hash_bucket("copy", num_replicas),
        }
    )
    replica_id = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_replicas - 1)))
    shard_replicas = index.withColumn("copy", replica_id).groupBy("shard", "copy")
    return (
        probes.groupBy("shard", "copy")
        .cogroup(shard_replicas)
        .applyInArrow(_probe_shard, _LOOKUP_RESULT_SCHEMA)
    )


def _probe_shard(groups: pa.Table, shard: pa.Table) -> pa.Table:
    keep_id = groups["winner"]
    is_member = np.zeros(len(groups), bool)
    if len(groups) and len(shard):
        keys = _digest_keys(groups)
        slots = lookup_slots(shard["levels"][0].as_py(), keys)
        is_member = (digests_to_keys(shard["digests"][0].as_py())[slots] == keys).all(
            axis=1
        )
        keep_id = pc.if_else(is_member, shard["winners"][0].values.take(slots), keep_id)
    result_columns = [groups["digest"], keep_id, groups["rows"], is_member]
    return pa.table(result_columns, names=["digest", "keep_id", "rows", "in_history"])


def _digest_keys(groups: pa.Table) -> np.ndarray:
    return digests_to_keys(flatten_bytes(groups["digest"].combine_chunks())[0])
