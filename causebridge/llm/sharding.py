"""Uniform random shuffle into exact-size shards using a hypergeometric communication matrix.

Based on Gustedt, "Efficient sampling of random permutations" (2008). Rows are split into
partitions, and the number each partition sends to each shard is sampled to match a uniform
permutation of all rows. Each partition then permutes its rows and distributes them according to
those counts, and each shard permutes the rows it receives. Rows are processed only by DataFrame
functions.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from causebridge.llm.columns import nested_literal, count_at_most
from causebridge.llm.rows import random_key_bucket, with_copy_numbers, with_running_sums
from causebridge.llm.storage import materialize
from causebridge.operators.joins import lookup_join

_ROWS_PER_PART = 2**20
_MIN_PARTS = 1024
# Caps the size of the matrix, which is sampled on the driver and sent to every task.
_MAX_CELLS = 2**22


def assign_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Return each input row as a ``row`` struct with its zero-based ``shard`` and ``slot``.

    Shard sizes differ by at most one, with larger shards first. The result depends on the data and
    the seed, not on the input partitioning. Any schema and values are supported, and duplicate rows
    each get their own slot. With fewer rows than shards, the trailing shards are empty. ``rows`` is
    read more than once.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    numbered_df = _number_duplicates(rows.select(F.struct("*").alias("row")))
    random_key = F.xxhash64(F.lit(seed), F.to_json("row"), "copy")
    sharded_df = materialize(
        _distribute_to_shards(
            numbered_df.select("row", random_key.alias("lot")),
            rows.count(),
            shards,
            seed,
        )
    )
    ranked_df = with_running_sums(
        sharded_df, ["shard"], random_key_bucket("lot"), ["lot"], {"place": F.lit(1)}
    )
    return ranked_df.select("row", "shard", (F.col("place") - 1).alias("slot"))


def write_shards(rows: DataFrame, path: str, shards: int, seed: int = 0) -> None:
    """Write ``assign_shards`` output to new ``shard=N`` folders; file names sort in slot order."""
    sharded_df = materialize(assign_shards(rows, shards, seed))
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path, compression="zstd")


def sample_communication_matrix(
    partition_sizes: Sequence[int], shards: int, seed: int
) -> np.ndarray:
    """Sample how many rows each partition sends to each shard, with exact row and column sums."""
    rng = np.random.default_rng(seed)
    total_rows = sum(partition_sizes)
    capacity = [
        total_rows // shards + (shard < total_rows % shards) for shard in range(shards)
    ]
    matrix = np.zeros((len(partition_sizes), shards), np.int64)
    for partition, remaining_rows in enumerate(partition_sizes):
        remaining_capacity = sum(capacity)
        for shard in range(shards):
            remaining_capacity -= capacity[shard]
            assigned_rows = _sample_hypergeometric(
                rng, capacity[shard], remaining_capacity, remaining_rows
            )
            matrix[partition, shard] = assigned_rows
            capacity[shard] -= assigned_rows
            remaining_rows -= assigned_rows
    return matrix


def _number_duplicates(rows: DataFrame) -> DataFrame:
    """Like ``with_copy_numbers``, but shuffle and materialize only rows with a duplicate hash."""
    hashed_df = rows.withColumn("mark", F.xxhash64(F.to_json("row")))
    duplicate_hashes_df = materialize(
        hashed_df.groupBy("mark").count().filter("count > 1").select("mark")
    )
    unique_df, duplicates_df = (
        lookup_join(hashed_df, duplicate_hashes_df, ["mark"], how).select("row")
        for how in ("left_anti", "left_semi")
    )
    return unique_df.withColumn("copy", F.lit(0).cast("long")).union(
        with_copy_numbers(duplicates_df)
    )


def _distribute_to_shards(
    keyed_df: DataFrame, total_rows: int, shards: int, seed: int
) -> DataFrame:
    """Assign each row a shard and a new random key for the second permutation."""
    target_partitions = max(_MIN_PARTS, total_rows // _ROWS_PER_PART)
    num_partitions = max(1, min(target_partitions, _MAX_CELLS // shards))
    partitioned_df = keyed_df.withColumn(
        "part", F.pmod("lot", F.lit(num_partitions)).cast("int")
    )
    counts = dict(partitioned_df.groupBy("part").count().collect())
    matrix = sample_communication_matrix(
        [counts.get(partition, 0) for partition in range(num_partitions)], shards, seed
    )
    shard_ends = nested_literal(matrix.cumsum(axis=1).tolist(), "array<array<long>>")[
        F.col("part")
    ]
    rank = F.row_number().over(Window.partitionBy("part").orderBy("lot")) - 1
    return partitioned_df.withColumn("rank", rank).select(
        "row",
        count_at_most(shard_ends, shards, F.col("rank")).alias("shard"),
        F.xxhash64("lot").alias("lot"),
    )


def _sample_hypergeometric(
    rng: np.random.Generator, good: int, bad: int, draws: int
) -> int:
    """Draw one sample by inverse CDF, since NumPy rejects populations of a billion or more."""
    low, high = max(0, draws - bad), min(draws, good)
    if low == high:
        return low
    mean = draws * good / (good + bad)
    # The probability mass beyond this distance from the mean is below double precision.
    tail_cutoff = 40 + 12 * math.sqrt(mean)
    low = max(low, math.floor(mean - tail_cutoff))
    high = min(high, math.ceil(mean + tail_cutoff))
    k = np.arange(low, high, dtype=np.float64)
    ratios = (good - k) * (draws - k) / ((k + 1) * (bad - draws + k + 1))
    log_mass = np.concatenate([[0], np.log(ratios).cumsum()])
    cumulative = np.exp(log_mass - log_mass.max()).cumsum()
    return low + int(np.searchsorted(cumulative, rng.random() * cumulative[-1]))
