"""Ranking and running totals that avoid sending a whole group or table through a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from causebridge.sources.scratch import materialize


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies a limit on ``row_number`` before the shuffle as well as after it, so a skewed
    group shuffles at most ``limit`` rows from each input partition.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return each group's first row by ``order_by``; ``dropDuplicates`` keeps an arbitrary one."""
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a global cumulative sum column per amount; ``order_by`` must be unique per row.

    The rows are range-partitioned and materialized to fix the partition boundaries. Each
    partition's running sums are then offset by the totals of the preceding partitions.
    """
    partitioned = materialize(
        df.withColumns(dict(amounts))
        .repartitionByRange(*order_by)
        .withColumn("_range", F.spark_partition_id())
    )
    totals = partitioned.groupBy("_range").agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    # There is one row per partition, so this global window and the broadcast below stay small.
    offset_window = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.struct(
        *(F.zeroifnull(F.sum(name).over(offset_window)).alias(name) for name in amounts)
    )
    offsets = totals.select("_range", offset.alias("_offset"))
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.sum(name).over(running_window) + F.col("_offset")[name]
        for name in amounts
    }
    joined = partitioned.join(F.broadcast(offsets), "_range")
    return joined.withColumns(running_totals).drop("_range", "_offset")
