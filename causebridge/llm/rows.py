"""Skew-safe helpers to number, replicate and select rows without one task per whole group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from causebridge.llm import columns
from causebridge.llm.storage import materialize
from causebridge.operators.ordering import first_per_group

# Maximum number of copies of one row generated by a single task.
_COPIES_PER_CHUNK = 65_536
_BUCKET_BITS = 12


def with_copy_numbers(df: DataFrame) -> DataFrame:
    """Materialize the rows and add a zero-based ``copy`` index that distinguishes duplicates."""
    counts_df = materialize(df.groupBy(*df.columns).agg(F.count("*").alias("times")))
    return _repeat_rows(counts_df, _max_repeat_count(counts_df))


def random_key_bucket(key_col: str) -> Column:
    """Map a uniform 64-bit key to one of 4,096 equal-width, order-preserving buckets."""
    return F.shiftright(key_col, 64 - _BUCKET_BITS)


def with_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order_cols: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add a running sum of each measure per group, including the current row.

    ``bucket`` must split each group into ascending ranges of ``order_cols``. Each bucket is summed
    independently and offset by the totals of the preceding buckets, which spreads a skewed group
    across tasks. Group keys and buckets must be non-null. ``df`` is read twice, so it should be
    materialized.
    """
    df = df.withColumns({"_bucket": bucket, **measures})
    bucket_keys = [*group_cols, "_bucket"]
    totals_df = df.groupBy(*bucket_keys).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    preceding_window = Window.partitionBy(*group_cols).orderBy("_bucket")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = F.struct(
        *(
            F.zeroifnull(F.sum(name).over(preceding_window)).alias(name)
            for name in measures
        )
    )
    running_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: F.sum(name).over(running_window) + F.col("_shift")[name]
        for name in measures
    }
    joined_df = df.join(
        totals_df.select(*bucket_keys, offsets.alias("_shift")), bucket_keys
    )
    return joined_df.withColumns(running_sums).drop("_bucket", "_shift")


def select_documents(
    docs_df: DataFrame, selection_df: DataFrame, also_by: Sequence[str] = ()
) -> DataFrame:
    """Return the full rows listed in ``selection_df``, replicated by its ``times`` column.

    The null-safe join key is ``doc_id``, ``digest`` and the ``also_by`` columns. Documents are
    deduplicated on that key deterministically, so every run keeps the same row.
    """
    deduplicated_df = _deduplicate_documents(docs_df, also_by)
    keyed_df = selection_df.select(
        F.struct("doc_id", "digest", *also_by).alias("key"), "times"
    )
    selected_df = materialize(keyed_df.filter(F.col("times") > 0))
    return _repeat_rows(
        deduplicated_df.join(selected_df, "key"), _max_repeat_count(selected_df)
    ).select("row.*")


def select_ordered_documents(
    docs_df: DataFrame, selection_df: DataFrame, also_by: Sequence[str] = ()
) -> DataFrame:
    """Like ``select_documents``, but return one row per selection row, sorted by ``place``."""
    selected_df = materialize(
        selection_df.select(
            F.struct("doc_id", "digest", *also_by).alias("key"), "place"
        )
    )
    joined_df = _deduplicate_documents(docs_df, also_by).join(selected_df, "key")
    return joined_df.orderBy("place").select("row.*")


def _deduplicate_documents(docs_df: DataFrame, also_by: Sequence[str]) -> DataFrame:
    key = F.struct(columns.doc_id(), columns.digest(), *also_by).alias("key")
    tiebreaker = F.to_json(F.col("row").withField("text", F.col("row.text").isNull()))
    return first_per_group(
        docs_df.select(key, F.struct("*").alias("row")), ["key"], tiebreaker
    )


def _max_repeat_count(df: DataFrame) -> int:
    return df.agg(F.max("times")).first()[0] or 0


def _repeat_rows(df: DataFrame, max_repeats: int) -> DataFrame:
    """Replicate each row by ``times`` (1 to ``max_repeats``), spreading large counts over tasks."""
    repeat_count = F.col("times").cast("long")
    start = F.col("_start")
    chunks_df = df.withColumn(
        "_start",
        F.explode(F.sequence(F.lit(0), repeat_count - 1, F.lit(_COPIES_PER_CHUNK))),
    )
    if max_repeats > _COPIES_PER_CHUNK:
        chunks_df = chunks_df.repartition(F.to_json(F.struct(*chunks_df.columns)))
    copy_index = F.explode(
        F.sequence(start, F.least(start + _COPIES_PER_CHUNK, repeat_count) - 1)
    )
    return chunks_df.withColumn("copy", copy_index).drop("_start", "times")
