"""Approximate reports whose memory use and shuffle size do not grow with label cardinality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from causebridge.functions.columns import present, rollup_level, sum_columns
from causebridge.functions.dates import care_year
from causebridge.functions.lines import has_key, is_clinical, is_mapped
from causebridge.operators.curation import coded
from causebridge.operators.keys import with_cached_key
from causebridge.schema import CARE_DATE, CODE, COUNT, FACILITY_TYPE, KEY, LABEL, ZONE

# 2**14 HyperLogLog registers give a standard error below 1%.
HLL_PRECISION = 14
# A frequent-items sketch of this size has an error below 0.1% of the input row count.
TRACKED_KEYS = 4096
# Number of buckets used to pre-merge each year's per-partition sketches before the final merge.
SKETCH_MERGE_BUCKETS = 256
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def label_sketches(records: DataFrame) -> DataFrame:
    """Return row counts and HyperLogLog sketches of spellings and keys, by year and zone."""
    return (
        with_cached_key(records)
        .groupBy(care_year(), ZONE)
        .agg(
            F.count("*").alias("records"),
            F.hll_sketch_agg(F.nullif(LABEL, F.lit("")), HLL_PRECISION).alias(
                "spellings"
            ),
            F.hll_sketch_agg(F.nullif(KEY, F.lit("")), HLL_PRECISION).alias("keys"),
        )
    )


def estimate_label_cardinality(sketches: DataFrame) -> DataFrame:
    """Estimate distinct spellings and keys overall, per year and per zone, using only sketches.

    ``sketches`` may be a union of multiple ``label_sketches`` outputs, e.g. one per delivery.
    """
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"n_{name}")
        for name in ("spellings", "keys")
    ]
    return (
        sketches.rollup("year", ZONE)
        .agg(rollup_level("all", "year", "zone"), *sum_columns("records"), *estimates)
        .select("level", "year", ZONE, "records", "n_spellings", "n_keys")
    )


def find_frequent_unmapped_keys(
    records: DataFrame, resolver: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find keys that account for at least ``min_share`` of a year's unmapped records.

    The cutoff is lowered by the sketch's maximum error to avoid false negatives.
    """
    cutoff = min_share - 4 / TRACKED_KEYS
    if cutoff < min_share / 2:
        raise ValueError(
            f"a share of {min_share} is too small for the sketch to resolve"
        )
    max_tracked = F.lit(TRACKED_KEYS)
    top_k = F.lit(int(2 / cutoff))
    sketch = F.call_function("approx_top_k_accumulate", F.col(KEY), max_tracked)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    )
    top_keys = F.call_function("approx_top_k_estimate", merged_sketch, top_k)
    return (
        coded(records.filter(present(CARE_DATE)), resolver)
        .filter(has_key() & ~is_mapped())
        .withColumn(
            "merger", F.pmod(F.spark_partition_id(), F.lit(SKETCH_MERGE_BUCKETS))
        )
        .groupBy(care_year(), "merger")
        .agg(sketch.alias("sketch"), F.count("*").alias("unmapped_records"))
        .groupBy("year")
        .agg(top_keys.alias("leaders"), *sum_columns("unmapped_records"))
        .select(
            "year",
            F.inline("leaders").alias(KEY, "estimated_records"),
            "unmapped_records",
        )
        .filter(F.col("estimated_records") >= cutoff * F.col("unmapped_records"))
    )


def estimate_visit_quantiles(records: DataFrame, resolver: DataFrame) -> DataFrame:
    """Estimate quantiles of the visit count per clinical line, by code and facility type."""
    quantiles = F.percentile_approx(COUNT, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        coded(records.filter(F.col(COUNT) >= 0), resolver)
        .filter(is_clinical())
        .groupBy(CODE, FACILITY_TYPE)
        .agg(
            F.count("*").alias("records"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )
