"""Mapping coverage metrics: overall and by precision level, location and time period."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from causebridge.functions.columns import (
    most_frequent,
    present,
    rollup_level,
    sum_or_zero,
)
from causebridge.functions.dates import care_month, care_year
from causebridge.functions.lines import has_key, is_mapped
from causebridge.operators.curation import coded
from causebridge.schema import (
    AGGREGATED,
    CARE_DATE,
    CODE,
    EXACT,
    FACILITY,
    KEY,
    PRECISION,
    PROXY,
    ZONE,
)


def _weight(weight_col: str | None) -> Column:
    return F.col(weight_col) if weight_col else F.lit(1)


def coverage_metrics(
    code_col: str = CODE, weight_col: str | None = None
) -> list[Column]:
    """Return aggregates for the total, mapped and unmapped counts, and the mapped fraction."""
    weight = _weight(weight_col)
    total = sum_or_zero(weight)
    mapped = sum_or_zero(weight, present(code_col))
    return [
        total.alias("total"),
        mapped.alias("mapped"),
        (total - mapped).alias("unmapped"),
        (mapped / F.when(total != 0, total)).alias("coverage"),
    ]


def coverage(curated: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Compute ``coverage_metrics`` as a single row.

    For pre-aggregated input, ``weight_col`` names the column holding each row's record count.
    """
    return curated.agg(*coverage_metrics(weight_col=weight_col))


def coverage_by_precision(
    curated: DataFrame, weight_col: str | None = None
) -> DataFrame:
    """Return the record count and share per precision level, which is null for unmapped records."""
    level_counts = curated.groupBy(PRECISION).agg(
        F.sum(_weight(weight_col)).alias("records")
    )
    # Collecting into one row is safe because there are at most four levels.
    summary = level_counts.agg(
        F.collect_list(F.struct(PRECISION, "records")).alias("levels"),
        F.sum("records").alias("all"),
    )
    return summary.select(F.inline("levels"), "all").select(
        PRECISION, "records", F.try_divide("records", "all").alias("share")
    )


def precision_counts(weight_col: str | None = None) -> list[Column]:
    """Return aggregates for a group's record count, counts by precision level, and coverage."""
    weight = _weight(weight_col)
    precision = F.col(PRECISION)
    return [
        F.sum(weight).alias("records"),
        sum_or_zero(weight, precision == EXACT).alias("n_exacta"),
        sum_or_zero(weight, precision == AGGREGATED).alias("n_agregada"),
        sum_or_zero(weight, precision == PROXY).alias("n_proxy"),
        sum_or_zero(weight, precision.isNull()).alias("unmapped"),
        F.try_divide(sum_or_zero(weight, precision.isNotNull()), F.sum(weight)).alias(
            "coverage"
        ),
    ]


def coverage_rollup(records: DataFrame, resolver: DataFrame) -> DataFrame:
    """Roll up coverage by year, zone and facility; ``level`` distinguishes subtotals from nulls."""
    # Pre-aggregate so the rollup's 4x row expansion applies to counts, not the large table.
    counts = (
        coded(records, resolver).groupBy(care_year(), ZONE, FACILITY, PRECISION).count()
    )
    rollup = counts.rollup("year", ZONE, FACILITY).agg(
        rollup_level("all", "year", "zone", "facility"), *precision_counts("count")
    )
    return rollup.select("level", *rollup.drop("level").columns)


def coverage_drop_alerts(
    records: DataFrame, resolver: DataFrame, min_drop: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Find months where a facility's coverage fell at least ``min_drop`` from its previous month.

    ``top_unmapped`` is the unmapped key with the most records that month.
    """
    unmapped_key = F.when(has_key() & ~is_mapped(), F.col(KEY)).alias("unknown_key")
    monthly_counts = (
        coded(records.filter(present(FACILITY, CARE_DATE)), resolver)
        .groupBy(FACILITY, care_month(), unmapped_key)
        .agg(F.count("*").alias("records"), F.count_if(is_mapped()).alias("mapped"))
        .groupBy(FACILITY, "month_start")
        .agg(
            F.sum("records").alias("records"),
            F.sum("mapped").alias("mapped"),
            most_frequent(F.col("unknown_key"), F.col("records")).alias("top_unmapped"),
        )
    )
    facility_window = Window.partitionBy(FACILITY).orderBy("month_start")
    previous = F.lag(F.struct("month_start", "records", "mapped")).over(facility_window)
    # Cross-multiply integer counts for an exact comparison: in floating point, 0.3 - 0.2 < 0.1.
    mapped, total, prev_mapped, prev_total = (
        F.col(name).cast("decimal(15,0)")
        for name in ("mapped", "records", "previous.mapped", "previous.records")
    )
    scaled_drop = prev_mapped * total - mapped * prev_total
    return (
        monthly_counts.withColumn("previous", previous)
        .filter(
            scaled_drop * min_drop.denominator
            >= total * prev_total * min_drop.numerator
        )
        .select(
            FACILITY,
            "month_start",
            "records",
            F.try_divide("mapped", "records").alias("coverage"),
            F.col("previous.month_start").alias("previous_month"),
            F.try_divide("previous.mapped", "previous.records").alias(
                "previous_coverage"
            ),
            "top_unmapped",
        )
    )
