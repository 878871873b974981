"""Closed-form models of the harmonised time series, fitted on weekly or monthly aggregates."""

import math
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from causebridge.functions.columns import sum_or_zero, sum_columns
from causebridge.functions.dates import (
    STUDY_PERIOD,
    StudyPeriod,
    care_month,
    care_week,
    get_week_start,
)
from causebridge.functions.lines import is_clinical
from causebridge.operators.curation import coded, aggregate_visits_by_label
from causebridge.operators.ordering import first_per_group
from causebridge.operators.series import fill_missing_weeks
from causebridge.schema import BREAK_RISK, CLINICAL_GROUP, CODE, COUNT
from causebridge.sources.scratch import materialize

RADIANS_PER_WEEK = 2 * math.pi * 7 / 365.25

# Shares are at most 1, so contrasts within this tolerance differ only by floating-point error.
_TIE_TOLERANCE = 1e-13


def seasonal_baseline(
    records: DataFrame, resolver: DataFrame, period: StudyPeriod = STUDY_PERIOD
) -> DataFrame:
    """Compare the final year's weekly visits to a trend and seasonality fitted on earlier years.

    Fits ``a + b t + c sin(w t) + d cos(w t)`` by least squares per clinical group, using complete
    weeks only. All groups share the same weeks, so the normal matrix depends only on the calendar
    and each group needs just four sums.
    """
    if period.first_year >= period.last_year:
        raise ValueError("a baseline needs at least one year before the last")
    first_full_week = get_week_start(period.first_day + timedelta(days=6))
    last_full_week = get_week_start(period.last_day - timedelta(days=6))
    training_weeks = (
        get_week_start(date(period.last_year, 1, 1)) - first_full_week
    ).days // 7

    time_steps = np.arange(training_weeks)
    angles = time_steps * RADIANS_PER_WEEK
    design = np.column_stack(
        [np.ones(training_weeks), time_steps, np.sin(angles), np.cos(angles)]
    )
    normal_inverse = np.linalg.inv(design.T @ design).tolist()

    t, visits = F.col("t"), F.col("visits")
    terms = [F.lit(1.0), t, F.sin(t * RADIANS_PER_WEEK), F.cos(t * RADIANS_PER_WEEK)]
    is_training = t < training_weeks
    window = Window.partitionBy(CLINICAL_GROUP)
    moments = F.array(
        *(F.sum(F.when(is_training, term * visits)).over(window) for term in terms)
    )
    expected = sum(
        term * sum(F.col("moments")[i] * weight for i, weight in enumerate(weights))
        for term, weights in zip(terms, normal_inverse)
    )
    squared_error = F.when(is_training, F.pow(visits - F.col("expected"), 2))
    totals = (
        coded(records.filter(period.covers_record()), resolver)
        .filter(is_clinical())
        .groupBy(CLINICAL_GROUP, care_week())
        .agg(sum_or_zero(COUNT).alias("visits"))
    )
    return (
        fill_missing_weeks(totals, period)
        .filter(F.col("week_start").between(first_full_week, last_full_week))
        .withColumn("t", F.datediff("week_start", F.lit(first_full_week)) / 7)
        .withColumn("moments", moments)
        .withColumn("expected", expected)
        .withColumn("typical_error", F.sqrt(F.avg(squared_error).over(window)))
        .filter(~is_training)
        .drop("t", "moments")
    )


def _compute_monthly_shares(
    records: DataFrame, resolver: DataFrame, period: StudyPeriod
) -> DataFrame:
    """Compute each code's monthly share of clinical visits (0 if absent), skipping empty months."""
    valid_records = records.filter(period.covers_record() & (F.col(COUNT) > 0))
    visits = materialize(
        aggregate_visits_by_label(valid_records, resolver, care_month())
        .filter(is_clinical())
        .groupBy(CODE, BREAK_RISK, "month_start")
        .agg(*sum_columns("visits"))
    )
    monthly_totals = visits.groupBy("month_start").agg(
        F.sum("visits").alias("month_visits")
    )
    months = F.sequence(
        F.lit(period.first_day), F.lit(period.last_day), F.expr("INTERVAL 1 MONTH")
    )
    visits_by_month = F.map_from_entries(
        F.collect_list(F.struct("month_start", "visits"))
    )
    share = F.try_divide(
        F.zeroifnull(F.try_element_at("by_month", "month_start")), "month_visits"
    )
    return (
        visits.groupBy(CODE, BREAK_RISK)
        .agg(visits_by_month.alias("by_month"))
        .withColumn("month_start", F.explode(months))
        .join(monthly_totals, "month_start")
        .select(CODE, BREAK_RISK, "month_start", share.alias("share"))
    )


def detect_series_breaks(
    records: DataFrame,
    resolver: DataFrame,
    period: StudyPeriod = STUDY_PERIOD,
    min_months: int = 6,
) -> DataFrame:
    """Find the best single change point in each code's monthly share of visits.

    Minimizing the within-segment sum of squares is equivalent to maximizing the contrast between
    the two segment means, which running sums provide for all splits at once. Ties go to the
    earliest month.
    """
    window = Window.partitionBy(CODE).orderBy("month_start")
    before_window = window.rowsBetween(Window.unboundedPreceding, -1)
    after_window = window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    n_before = F.col("months_before")
    n_after = F.col("months_after")
    mean_shift = F.abs(F.col("mean_after") - F.col("mean_before"))
    best_splits = (
        _compute_monthly_shares(records, resolver, period)
        .withColumns(
            {
                "months_before": F.count("*").over(before_window),
                "months_after": F.count("*").over(after_window),
                "mean_before": F.avg("share").over(before_window),
                "mean_after": F.avg("share").over(after_window),
            }
        )
        .filter(F.least(n_before, n_after) >= min_months)
        .withColumn(
            "contrast", mean_shift * F.sqrt(n_before * n_after / (n_before + n_after))
        )
        .withColumn("greatest", F.max("contrast").over(Window.partitionBy(CODE)))
        .filter(F.col("contrast") >= F.col("greatest") - _TIE_TOLERANCE)
    )
    return first_per_group(best_splits, [CODE], "month_start").select(
        CODE,
        F.col("month_start").alias("break_month"),
        "mean_before",
        "mean_after",
        BREAK_RISK,
    )
