"""Time series of clinical visits.

All window functions here run on aggregated data, so window size is bounded by the calendar and
the dictionary rather than by the record count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from causebridge.functions.columns import present, sum_or_zero, sum_columns
from causebridge.functions.dates import (
    STUDY_PERIOD,
    StudyPeriod,
    care_month,
    care_week,
    care_year,
    get_week_start,
)
from causebridge.functions.lines import is_administrative, is_clinical, is_mapped
from causebridge.operators.curation import (
    coded,
    aggregate_by_label,
    aggregate_visits_by_label,
)
from causebridge.operators.resolver import (
    find_entries_sharing_code,
    with_master_columns,
    with_old_chapter,
)
from causebridge.schema import (
    BREAK_RISK,
    CARE_DATE,
    CHAPTER,
    CLINICAL_GROUP,
    CODE,
    COUNT,
    FACILITY,
    KEY,
    LOW_RISK,
    MANAGEMENT_GROUP,
)
from causebridge.sources.scratch import materialize

WEEKS_PER_YEAR = 52


def build_series_by_break_risk(
    records: DataFrame,
    resolver: DataFrame,
    period: Column | str | None = None,
    group_cols: Sequence[str] = (MANAGEMENT_GROUP,),
    measure: str = COUNT,
) -> DataFrame:
    """Build a clinical time series, split by whether the cause changes chapter in ICD-11.

    ``period`` is a record column or expression and defaults to the month of care. ``group_cols``
    lists resolver columns to group by. ``measure`` is the record column summed as ``visits``.
    """
    period = care_month() if period is None else period
    return (
        aggregate_by_label(records, resolver, period, visits=sum_or_zero(measure))
        .filter(is_clinical())
        .groupBy(*records.select(period).columns, *group_cols, BREAK_RISK)
        .agg(*sum_columns("records", "visits"))
    )


def fill_missing_weeks(totals: DataFrame, period: StudyPeriod) -> DataFrame:
    """Zero-fill missing weeks in totals keyed by clinical group and ``week_start``."""
    weeks = F.sequence(
        F.lit(get_week_start(period.first_day)),
        F.lit(period.last_day),
        F.expr("INTERVAL 7 DAYS"),
    )
    measures = totals.drop(CLINICAL_GROUP, "week_start").columns
    totals_by_week = F.map_from_entries(
        F.collect_list(F.struct("week_start", F.struct(*measures)))
    )
    values = F.try_element_at("observed", "week_start")
    return (
        totals.groupBy(CLINICAL_GROUP)
        .agg(totals_by_week.alias("observed"))
        .withColumn("week_start", F.explode(weeks))
        .select(
            CLINICAL_GROUP,
            "week_start",
            *(F.zeroifnull(values[m]).alias(m) for m in measures),
        )
    )


def build_weekly_group_series(
    records: DataFrame, resolver: DataFrame, period: StudyPeriod = STUDY_PERIOD
) -> DataFrame:
    """Return zero-filled weekly visits per clinical group, with a rolling mean and 52-week lag."""
    totals = (
        coded(records.filter(period.covers_record()), resolver)
        .filter(is_clinical())
        .groupBy(CLINICAL_GROUP, care_week())
        .agg(
            sum_or_zero(COUNT).alias("visits"),
            F.count_distinct(FACILITY).alias("facilities"),
        )
    )
    window = Window.partitionBy(CLINICAL_GROUP).orderBy("week_start")
    mean = F.when(
        F.row_number().over(window) >= 4,
        F.avg("visits").over(window.rowsBetween(-3, 0)),
    )
    return fill_missing_weeks(totals, period).withColumns(
        {
            "mean_4_weeks": mean,
            "visits_year_before": F.lag("visits", WEEKS_PER_YEAR).over(window),
        }
    )


def series_break_bridge(
    records: DataFrame, resolver: DataFrame, master: DataFrame
) -> DataFrame:
    """Reconcile yearly visits per chapter between the old and new classifications."""
    chapters = with_master_columns(
        with_old_chapter(resolver), master, CHAPTER
    ).withColumns(
        {
            "old": F.coalesce("old_chapter", CHAPTER),
            "new": F.coalesce(CHAPTER, "old_chapter"),
        }
    )
    is_old = F.col("side") == "old"
    has_moved = F.col("moved")
    return (
        aggregate_visits_by_label(
            records.filter(present(CARE_DATE)), chapters, care_year()
        )
        .filter(is_clinical() & F.col("old").isNotNull())
        .withColumn("moved", F.col("old") != F.col("new"))
        .unpivot(["year", "visits", "moved"], ["old", "new"], "side", CHAPTER)
        .groupBy("year", CHAPTER)
        .agg(
            sum_or_zero("visits", is_old).alias("visits_old"),
            sum_or_zero("visits", ~is_old).alias("visits_new"),
            sum_or_zero("visits", is_old & has_moved).alias("moved_out"),
            sum_or_zero("visits", ~is_old & has_moved).alias("moved_in"),
        )
        .withColumn(
            "apparent_change",
            F.try_divide(F.col("visits_new") - F.col("visits_old"), "visits_old"),
        )
    )


def wording_changeover(records: DataFrame, resolver: DataFrame) -> DataFrame:
    """Return each facility's runs of reporting days per label key, for codes with multiple keys.

    Each day is assigned the key with the most records. Ties go to the smallest key.
    """
    daily_key_counts = (
        coded(
            records.filter(present(FACILITY, CARE_DATE)),
            find_entries_sharing_code(resolver),
        )
        .filter(is_mapped())
        .groupBy(FACILITY, CODE, CARE_DATE, KEY)
        .count()
    )
    window = Window.partitionBy(FACILITY, CODE).orderBy(CARE_DATE, F.desc("count"), KEY)

    def differs_from_previous(column: str) -> Column:
        return ~F.equal_null(column, F.lag(column).over(window))

    return (
        daily_key_counts.withColumn("leads_day", differs_from_previous(CARE_DATE))
        .filter("leads_day")
        .withColumn("starts_run", differs_from_previous(KEY))
        .withColumn("run", F.count_if("starts_run").over(window))
        .groupBy(FACILITY, CODE, "run", KEY)
        .agg(
            F.min(CARE_DATE).alias("first_date"),
            F.max(CARE_DATE).alias("last_date"),
            F.count("*").alias("days_reported"),
        )
        .select(FACILITY, CODE, "first_date", "last_date", KEY, "days_reported")
    )


def summarize_operational_activity(
    records: DataFrame, resolver: DataFrame
) -> DataFrame:
    """Sum each administrative line by facility and month, with its ratio to clinical visits."""
    # Count distinct dates with a day-of-month bitmask to avoid a second shuffle.
    day_count = F.bit_count(F.bit_or(F.expr(f"shiftleft(1L, day({CARE_DATE}))")))
    monthly_totals = (
        coded(records.filter(present(FACILITY, CARE_DATE)), resolver)
        .filter(is_administrative() | is_clinical())
        .groupBy(
            FACILITY, care_month(), F.when(is_administrative(), F.col(KEY)).alias(KEY)
        )
        .agg(
            sum_or_zero(COUNT).alias("amount"),
            day_count.cast("long").alias("days_reported"),
        )
    )
    clinical_amount = F.when(F.col(KEY).isNull(), F.col("amount")).otherwise(0)
    month_window = Window.partitionBy(FACILITY, "month_start")
    return (
        monthly_totals.withColumn(
            "clinical_visits", F.sum(clinical_amount).over(month_window)
        )
        .filter(present(KEY))
        .withColumn("per_clinical_visit", F.try_divide("amount", "clinical_visits"))
    )


def comparable_year_change(
    records: DataFrame, resolver: DataFrame, period: StudyPeriod = STUDY_PERIOD
) -> DataFrame:
    """Compute the like-for-like, year-over-year ratio of visits per reporting day.

    Includes only facilities that reported in both years and causes without a series break.
    """
    valid_records = records.filter(period.covers_record() & F.col(FACILITY).isNotNull())
    prior_year_window = (
        Window.partitionBy(FACILITY).orderBy("year").rangeBetween(-1, -1)
    )
    facility_panel = materialize(
        valid_records.groupBy(FACILITY, care_year())
        .agg(F.count_distinct(CARE_DATE).alias("report_days"))
        .withColumn("report_days_before", F.sum("report_days").over(prior_year_window))
        .filter(present("report_days_before"))
    )
    exposure = facility_panel.groupBy("year").agg(
        F.count("*").alias("facilities"),
        *sum_columns("report_days", "report_days_before"),
    )
    is_care_year = F.col("year") == F.col("care_year")
    visits = (
        coded(valid_records, resolver)
        .filter(is_clinical() & (F.col(BREAK_RISK) == LOW_RISK))
        .groupBy(FACILITY, care_year().alias("care_year"), MANAGEMENT_GROUP)
        .agg(sum_or_zero(COUNT).alias("visits"))
        .withColumn("year", F.explode(F.array("care_year", F.col("care_year") + 1)))
        .join(facility_panel, [FACILITY, "year"], "left_semi")
        .groupBy("year", MANAGEMENT_GROUP)
        .agg(
            sum_or_zero("visits", is_care_year).alias("visits"),
            sum_or_zero("visits", ~is_care_year).alias("visits_before"),
        )
    )
    rate_ratio = F.try_divide(
        F.try_divide("visits", "report_days"),
        F.try_divide("visits_before", "report_days_before"),
    )
    return visits.join(exposure, "year").select(
        "year",
        MANAGEMENT_GROUP,
        *exposure.drop("year").columns,
        "visits",
        "visits_before",
        rate_ratio.alias("rate_ratio"),
    )
