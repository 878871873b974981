"""Data quality checks for subtotal mismatches, double counting, outliers and reporting gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from causebridge.functions.columns import present, sum_or_zero, sum_columns
from causebridge.functions.dates import STUDY_PERIOD, StudyPeriod, care_year
from causebridge.functions.lines import (
    is_administrative,
    is_clinical,
    is_mapped,
    is_subtotal,
)
from causebridge.functions.text import trim_whitespace
from causebridge.operators.curation import coded, aggregate_visits_by_label
from causebridge.operators.joins import lookup_join
from causebridge.operators.keys import common_spellings
from causebridge.operators.resolver import find_entries_sharing_code
from causebridge.operators.screening import line_hash
from causebridge.operators.skew import find_hot_keys, aggregate_in_one_shuffle
from causebridge.schema import (
    CARE_DATE,
    CODE,
    COUNT,
    FACILITY,
    FACILITY_TYPE,
    FORM,
    MANAGEMENT_GROUP,
    RECORD_ID,
)
from causebridge.sources.scratch import materialize


def _select_form_lines(records: DataFrame) -> DataFrame:
    return records.filter(present(FORM)).select("*", line_hash(records))


def subtotal_mismatches(records: DataFrame, resolver: DataFrame) -> DataFrame:
    """Find forms and management groups whose subtotal differs from the sum of their detail lines.

    Duplicate lines are counted once.
    """

    def reconcile(lines: DataFrame) -> DataFrame:
        return (
            lines.distinct()
            .groupBy(FORM, MANAGEMENT_GROUP)
            .agg(
                F.max(F.when(F.col("es_total"), F.col(COUNT))).alias("reported"),
                sum_or_zero(COUNT, ~F.col("es_total")).alias("detail"),
                F.count_if(F.col(MANAGEMENT_GROUP).isNull()).alias("unmapped"),
            )
            .withColumn("difference", F.col("reported") - F.col("detail"))
            .withColumn(
                "unmapped_lines", F.sum("unmapped").over(Window.partitionBy(FORM))
            )
            .filter(F.col("difference") != 0)
            .drop("unmapped")
        )

    form_lines = _select_form_lines(records)
    lines = (
        coded(form_lines, resolver)
        .filter(~is_mapped() | ~is_administrative())
        .select(FORM, MANAGEMENT_GROUP, "es_total", COUNT, RECORD_ID, "line_hash")
    )
    return aggregate_in_one_shuffle(
        lines, [FORM], find_hot_keys(form_lines, [FORM]), reconcile
    )


def form_code_collisions(records: DataFrame, resolver: DataFrame) -> DataFrame:
    """Find forms that report one code under multiple label keys, and count the excess visits.

    Duplicate lines are counted once.
    """

    def find_collisions(lines: DataFrame) -> DataFrame:
        return (
            lines.distinct()
            .groupBy(FORM, CODE, "orden")
            .agg(F.count("*").alias("n_lines"), sum_or_zero(COUNT).alias("visits"))
            .groupBy(FORM, CODE)
            .agg(
                F.count("*").alias("n_keys"),
                *sum_columns("n_lines", "visits"),
                (F.sum("visits") - F.max("visits")).alias("excess"),
            )
            .filter(F.col("n_keys") > 1)
        )

    form_lines = _select_form_lines(records)
    # Only codes shared by multiple keys can collide, so filter to those lines before the shuffle.
    lines = (
        coded(form_lines, find_entries_sharing_code(resolver))
        .filter(is_mapped())
        .select(FORM, CODE, "orden", COUNT, RECORD_ID, "line_hash")
    )
    return aggregate_in_one_shuffle(
        lines, [FORM], find_hot_keys(form_lines, [FORM]), find_collisions
    )


def find_implausible_counts(
    records: DataFrame, resolver: DataFrame, factor: int = 10
) -> DataFrame:
    """Find clinical lines whose count exceeds ``factor`` times the 99th percentile of their peers.

    A line's ``peers`` are all other lines with a non-null count and the same code and facility
    type, ignoring the type's case and padding. ``p99`` is their exact percentile, treated as 1 if
    it is below 1. The rule applies to every line, but a line without peers is never flagged.
    """
    peer_keys, count = [CODE, "kind"], F.col(COUNT)
    with_counts = records.filter(present(COUNT))
    spellings = materialize(common_spellings(records))
    lines = coded(with_counts, resolver, spellings).filter(is_clinical())
    lines = lines.withColumn("kind", F.upper(trim_whitespace(FACILITY_TYPE)))
    # Each window partition holds only one row per distinct count.
    window = Window.partitionBy(*peer_keys)
    histogram = lines.groupBy(*peer_keys, count).agg(F.count("*").alias("lines"))
    num_peers = F.sum("lines").over(window) - 1
    running_total = F.sum("lines").over(window.orderBy(count))
    cumulative = histogram.withColumns({"peers": num_peers, "reached": running_total})
    # An outlier lies above the percentile, so excluding it does not change ranks up to that point.
    percentiles = materialize(
        cumulative.filter(
            (F.col("peers") > 0) & (100 * F.col("reached") >= 99 * F.col("peers"))
        )
        .groupBy(*peer_keys, "peers")
        .agg(F.min(count).alias("p99"))
    )
    is_outlier = count / factor > F.col("p99")
    candidates = lines.filter(count > factor)
    outliers = lookup_join(
        candidates,
        percentiles,
        peer_keys,
        "inner",
        condition=is_outlier,
        nulls_match=True,
    )
    return outliers.select(RECORD_ID, FACILITY, CARE_DATE, CODE, COUNT, "p99", "peers")


def build_double_count_report(records: DataFrame, resolver: DataFrame) -> DataFrame:
    """Report yearly visits by line type, and the ratio of the naive total to clinical visits."""
    return (
        aggregate_visits_by_label(records, resolver, care_year())
        .groupBy("year")
        .agg(
            sum_or_zero("visits").alias("visits_all"),
            sum_or_zero("visits", ~is_mapped()).alias("visits_unmapped"),
            sum_or_zero("visits", is_administrative()).alias("visits_administrative"),
            sum_or_zero("visits", is_subtotal()).alias("visits_subtotal"),
            sum_or_zero("visits", is_clinical()).alias("visits_clinical"),
        )
        .withColumn("inflation", F.try_divide("visits_all", "visits_clinical"))
    )


def reporting_gaps(
    records: DataFrame, resolver: DataFrame, period: StudyPeriod = STUDY_PERIOD
) -> DataFrame:
    """Find date ranges with no clinical records within each facility's time series.

    ``unmapped_records`` distinguishes a facility that stopped reporting from one whose labels
    stopped matching. Each window partition has at most one row per day of the period, regardless
    of facility size.
    """
    daily = (
        coded(
            records.filter(period.covers_record() & F.col(FACILITY).isNotNull()),
            resolver,
        )
        .groupBy(FACILITY, CARE_DATE)
        .agg(
            F.bool_or(is_clinical()).alias("covered"),
            F.count_if(~is_mapped()).alias("unmapped"),
        )
    )
    window = Window.partitionBy(FACILITY).orderBy(CARE_DATE)
    previous_date = F.lag(CARE_DATE).over(window)
    unmapped_in_gap = F.col("so_far") - F.col("unmapped") - F.lag("so_far").over(window)
    return (
        daily.withColumn("so_far", F.sum("unmapped").over(window))
        .filter("covered")
        .select(
            FACILITY,
            F.date_add(previous_date, 1).alias("gap_start"),
            F.date_sub(CARE_DATE, 1).alias("gap_end"),
            (F.datediff(CARE_DATE, previous_date) - 1).alias("n_days"),
            unmapped_in_gap.alias("unmapped_records"),
        )
        .filter(F.col("n_days") > 0)
    )
