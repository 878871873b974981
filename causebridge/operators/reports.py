"""Build the standard reports from the codes already stored in a curated table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from causebridge.functions.columns import named, sum_or_zero, sum_columns
from causebridge.functions.lines import is_clinical
from causebridge.schema import BREAK_RISK, CODE, MANAGEMENT_GROUP, PRECISION

GROUPINGS = {
    "precision": (PRECISION,),
    "code": (CODE,),
    "series": ("month_start", MANAGEMENT_GROUP, BREAK_RISK),
}


def build_standard_reports(
    curated: DataFrame, date_col: str | None, measure_col: str | None
) -> DataFrame:
    """Aggregate record counts, shares and visits by precision, by code and by month in one scan.

    ``date_col`` names the date column and ``measure_col`` the column to sum. Without ``date_col``
    the monthly series is omitted, and without ``measure_col`` visits are 0. The series includes
    only clinical records. The label column is never read.
    """
    month = F.trunc(named(date_col), "month") if date_col else F.lit(None).cast("date")
    in_series = (is_clinical() & F.lit(date_col is not None)).alias("in_series")
    totals = curated.groupBy(
        PRECISION,
        CODE,
        month.alias("month_start"),
        MANAGEMENT_GROUP,
        BREAK_RISK,
        in_series,
    ).agg(
        F.count("*").alias("records"),
        sum_or_zero(named(measure_col) if measure_col else F.lit(0)).alias("visits"),
    )
    report = F.col("report")
    keys: list[Column] = [
        F.when(report == name, F.col(column)).alias(column)
        for name, columns in GROUPINGS.items()
        for column in columns
    ]
    # Window partitions are bounded: a report has at most one row per month and dictionary value.
    share = F.col("records") / F.sum("records").over(Window.partitionBy("report"))
    reports = (
        totals.withColumn("report", F.explode(F.lit(list(GROUPINGS))))
        .filter((report != "series") | F.col("in_series"))
        .groupBy("report", *keys)
        .agg(*sum_columns("records", "visits"))
    )
    return reports.select(*reports.columns[:-1], share.alias("share"), "visits")
