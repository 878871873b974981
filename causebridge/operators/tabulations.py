"""Summary tables of visits by code, chapter, group, age and facility."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from causebridge.functions.columns import (
    present,
    rollup_level,
    sum_or_zero,
    sum_columns,
)
from causebridge.functions.dates import care_year
from causebridge.functions.lines import is_clinical
from causebridge.operators.curation import (
    coded,
    aggregate_by_label,
    aggregate_visits_by_label,
)
from causebridge.operators.ordering import top_per_group
from causebridge.schema import (
    AGE_BANDS,
    CARE_DATE,
    CHAPTER_NAME,
    CLINICAL_GROUP,
    CODE,
    CODE_TITLE,
    COUNT,
    FACILITY,
    KEY,
    LABEL,
    MANAGEMENT_GROUP,
    PRECISION,
    PROXY,
)


def count_records_per_code(curated: DataFrame) -> DataFrame:
    """Count curated records by code, title and chapter; all three are null for unmapped records."""
    return curated.groupBy(CODE, CODE_TITLE, CHAPTER_NAME).agg(
        F.count("*").alias("records")
    )


def collapse_by_code(
    records: DataFrame,
    resolver: DataFrame,
    by: Sequence[str] = (CODE,),
    measure: str = COUNT,
) -> DataFrame:
    """Aggregate all label variants by code, or by the resolver columns given in ``by``."""
    return (
        aggregate_by_label(records, resolver, visits=sum_or_zero(measure))
        .groupBy(*by)
        .agg(
            *sum_columns("records", "visits"),
            F.count(LABEL).alias("n_spellings"),
            F.count_distinct(KEY).alias("n_keys"),
        )
    )


def annual_code_table(records: DataFrame, resolver: DataFrame) -> DataFrame:
    """Return yearly clinical visits per code, with subtotals per chapter and year."""
    hierarchy = ["year", CHAPTER_NAME, CODE]
    totals = (
        aggregate_visits_by_label(
            records.filter(present(CARE_DATE)), resolver, care_year()
        )
        .filter(is_clinical())
        .groupingSets([hierarchy[:1], hierarchy[:2], hierarchy], *hierarchy)
        .agg(
            rollup_level("year", "chapter", "code"),
            F.when(F.grouping_id() == 0, F.min(CODE_TITLE)).alias(CODE_TITLE),
            *sum_columns("visits"),
            sum_or_zero("visits", F.col(PRECISION) == PROXY).alias("proxy_visits"),
        )
    )
    year_total = F.max(F.when(F.col("level") == "year", F.col("visits")))
    share = F.try_divide("visits", year_total.over(Window.partitionBy("year")))
    return totals.select(
        "year", "level", CHAPTER_NAME, CODE, CODE_TITLE, "visits", "proxy_visits"
    ).withColumn("share_of_year", share)


def build_group_crosswalk(records: DataFrame, resolver: DataFrame) -> DataFrame:
    """Cross-tabulate clinical visits by clinical and management group, which are many-to-many."""
    crosstab = (
        aggregate_visits_by_label(records, resolver)
        .filter(is_clinical())
        .groupBy(CLINICAL_GROUP, MANAGEMENT_GROUP)
        .agg(F.count_distinct(CODE).alias("n_codes"), *sum_columns("visits"))
    )
    margins = {
        "share_of_epidemiological": CLINICAL_GROUP,
        "share_of_management": MANAGEMENT_GROUP,
    }
    return crosstab.withColumns(
        {
            name: F.try_divide(
                "visits", F.sum("visits").over(Window.partitionBy(group_col))
            )
            for name, group_col in margins.items()
        }
    )


def compute_age_distribution(records: DataFrame, resolver: DataFrame) -> DataFrame:
    """Compute the age distribution of clinical visits, with one row per code and age band."""
    measures = {band: sum_or_zero(band) for band in AGE_BANDS}
    measures |= {
        f"{band}_missing": F.count_if(F.col(band).isNull()) for band in AGE_BANDS
    }
    band_structs = [
        F.struct(
            F.lit(band).alias("age_band"),
            F.col(band).alias("visits"),
            F.col(f"{band}_missing").alias("records_missing"),
            F.try_divide(band, sum(map(F.col, AGE_BANDS))).alias("share"),
        )
        for band in AGE_BANDS
    ]
    return (
        aggregate_by_label(records, resolver, **measures)
        .filter(is_clinical())
        .groupBy(CODE)
        .agg(*sum_columns(*measures))
        .select(CODE, F.inline(F.array(*band_structs)))
    )


def rank_top_causes(
    records: DataFrame, resolver: DataFrame, top_n: int = 5
) -> DataFrame:
    """Rank the top non-residual causes per facility and year by share of clinical visits."""
    facility_year = [FACILITY, "year"]
    totals = (
        coded(records.filter(present(FACILITY, CARE_DATE)), resolver)
        .filter(is_clinical())
        .groupBy(FACILITY, care_year(), CODE, "es_residual", CODE_TITLE)
        .agg(sum_or_zero(COUNT).alias("visits"))
    )
    # Take the minimum title after aggregating; doing so on the raw records would force a sort.
    non_residual = (
        totals.withColumn(
            "all_visits", F.sum("visits").over(Window.partitionBy(*facility_year))
        )
        .filter(~F.col("es_residual"))
        .groupBy(*facility_year, CODE, "all_visits")
        .agg(F.min(CODE_TITLE).alias(CODE_TITLE), *sum_columns("visits"))
    )
    ranked = top_per_group(
        non_residual, facility_year, [F.desc("visits"), CODE], top_n, "place"
    )
    share = F.try_divide("visits", "all_visits").alias("share")
    return ranked.select(*facility_year, "place", CODE, CODE_TITLE, "visits", share)
