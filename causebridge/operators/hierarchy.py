"""Derive the classification hierarchy from the sheet's row order and title indentation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from causebridge.functions.columns import present, sum_or_zero, sum_columns
from causebridge.functions.dates import care_year
from causebridge.functions.lines import is_clinical
from causebridge.functions.text import title_indent
from causebridge.operators.classification import is_chapter
from causebridge.operators.curation import aggregate_visits_by_label
from causebridge.operators.ordering import first_per_group
from causebridge.schema import CARE_DATE, CODE

ROWS_PER_PAGE = 4096


def _tree_rows(sheet: DataFrame) -> DataFrame:
    return sheet.filter(present("title"))


def build_ancestor_links(
    sheet: DataFrame, rows_per_page: int = ROWS_PER_PAGE
) -> DataFrame:
    """Build the closure table ``(row_no, ancestor_row_no, distance)`` for all titled rows.

    Each row links to itself at distance 0. Its parent is the last preceding row with a smaller
    indent, so its only candidate ancestor at a level is the last row with exactly that indent. The
    candidate is an ancestor unless a shallower row came later. This finds all ancestors without
    iteration. The search window is partitioned by sheet page, and one row per page and level
    forward-fills the result into later pages.
    """
    indent = F.when(is_chapter(), 0).otherwise(title_indent("title")).alias("indent")
    levels = (
        _tree_rows(sheet)
        .select(
            "row_no", indent, F.floor(F.col("row_no") / rows_per_page).alias("page")
        )
        .withColumn("level", F.explode(F.sequence(F.lit(0), "indent")))
        .withColumn(
            "opener", F.when(F.col("level") == F.col("indent"), F.col("row_no"))
        )
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    prior_pages_window = (
        Window.partitionBy("level").orderBy("page").rowsBetween(*preceding_frame)
    )
    carryover = (
        levels.groupBy("page", "level")
        .agg(F.max("opener").alias("opener"))
        .select(
            "page", "level", F.max("opener").over(prior_pages_window).alias("carried")
        )
    )
    page_candidate = F.max("opener").over(
        Window.partitionBy("page", "level").orderBy("row_no")
    )
    row_window = Window.partitionBy("page", "row_no")
    return (
        levels.join(carryover, ["page", "level"])
        .repartition("page")
        .withColumn("ancestor_row_no", F.coalesce(page_candidate, "carried"))
        .withColumn(
            "latest", F.max("ancestor_row_no").over(row_window.orderBy("level"))
        )
        .filter(F.col("ancestor_row_no") == F.col("latest"))
        .withColumn(
            "distance", F.row_number().over(row_window.orderBy(F.desc("level"))) - 1
        )
        .select("row_no", "ancestor_row_no", "distance")
    )


def get_ancestors(sheet: DataFrame, rows_per_page: int = ROWS_PER_PAGE) -> DataFrame:
    """Pair every titled row with each ancestor up to its chapter, including both codes."""
    codes = sheet.select("row_no", "code")
    return (
        build_ancestor_links(sheet, rows_per_page)
        .filter(F.col("distance") > 0)
        .join(codes, "row_no")
        .join(codes.toDF("ancestor_row_no", "ancestor_code"), "ancestor_row_no")
        .select("row_no", "ancestor_row_no", "distance", "code", "ancestor_code")
    )


def hierarchy_rollup(
    records: DataFrame, resolver: DataFrame, sheet: DataFrame
) -> DataFrame:
    """Roll up yearly clinical visits per tree node, both excluding and including descendants.

    A code maps to the first row that has it, falling back to the chapter with that number.
    """
    tree = _tree_rows(sheet)
    by_code = tree.select(F.col("code").alias(CODE), "row_no", F.lit(1).alias("choice"))
    by_chapter = tree.filter(is_chapter()).select("chapter_no", "row_no", F.lit(2))
    candidates = by_code.union(by_chapter).join(
        resolver.select(CODE), CODE, "left_semi"
    )
    code_nodes = first_per_group(candidates, [CODE], "choice", "row_no")
    return (
        aggregate_visits_by_label(
            records.filter(present(CARE_DATE)), resolver, care_year()
        )
        .filter(is_clinical())
        .groupBy("year", CODE)
        .agg(*sum_columns("visits"))
        .join(code_nodes, CODE)
        .join(build_ancestor_links(sheet), "row_no")
        .groupBy("year", F.col("ancestor_row_no").alias("row_no"))
        .agg(
            sum_or_zero("visits", F.col("distance") == 0).alias("own_visits"),
            *sum_columns("visits")
        )
        .join(sheet.select("row_no", "code", "class_kind"), "row_no")
        .select("year", "row_no", "code", "class_kind", "own_visits", "visits")
    )
