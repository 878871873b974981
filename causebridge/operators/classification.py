"""Build the code master table from the coded entries of a classification sheet.

Functions that take a ``scope`` treat each distinct value of those columns, such as a workbook id,
as a separate classification.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from causebridge.errors import InvalidDataError
from causebridge.functions.text import has_text, parse_text_flag, strip_title_indent
from causebridge.operators.ordering import first_per_group
from causebridge.schema import CHAPTER, CHAPTER_NAME, MASTER_COLUMNS, STEM_CODE

MAX_DEPTH = 255


def is_coded() -> Column:
    """Return whether the sheet row has a code; chapters and blocks normally have none."""
    return has_text("code")


def is_chapter() -> Column:
    """Return whether the sheet row is a chapter heading."""
    return F.col("class_kind") == "chapter"


def depth() -> Column:
    """Parse the row's depth from a number or digit string; null unless it is 0 to 255."""
    raw = F.col("depth_in_kind")
    parsed = raw.try_cast("short")
    return F.when(
        raw.cast("string").rlike(r"\A[0-9]+\z") & (parsed <= MAX_DEPTH), parsed
    )


def has_invalid_depth() -> Column:
    """Return whether the row has a code and a non-null depth that is malformed or out of range."""
    return is_coded() & F.col("depth_in_kind").isNotNull() & depth().isNull()


def validate_depths(sheet: DataFrame) -> None:
    """Raise ``InvalidDataError`` if any coded row has an invalid depth."""
    count, first_row = (
        sheet.filter(has_invalid_depth()).agg(F.count("*"), F.min("row_no")).first()
    )
    if count:
        raise InvalidDataError(
            f"{count} coded rows have a depth outside 0 to {MAX_DEPTH}, first row {first_row}"
        )


def chapter_rows(sheet: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the sheet's chapter rows, with number and title unchanged."""
    return sheet.filter(is_chapter()).select(
        *scope,
        F.col("chapter_no").alias(CHAPTER),
        F.col("title").alias(CHAPTER_NAME),
        "row_no",
    )


def chapter_lookup(sheet: DataFrame) -> DataFrame:
    """Return distinct chapter numbers and titles; a chapter with two titles yields two rows."""
    return chapter_rows(sheet).drop("row_no").distinct()


def coded_entries(sheet: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Map the coded rows to the master schema, without chapter names."""
    return sheet.filter(is_coded()).select(
        *scope,
        F.col("code").alias(STEM_CODE),
        strip_title_indent("title").alias("descripcion"),
        F.col("chapter_no").alias(CHAPTER),
        depth().alias("profundidad"),
        parse_text_flag("is_leaf").alias("es_hoja"),
        parse_text_flag("is_residual").alias("es_residual"),
        F.col("release_uri").alias("uri_mms"),
        F.col("foundation_uri").alias("uri_foundation"),
        "row_no",
    )


def build_master(sheet: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Build one master row per coded sheet row. Depths are not checked; see ``validate_depths``.

    A chapter with several titles uses the first, so the join never duplicates rows.
    ``row_no`` is the last column and lets downstream lookups deduplicate codes.
    """
    join_keys = [*scope, CHAPTER]
    chapter_names = first_per_group(
        chapter_rows(sheet, scope), join_keys, "row_no"
    ).drop("row_no")
    master = coded_entries(sheet, scope).join(chapter_names, join_keys, "left")
    return master.select(*scope, *MASTER_COLUMNS, "row_no")


def deduplicate_codes(master: DataFrame) -> DataFrame:
    """Deduplicate the master into a lookup table, keeping the first sheet row for each code."""
    return first_per_group(master, [STEM_CODE], "row_no").drop("row_no")


def master_metrics() -> list[Column]:
    """Return aggregates counting codes, chapters (including null), leaves and residual codes."""
    return [
        F.count("*").alias("n_codes"),
        F.size(F.collect_set(F.struct(CHAPTER))).cast("long").alias("n_caps"),
        F.count(F.when(F.col("es_hoja"), 1)).alias("n_hojas"),
        F.count(F.when(F.col("es_residual"), 1)).alias("n_residual"),
    ]


def profile_master(master: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute ``master_metrics`` for each classification."""
    return master.groupBy(*scope).agg(*master_metrics())


def sheet_ambiguities(sheet: DataFrame) -> DataFrame:
    """Report duplicate codes and conflicting chapter titles, with the row number used for each."""
    codes = (
        sheet.filter(is_coded())
        .groupBy(F.lit("repeated_code").alias("finding"), F.col("code").alias("value"))
        .agg(F.count("*").alias("variants"), F.min("row_no").alias("used_row_no"))
    )
    chapters = (
        chapter_rows(sheet)
        .filter(F.col(CHAPTER).isNotNull())
        .groupBy(F.lit("chapter_conflict"), CHAPTER)
        .agg(F.count_distinct(F.struct(CHAPTER_NAME)), F.min("row_no"))
    )
    return codes.union(chapters).filter(F.col("variants") > 1)
