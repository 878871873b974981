"""Validate a new classification release and migrate the dictionary to it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from causebridge.functions.columns import true_condition_names, present, sum_columns
from causebridge.functions.text import trim_whitespace
from causebridge.operators.classification import (
    has_invalid_depth,
    is_chapter,
    is_coded,
    deduplicate_codes,
)
from causebridge.operators.curation import aggregate_by_label
from causebridge.operators.ordering import first_per_group
from causebridge.operators.resolver import with_break_risk
from causebridge.schema import BREAK_RISK, CHAPTER, CODE, HIGH_RISK, STEM_CODE

COMPARED_FIELDS = ("descripcion", CHAPTER, "es_hoja", "es_residual")
MIGRATION_COLUMNS = ("previous_code", "status")


def _is_invalid_flag(column: str) -> Column:
    return F.col(column).isNull() | ~F.lower(column).isin("true", "false")


def release_defects(sheet: DataFrame) -> DataFrame:
    """Find defects that would cause missed matches, hide a row or fail the build.

    The result has one row per sheet row and defect.
    """
    first_rows = (
        sheet.filter(is_coded())
        .groupBy("code")
        .agg(F.min("row_no").alias("first_row_no"))
    )
    chapters = first_per_group(
        sheet.filter(is_chapter()), ["chapter_no"], "row_no"
    ).select("chapter_no", F.struct("title").alias("chapter"))
    coded_row_checks = {
        "repeated_code": F.col("row_no") > F.col("first_row_no"),
        "padded_code": trim_whitespace("code") != F.col("code"),
        "bad_depth": has_invalid_depth(),
        "no_title": F.col("title").isNull(),
        "no_chapter": F.col("chapter").isNull(),
        "odd_flag": _is_invalid_flag("is_leaf") | _is_invalid_flag("is_residual"),
    }
    defects = {
        name: is_coded() & condition for name, condition in coded_row_checks.items()
    }
    defects["chapter_conflict"] = is_chapter() & (F.struct("title") != F.col("chapter"))
    return (
        sheet.filter(is_coded() | is_chapter())
        .join(first_rows, "code", "left")
        .join(chapters, "chapter_no", "left")
        .select(
            "row_no",
            F.explode(true_condition_names(defects)).alias("defect"),
            "code",
            "chapter_no",
        )
    )


def _pack_master_rows(master: DataFrame, name: str) -> DataFrame:
    """Return one row per code, with its master fields packed into the struct column ``name``."""
    entry = F.struct(STEM_CODE, *COMPARED_FIELDS, "uri_foundation").alias(name)
    return deduplicate_codes(master).select(STEM_CODE, entry)


def _field_changed(field: str) -> Column:
    return ~F.equal_null(f"old.{field}", f"new.{field}")


def _old_and_new_columns(field: str) -> list[Column]:
    return [
        F.col(f"{side}.{field}").alias(f"{side}_{field}") for side in ("old", "new")
    ]


def release_diff(old_master: DataFrame, new_master: DataFrame) -> DataFrame:
    """Return the codes that a new release adds, removes or changes in title, chapter or flags."""
    changed_fields = F.concat_ws(
        ",", *(F.when(_field_changed(field), field) for field in COMPARED_FIELDS)
    )
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(changed_fields != "", "changed")
    )
    return (
        _pack_master_rows(old_master, "old")
        .join(_pack_master_rows(new_master, "new"), STEM_CODE, "full")
        .withColumn("change", change_type)
        .filter(present("change"))
        .select(
            STEM_CODE,
            "change",
            F.when(F.col("change") == "changed", changed_fields).alias(
                "changed_fields"
            ),
            *_old_and_new_columns("descripcion"),
            *_old_and_new_columns(CHAPTER),
        )
    )


def release_impact(
    records: DataFrame,
    resolver: DataFrame,
    old_master: DataFrame,
    new_master: DataFrame,
) -> DataFrame:
    """Run ``track_code_changes`` on the resolver and add the affected record count per code."""
    usage = (
        aggregate_by_label(records, resolver).groupBy(CODE).agg(*sum_columns("records"))
    )
    changes = track_code_changes(resolver, old_master, new_master).join(
        usage, CODE, "left"
    )
    return changes.withColumn("records", F.zeroifnull("records"))


def migrate_dictionary(
    dictionary: DataFrame,
    old_master: DataFrame,
    new_master: DataFrame,
    break_codes: Sequence[str],
) -> DataFrame:
    """Migrate entry codes to a new release. Removed codes are kept, as they have no successor.

    Each entry records its ``previous_code`` and that code's ``status``, which is ``outside`` if the
    code is not in the old release. Its break risk is stored explicitly and set to high if its cause
    changes chapter.
    """
    entries = with_break_risk(dictionary.drop(*MIGRATION_COLUMNS), break_codes)
    joined = entries.join(
        track_code_changes(entries, old_master, new_master), CODE, "left"
    )
    return joined.withColumns(
        {
            "previous_code": F.col(CODE),
            "status": F.coalesce("status", F.lit("outside")),
            CODE: F.coalesce("new_code", CODE),
            BREAK_RISK: F.when(F.col("series_break"), HIGH_RISK).otherwise(
                F.col(BREAK_RISK)
            ),
        }
    ).select(*entries.columns, *MIGRATION_COLUMNS)


def track_code_changes(
    entries: DataFrame, old_master: DataFrame, new_master: DataFrame
) -> DataFrame:
    """Report how a new release affects each entry code that exists in the old release.

    A code missing from the new release is matched to its successor by foundation URI.
    """
    used_codes = entries.select(F.col(CODE).alias(STEM_CODE))
    candidates = _pack_master_rows(new_master, "heir").select(
        "heir", "heir.uri_foundation"
    )
    successors = first_per_group(
        candidates.filter(present("uri_foundation")),
        ["uri_foundation"],
        f"heir.{STEM_CODE}",
    )
    has_match = F.col("new").isNotNull()
    status = (
        F.when(~has_match, "removed")
        .when(F.col("same").isNull(), "recoded")
        .otherwise("kept")
    )
    return (
        _pack_master_rows(old_master.join(used_codes, STEM_CODE, "left_semi"), "old")
        .join(_pack_master_rows(new_master, "same"), STEM_CODE, "left")
        .join(
            successors, F.col("old.uri_foundation") == F.col("uri_foundation"), "left"
        )
        .withColumns({CODE: F.col(STEM_CODE), "new": F.coalesce("same", "heir")})
        .select(
            CODE,
            status.alias("status"),
            F.col(f"new.{STEM_CODE}").alias("new_code"),
            *_old_and_new_columns(CHAPTER),
            F.when(has_match, _field_changed("descripcion")).alias("retitled"),
            F.when(has_match, _field_changed(CHAPTER)).alias("series_break"),
        )
    )
