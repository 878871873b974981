"""Validation of uploaded workbooks, based on ``sources.workbooks.parse_workbooks`` output."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from causebridge.errors import InvalidDataError
from causebridge.operators.classification import (
    build_master,
    has_invalid_depth,
    is_coded,
)
from causebridge.operators.joins import lookup_join
from causebridge.sources.scratch import materialize
from causebridge.sources.workbooks import parse_workbooks, select_sheet_rows

log = logging.getLogger(__name__)

OK, BAD_DEPTH = "ok", "bad_depth"

_RECENT_WORKBOOK_LIMIT = 8


def summarize_workbook_validation(parsed: DataFrame) -> DataFrame:
    """Return each workbook's ``status``, rejection ``detail``, and row and code counts."""
    # A workbook that fails to parse has a single row, so these keys give one group per workbook.
    summary = parsed.groupBy("workbook_id", "problem", "detail").agg(
        F.count("row_no").alias("n_rows"),
        F.count_if(is_coded()).alias("n_codes"),
        F.min(F.when(has_invalid_depth(), F.col("row_no"))).alias("bad_row"),
    )
    depth_status = F.when(F.col("bad_row").isNull(), OK).otherwise(BAD_DEPTH)
    return summary.select(
        "workbook_id",
        F.coalesce("problem", depth_status).alias("status"),
        F.coalesce("detail", F.concat(F.lit("row "), "bad_row")).alias("detail"),
        "n_rows",
        "n_codes",
    )


def rejected_workbooks(parsed: DataFrame) -> DataFrame:
    """Return the workbooks that fail validation, with the rejection reason."""
    rejected = summarize_workbook_validation(parsed).filter(F.col("status") != OK)
    return rejected.select("workbook_id", "status", "detail")


def workbook_masters(parsed: DataFrame, rejected: DataFrame) -> DataFrame:
    """Build a master table for each workbook not in ``rejected``, using its own chapter names."""
    valid_rows = select_sheet_rows(parsed).join(rejected, "workbook_id", "left_anti")
    return build_master(valid_rows, scope=["workbook_id"])


def flag_duplicate_workbooks(workbooks: DataFrame) -> DataFrame:
    """Set ``copy_of`` on duplicates to the lowest id with the same bytes, shuffling only hashes."""
    digests = materialize(
        workbooks.select("workbook_id", F.sha2("content", 256).alias("digest"))
    )
    originals = (
        digests.dropna()
        .groupBy("digest")
        .agg(F.min("workbook_id").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    copy_of = F.nullif("original", "workbook_id").alias("copy_of")
    return lookup_join(digests, originals, ["digest"]).select("workbook_id", copy_of)


def audit_workbooks(workbooks: DataFrame) -> DataFrame:
    """Report each workbook's validation status, size and whether it is a duplicate."""
    summary = summarize_workbook_validation(parse_workbooks(workbooks)).drop("detail")
    return summary.join(flag_duplicate_workbooks(workbooks), "workbook_id", "left")


def get_latest_valid_sheet(workbooks: DataFrame) -> tuple[int, DataFrame]:
    """Return the id and rows of the latest valid workbook, breaking ties by highest id.

    A recent upload is almost always valid, so older workbooks are parsed only if all recent ones
    fail. If the latest upload is rejected, the reason is logged or included in the raised error.
    """
    uploads = workbooks.select("published_at", "workbook_id", "file_name")
    recent = uploads.orderBy(F.desc("published_at"), F.desc("workbook_id")).take(
        _RECENT_WORKBOOK_LIMIT
    )
    is_recent = F.col("workbook_id").isin([upload["workbook_id"] for upload in recent])
    validation_result = F.struct(*uploads.columns, "status", "detail")
    rejection = None
    for batch_filter in (is_recent, ~is_recent):
        parsed = materialize(parse_workbooks(workbooks.filter(batch_filter)))
        latest, latest_valid = (
            summarize_workbook_validation(parsed)
            .join(uploads.filter(batch_filter), "workbook_id")
            .agg(
                F.max(validation_result),
                F.max(F.when(F.col("status") == OK, validation_result)),
            )
            .first()
        )
        if latest != latest_valid and not rejection:
            rejection = "{file_name} is rejected as {status}: {detail}".format(
                **latest.asDict()
            )
        if latest_valid:
            if rejection:
                log.warning(
                    "using the older %s, because %s",
                    latest_valid["file_name"],
                    rejection,
                )
            workbook_id = latest_valid["workbook_id"]
            return workbook_id, select_sheet_rows(parsed).filter(
                F.col("workbook_id") == workbook_id
            )
    raise InvalidDataError(f"no workbook can be used; {rejection or 'none was given'}")
