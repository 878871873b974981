"""Batch jobs for classification workbooks, supplied as XLSX files or as a table."""

from pyspark.sql import DataFrame

from causebridge.operators.classification import profile_master
from causebridge.operators.workbooks import rejected_workbooks, workbook_masters
from causebridge.plans.build import write_findings
from causebridge.plans.warehouse import Warehouse
from causebridge.sources.scratch import materialize, scratch_scope
from causebridge.sources.workbooks import (
    parse_workbooks,
    read_workbooks,
    select_sheet_rows,
    skipped_workbooks,
)


def ingest_workbooks(warehouse: Warehouse, path: str) -> DataFrame:
    """Write and return the worksheet rows of all workbooks, and report skipped workbooks."""
    workbooks = read_workbooks(warehouse.spark, path)
    table = warehouse.table("parsed_workbooks")
    table.overwrite(parse_workbooks(workbooks))
    skipped = _with_file_names(skipped_workbooks(table.read()), workbooks)
    write_findings(warehouse, "skipped_workbooks", skipped)
    return select_sheet_rows(table.read())


@scratch_scope()
def build_workbook_masters(warehouse: Warehouse, path: str) -> DataFrame:
    """Write and return a master per valid workbook; report profiles and rejected workbooks."""
    workbooks = read_workbooks(warehouse.spark, path)
    table = warehouse.table("workbook_masters")
    parsed = materialize(parse_workbooks(workbooks))
    rejected = _with_file_names(rejected_workbooks(parsed), workbooks)
    write_findings(warehouse, "rejected_workbooks", rejected)
    table.overwrite(
        workbook_masters(parsed, warehouse.report("rejected_workbooks").read())
    )
    profiles = _with_file_names(
        profile_master(table.read(), ["workbook_id"]), workbooks
    )
    warehouse.report("workbook_profiles").overwrite(profiles)
    return table.read()


def _with_file_names(report: DataFrame, workbooks: DataFrame) -> DataFrame:
    return report.join(workbooks.select("workbook_id", "file_name"), "workbook_id")
