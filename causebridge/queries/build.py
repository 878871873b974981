"""Queries that run the full build or its individual stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from causebridge.plans import workbooks
from causebridge.plans.build import (
    curate_stage,
    master_stage,
    resolver_stage,
    run_build,
)
from causebridge.plans.warehouse import Warehouse
from causebridge.queries.inputs import (
    DICTIONARY,
    RECORDS,
    SHEET,
    WORKBOOKS,
    InputTables,
    open_warehouse,
)
from causebridge.schema import MASTER_COLUMNS, RESOLVER_COLUMNS


def ensure_resolver_built(inputs: InputTables, out_dir: str | None) -> Warehouse:
    """Return the warehouse at ``out_dir``, building its master and resolver if missing or stale."""
    warehouse = open_warehouse(inputs.spark, out_dir)
    master_stage(warehouse, inputs.path(SHEET), strict_depths=False, resume=True)
    resolver_stage(warehouse, inputs.path(DICTIONARY), resume=True)
    return warehouse


def ensure_warehouse_built(inputs: InputTables, out_dir: str | None) -> Warehouse:
    """Return the warehouse at ``out_dir``, building it if it has no curated table yet."""
    warehouse = open_warehouse(inputs.spark, out_dir)
    if not warehouse.curated.exists():
        curate_stage(
            ensure_resolver_built(inputs, warehouse.root), inputs.path(RECORDS)
        )
    return warehouse


def full_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build all three tables, starting from the latest valid workbook, and return their metrics."""
    input_path = InputTables(spark, data_dir).path
    warehouse = open_warehouse(spark, out_dir)
    metrics = run_build(
        warehouse, input_path(WORKBOOKS), input_path(RECORDS), input_path(DICTIONARY)
    )
    columns = [
        F.lit(value).cast("double" if name == "coverage" else "long").alias(name)
        for name, value in metrics.items()
    ]
    return spark.range(1, numPartitions=1).select(*columns)


def master_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the master table of codable entries from the classification sheet."""
    warehouse = open_warehouse(spark, out_dir)
    master_stage(warehouse, InputTables(spark, data_dir).path(SHEET))
    return warehouse.master.read().select(*MASTER_COLUMNS)


def resolver_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the lookup table from label keys to codes, building the master first if needed."""
    warehouse = ensure_resolver_built(InputTables(spark, data_dir), out_dir)
    return warehouse.read_resolver().select(*RESOLVER_COLUMNS)


def curate_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every record with its code and attributes, running upstream stages first if needed."""
    inputs = InputTables(spark, data_dir)
    warehouse = ensure_resolver_built(inputs, out_dir)
    curate_stage(warehouse, inputs.path(RECORDS))
    return warehouse.read_curated()


def workbook_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the first worksheet of every uploaded workbook into a single table as strings."""
    workbooks_path = InputTables(spark, data_dir).path(WORKBOOKS)
    return workbooks.ingest_workbooks(open_warehouse(spark, out_dir), workbooks_path)


def workbook_master_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a master for every uploaded workbook that passes validation."""
    workbooks_path = InputTables(spark, data_dir).path(WORKBOOKS)
    masters = workbooks.build_workbook_masters(
        open_warehouse(spark, out_dir), workbooks_path
    )
    return masters.select("workbook_id", *MASTER_COLUMNS)
