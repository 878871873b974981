"""Input tables and the output warehouse for the named queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from causebridge import schema
from causebridge.operators.classification import build_master
from causebridge.operators.curation import unmapped_keys
from causebridge.operators.resolver import build_resolver
from causebridge.plans.warehouse import Warehouse
from causebridge.sources import files
from causebridge.sources.scratch import materialize, create_scratch_folder
from causebridge.sources.tables import read_parquet

RECORDS = "emergency_records"
CORRECTIONS = "record_corrections"
DICTIONARY = "label_dictionary"
EDITS = "dictionary_edits"
REVIEWS = "label_reviews"
SHEET = "classification_sheet"
DRAFT = "classification_draft"
WORKBOOKS = "classification_workbooks"

TABLES = {
    RECORDS: schema.RECORD_SCHEMA,
    CORRECTIONS: schema.CORRECTION_SCHEMA,
    DICTIONARY: schema.DICTIONARY_SCHEMA,
    EDITS: schema.EDIT_SCHEMA,
    REVIEWS: schema.REVIEW_SCHEMA,
    SHEET: schema.SHEET_SCHEMA,
    DRAFT: schema.SHEET_SCHEMA,
    WORKBOOKS: schema.WORKBOOK_SCHEMA,
}


class InputTables:
    """Lazy reader for the tables in ``data_dir``, each a file or folder named ``NAME.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, table_name: str) -> str:
        """Return the path of an input table."""
        return files.join(self.data_dir, f"{table_name}.parquet")

    def read(self, table_name: str) -> DataFrame:
        """Read a table using its stored schema, which must include the required columns."""
        return read_parquet(self.spark, self.path(table_name), TABLES[table_name].names)

    @cached_property
    def records(self) -> DataFrame:
        return self.read(RECORDS)

    @cached_property
    def sheet(self) -> DataFrame:
        return self.read(SHEET)

    @cached_property
    def master(self) -> DataFrame:
        return build_master(self.sheet)

    @cached_property
    def resolver(self) -> DataFrame:
        """The resolver without official names, which avoids reading the classification."""
        return build_resolver(self.read(DICTIONARY))

    @cached_property
    def named_resolver(self) -> DataFrame:
        """The resolver enriched with each code's official title and chapter."""
        return materialize(build_resolver(self.read(DICTIONARY), self.master))

    @cached_property
    def unknown_keys(self) -> DataFrame:
        """The label keys in the records that have no dictionary match."""
        return unmapped_keys(self.records, self.resolver)


def open_warehouse(spark: SparkSession, out_dir: str | None) -> Warehouse:
    """Open the warehouse at ``out_dir``, or a temporary one removed on application exit."""
    return Warehouse(spark, out_dir or create_scratch_folder(spark))
