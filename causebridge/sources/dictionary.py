"""Readers for bundled and custom label dictionaries."""

from importlib.resources import files as package_files
from io import BytesIO

from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from causebridge.schema import DICTIONARY_SCHEMA, require_columns
from causebridge.sources.tables import load, read_parquet


def read_bundled_dictionary_csv() -> bytes:
    """Read the CSV that maps Chile's daily emergency-care form labels (2019-2025) to ICD-11."""
    return package_files(__package__).joinpath("emergency_causes.csv").read_bytes()


def bundled_dictionary(spark: SparkSession) -> DataFrame:
    """Load the bundled dictionary, which builds use by default."""
    options = csv.ConvertOptions(column_types=to_arrow_schema(DICTIONARY_SCHEMA))
    arrow_table = csv.read_csv(
        BytesIO(read_bundled_dictionary_csv()), convert_options=options
    )
    return spark.createDataFrame(arrow_table, DICTIONARY_SCHEMA)


def read_dictionary(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read a dictionary from a ``.csv`` file or Parquet table, defaulting to the bundled one."""
    if path is None:
        return bundled_dictionary(spark)
    if not path.lower().endswith(".csv"):
        return read_parquet(spark, path, DICTIONARY_SCHEMA.names)
    raw_df = load(
        spark, path, "csv", header=True, multiLine=True, escape='"', mode="FAILFAST"
    )
    require_columns(raw_df, DICTIONARY_SCHEMA.names, path)
    return raw_df.select(
        *(raw_df[field.name].cast(field.dataType) for field in DICTIONARY_SCHEMA)
    )
