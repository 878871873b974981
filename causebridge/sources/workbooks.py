"""Read classification workbooks into DataFrames. Files are parsed in parallel, each by one task."""

from collections.abc import Iterator
from itertools import islice
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from causebridge.schema import SHEET_HEADERS, WORKBOOK_SCHEMA, require_columns
from causebridge.session import register_pickle_by_value
from causebridge.sources import xlsx
from causebridge.sources.tables import load, read_parquet

UNREADABLE = "unreadable"
MISSING_HEADER = "missing_header"

_ROWS_PER_BATCH = 10_000
_PARSED_SCHEMA = pa.schema(
    [("workbook_id", pa.int64()), ("problem", pa.string()), ("detail", pa.string())]
    + [("row_no", pa.int64())]
    + [(column, pa.string()) for column in SHEET_HEADERS.values()]
)

register_pickle_by_value(__name__, xlsx.__name__)


def read_classification(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per XLSX file at or below ``path``, falling back to Parquet if there are none.

    ``workbook_id`` is a hash of the file's path, and ``published_at`` is its modification time.
    """
    files_df = load(
        spark,
        path,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.[xX][lL][sS][xX]",
    )
    num_files = len(files_df._jdf.inputFiles())
    if not num_files:
        return read_parquet(spark, path)
    if files_df.count() < num_files:
        # Spark's scan skips empty files. Add them back so they are reported like other bad uploads.
        paths = [unquote(uri).replace(":///", ":/", 1) for uri in files_df.inputFiles()]
        paths_df = spark.createDataFrame(pa.table({"path": paths}))
        empty_files_df = paths_df.join(files_df.select("path"), "path", "left_anti")
        files_df = files_df.unionByName(
            empty_files_df.withColumn("content", F.lit(b"")), allowMissingColumns=True
        )
    return files_df.select(
        F.xxhash64("path").alias("workbook_id"),
        F.col("path").alias("file_name"),
        F.col("modificationTime").alias("published_at"),
        "content",
    )


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per workbook from an XLSX file, a directory or a Parquet table of uploads."""
    return require_columns(
        read_classification(spark, path), WORKBOOK_SCHEMA.names, path
    )


def parse_workbooks(workbooks_df: DataFrame) -> DataFrame:
    """Parse each workbook into worksheet rows with string cells, plus one status row.

    The status row has a null ``row_no``. Parse errors are recorded in its ``problem`` and
    ``detail`` columns, so one bad upload does not fail the job.
    """
    content_df = workbooks_df.select("workbook_id", "content")
    parallelism = workbooks_df.sparkSession.sparkContext.defaultParallelism
    if content_df.rdd.getNumPartitions() < parallelism:
        # Input splits are sized for scanning, and parsing costs far more per byte.
        content_df = content_df.repartition(parallelism, "workbook_id")
    return content_df.mapInArrow(_parse_batches, from_arrow_schema(_PARSED_SCHEMA))


def select_sheet_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the worksheet rows from the output of ``parse_workbooks``."""
    return parsed_df.where(F.col("row_no").isNotNull()).drop("problem", "detail")


def skipped_workbooks(parsed_df: DataFrame) -> DataFrame:
    """Return the workbooks that ``parse_workbooks`` could not read, with the reason."""
    return parsed_df.where(F.col("problem").isNotNull()).select(
        "workbook_id", "problem", "detail"
    )


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for workbook_id, content in zip(batch["workbook_id"], batch["content"])
        for row in _parse_workbook(workbook_id.as_py(), content.as_py())
    )
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), schema=_PARSED_SCHEMA)


def _parse_workbook(workbook_id: int, content: bytes | None) -> Iterator[tuple]:
    rows, problem, detail = [], None, None
    try:
        rows = xlsx.read_rows(content or b"", list(SHEET_HEADERS))
    except xlsx.MissingHeaders as error:
        problem, detail = MISSING_HEADER, str(error)
    except MemoryError:
        raise
    except Exception as error:
        # A corrupt file can raise almost any exception in the ZIP, codec, XML or number parsers.
        problem, detail = UNREADABLE, repr(error)
    yield (workbook_id, problem, detail, None) + (None,) * len(SHEET_HEADERS)
    for row in rows:
        yield (workbook_id, None, None, *row)
