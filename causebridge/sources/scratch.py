"""Scratch tables that keep intermediate results on shared storage to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from causebridge.errors import BuildError
from causebridge.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_exit_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise BuildError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage, deleted on scratch scope or application exit."""
    folder = files.TemporaryFolder(spark, get_shared_folder(spark), "causebridge")
    if exit_stack := _scratch_exit_stack.get():
        exit_stack.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this context's scratch folders on exit; use for jobs that write out all results.

    Without it, a streaming query would retain every micro-batch's scratch tables while it runs.
    """
    with ExitStack() as exit_stack:
        exit_stack.callback(
            _scratch_exit_stack.reset, _scratch_exit_stack.set(exit_stack)
        )
        yield


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, using ``df.sparkSession`` by default.

    This truncates the lineage, avoids rescanning the records when a result is reused, and lets the
    optimizer choose downstream join strategies from the result's actual size. Snappy compression
    keeps the on-disk size close to the in-memory size.
    """
    spark = spark or df.sparkSession
    path = files.join(create_scratch_folder(spark), "rows")
    df.write.parquet(path, compression="snappy")
    return spark.read.schema(df.schema).parquet(path)
