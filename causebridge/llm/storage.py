"""Materialize intermediate tables in the cluster's shared storage and clean them up promptly."""

from collections.abc import Callable
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame

from causebridge.sources import files
from causebridge.sources.scratch import create_scratch_folder, scratch_scope

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a scratch table that survives executor loss, and read it back."""
    return _write_scratch_table(df, create_scratch_folder(df.sparkSession))


def keeps_only_its_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame job to materialize its result and delete its intermediate tables."""

    @wraps(job)
    def wrapper(df: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        folder = create_scratch_folder(df.sparkSession)
        with scratch_scope():
            return _write_scratch_table(job(df, *args, **kwargs), folder)

    return wrapper


def _write_scratch_table(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back.

    The table makes the upstream shuffle files redundant, so eager shuffle cleanup is enabled.
    """
    spark = df.sparkSession
    path = files.join(folder, "rows")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(path, compression="snappy")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
