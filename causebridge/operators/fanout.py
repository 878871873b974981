"""Row id and partitioning helpers for steps that explode each text value into many rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from causebridge.sources.scratch import materialize

_ROWS_PER_TASK = 500_000


def get_partition_count(row_count: int) -> int:
    """Return a partition count that keeps the rows per task bounded at any input size."""
    return row_count // _ROWS_PER_TASK + 1


def with_row_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add a unique row id that downstream steps can shuffle instead of arbitrarily long text.

    The result is materialised so that ids stay stable across task retries.
    """
    return materialize(df.withColumn(id_col, F.monotonically_increasing_id()))


def spread(df: DataFrame, id_col: str, min_partitions: int = 1) -> DataFrame:
    """Repartition by ``id_col`` across all cores, into at least ``min_partitions`` partitions.

    Adaptive query execution sizes partitions by bytes, which is a poor proxy for the cost of
    exploding them. Downstream aggregations and windows on the same id need no further shuffle.
    """
    spark = df.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(partitions, spark.sparkContext.defaultParallelism, min_partitions), id_col
    )
