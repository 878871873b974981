"""File source, trigger and state store configuration for streaming jobs."""

import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from causebridge.plans.warehouse import Warehouse
from causebridge.schema import LABEL
from causebridge.sources import files
from causebridge.sources.scratch import materialize, scratch_scope

# Keep state off-heap, use changelog checkpointing, and skip the read before each state write.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Feed:
    """A streaming source for Parquet files arriving at ``path``.

    Without a trigger ``interval``, such as ``"1 minute"``, a job processes the available files and
    stops. ``spellings`` is a materialized result of ``common_spellings`` on past records. It avoids
    most of the normalization cost without affecting results.
    """

    path: str
    files_per_batch: int | None = None
    interval: str | None = None
    spellings: DataFrame | None = None
    label_col: str = LABEL

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Return a streaming DataFrame with ``schema``, using ``label_col`` as the label column."""
        label_field = StructField(self.label_col, StringType())
        fields = [label_field if field.name == LABEL else field for field in schema]
        reader = spark.readStream.schema(StructType(fields))
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # Spark would otherwise skip a file that was last modified over a week before the newest.
        reader = reader.option("maxFileAge", "36500d")
        if files.is_file(spark, self.path):
            # File streams accept only directories and globs, so match a single file with a glob.
            directory, name = posixpath.split(self.path)
            return reader.parquet(posixpath.join(directory, f"{{{name}}}"))
        return reader.parquet(self.path)

    def writer(
        self, df: DataFrame, warehouse: Warehouse, job_name: str
    ) -> DataStreamWriter:
        """Return a writer for ``df`` with this source's trigger and the job's checkpoint."""
        writer = df.writeStream.option(
            "checkpointLocation", warehouse.path("checkpoints", job_name)
        )
        if self.interval:
            return writer.trigger(processingTime=self.interval)
        return writer.trigger(availableNow=True)


def start_update_stream(
    writer: DataStreamWriter,
    write_batch: Callable[[DataFrame], None],
    spark: SparkSession,
) -> StreamingQuery:
    """Start a streaming aggregation and pass each micro-batch's updated groups to ``write_batch``.

    Each updated group holds its full aggregate rather than a delta, so replaying a batch is
    idempotent. State is kept off-heap in RocksDB unless the session configures its own state store.
    """

    @scratch_scope()
    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # Materialize first: the stateful plan must run exactly once, and AQE is off in its session.
        write_batch(materialize(batch_df, spark))

    # A query copies the session config when it starts, so the config can be restored right after.
    unset_keys = [
        key for key in STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_DEFAULTS[key])
    try:
        return writer.outputMode("update").foreachBatch(process_batch).start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
