"""Load deliveries into a curated table incrementally, without rereading or rewriting prior ones."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from causebridge.errors import InvalidDataError, MissingInputError
from causebridge.functions.columns import sum_or_zero
from causebridge.functions.dates import arrival_date, care_year
from causebridge.operators.curation import curate
from causebridge.operators.keys import common_spellings
from causebridge.schema import ARRIVAL, CODE, COUNT, LABEL
from causebridge.sources import files
from causebridge.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from causebridge.sources.tables import COMPRESSION, unsorted_writes

log = logging.getLogger(__name__)

PARTITION_COLUMNS = ("year", "delivery")


class DeliveryTable:
    """Curated records at ``path``, partitioned by year of care and then by delivery.

    Each delivery has its own partitions, so late-arriving rows land in the correct year without
    overwriting existing data. A delivery is loaded only once its commit marker is in
    ``_deliveries``. Until then readers ignore its partitions, and a retry overwrites them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._receipts = files.join(path, "_deliveries")

    def exists(self) -> bool:
        """Return whether a load has ever been started for this table."""
        return files.exists(self.spark, self._receipts)

    def loaded(self) -> list[int]:
        """Return the committed delivery numbers in ascending order."""
        names = files.list_names(self.spark, self._receipts)
        return sorted(int(name.removesuffix(".json")) for name in names)

    def load(
        self,
        delivery: int,
        records: DataFrame,
        resolver: DataFrame,
        spellings: DataFrame | None = None,
        label_col: str = LABEL,
    ) -> bool:
        """Curate and load one delivery. A replay is a no-op and returns False."""
        if files.exists(self.spark, self._receipt(delivery)):
            log.info("delivery %d is already in %s", delivery, self.path)
            return False
        if collisions := set(PARTITION_COLUMNS) & {
            name.lower() for name in records.columns
        }:
            raise InvalidDataError(
                f"rename the record columns {sorted(collisions)}, which name folders"
            )
        files.make_folder(self.spark, self._receipts)
        df = curate(records, resolver, label_col, spellings).withColumns(
            {"year": care_year(), "delivery": F.lit(delivery).cast("long")}
        )
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        with unsorted_writes(df.sparkSession):
            writer.parquet(
                self.path, partitionBy=PARTITION_COLUMNS, compression=COMPRESSION
            )
        files.publish_json(
            self.spark, self._receipt(delivery), {"schema": df.schema.jsonValue()}
        )
        return True

    def read(self) -> DataFrame:
        """Read all committed deliveries using their merged schema."""
        committed = self.loaded()
        if not committed:
            raise MissingInputError(f"no delivery has been loaded into {self.path}")
        markers = (
            files.read_json(self.spark, self._receipt(delivery))
            for delivery in committed
        )
        fields = {
            field.name: field
            for marker in markers
            for field in StructType.fromJson(marker["schema"])
        }
        df = self.spark.read.schema(StructType(list(fields.values()))).parquet(
            self.path
        )
        return df.filter(F.col("delivery").isin(committed))

    def _receipt(self, delivery: int) -> str:
        return files.join(self._receipts, f"{delivery}.json")


@scratch_scope()
def backfill(
    table: DeliveryTable,
    records: DataFrame,
    resolver: DataFrame,
    label_col: str = LABEL,
) -> None:
    """Load historical records as one delivery per arrival year, oldest first.

    The records are partitioned in a single pass so that each load reads only its own year.
    """
    spark = table.spark
    staging_dir = files.join(create_scratch_folder(table.spark), "history")
    spellings = materialize(common_spellings(records, label_col))
    history_df = records.withColumn("arrival_year", F.year(arrival_date()))
    with unsorted_writes(history_df.sparkSession):
        history_df.write.parquet(staging_dir, partitionBy="arrival_year")
    partitions = (name.partition("=") for name in files.list_names(spark, staging_dir))
    for year in sorted(int(value) for _, _, value in partitions if value):
        year_df = spark.read.schema(records.schema).parquet(
            f"{staging_dir}/arrival_year={year}"
        )
        table.load(year, year_df, resolver, spellings, label_col)


def filter_by_arrival_year(records: DataFrame, year: int) -> DataFrame:
    """Filter records by UTC arrival year, using a range predicate to allow data skipping."""
    start = datetime(year, 1, 1, tzinfo=UTC)
    end = datetime.max.replace(year=year, tzinfo=UTC)
    return records.filter(F.col(ARRIVAL).between(start, end))


def summarize_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Total records, mapped records and visits by year of care and delivery."""
    return deliveries_df.groupBy(*PARTITION_COLUMNS).agg(
        F.count("*").alias("records"),
        F.count(CODE).alias("mapped"),
        sum_or_zero(COUNT).alias("visits"),
    )
