"""Flag invalid and duplicate raw records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from causebridge.functions.columns import named, row_hash
from causebridge.functions.dates import STUDY_PERIOD, StudyPeriod
from causebridge.functions.lines import has_key
from causebridge.operators.joins import fits_broadcast
from causebridge.operators.keys import common_spellings, with_cached_key
from causebridge.operators.skew import find_hot_keys
from causebridge.schema import (
    AGE_BANDS,
    ARRIVAL,
    CARE_DATE,
    COUNT,
    FACILITY,
    KEY,
    RECORD_ID,
)
from causebridge.sources.scratch import materialize


def _dedup_columns(records: DataFrame) -> list[Column]:
    """Return the columns used to identify duplicate lines: all except the arrival column."""
    return [named(name) for name in records.drop(ARRIVAL).columns]


def line_hash(records: DataFrame) -> Column:
    """Return a ``line_hash`` column that, together with the record id, identifies a line.

    It only needs to distinguish the few lines that share an id, so 64 bits are enough.
    """
    return row_hash(*_dedup_columns(records)).alias("line_hash")


def flag_duplicates(records: DataFrame) -> DataFrame:
    """Add ``is_repeat``, which is false for exactly one copy of each line, the earliest to arrive.

    Duplicate ids are found from the id column alone. If they are small enough to broadcast, only
    their rows are shuffled; otherwise a single shuffle of all rows is cheaper.
    """
    id_counts = records.groupBy(RECORD_ID).count()
    duplicate_ids = materialize(
        id_counts.filter(F.col("count") > 1).select(F.col(RECORD_ID).alias("_id"))
    )
    if not fits_broadcast(duplicate_ids):
        return _rank_duplicates(records)
    ids = F.broadcast(duplicate_ids)
    id_matches = F.equal_null(RECORD_ID, "_id")
    unique_rows = records.join(ids, id_matches, "left_anti").withColumn(
        "is_repeat", F.lit(False)
    )
    return unique_rows.union(
        _rank_duplicates(records.join(ids, id_matches, "left_semi"))
    )


def _rank_duplicates(records: DataFrame) -> DataFrame:
    """Rank the copies of each line by arrival and flag all but the first.

    To limit skew, rows with a hot id are first ranked within each input partition, so only one
    copy per partition is shuffled for the final ranking.
    """
    dedup_keys = _dedup_columns(records)

    def flag_by_arrival(df: DataFrame, *salt: str) -> DataFrame:
        window = Window.partitionBy(*dedup_keys, *salt).orderBy(ARRIVAL)
        return df.withColumn("is_repeat", F.row_number().over(window) > 1).drop(*salt)

    hot_keys = find_hot_keys(records, [RECORD_ID])
    if hot_keys is None:
        return flag_by_arrival(records)
    hot_rows, other_rows = hot_keys.split(records, [RECORD_ID])
    flagged_hot_rows = materialize(
        flag_by_arrival(hot_rows.withColumn("_salt", F.spark_partition_id()), "_salt")
    )
    first_per_partition = flagged_hot_rows.filter(~F.col("is_repeat")).drop("is_repeat")
    return flag_by_arrival(other_rows.union(first_per_partition)).union(
        flagged_hot_rows.filter("is_repeat")
    )


def screen_records(
    records: DataFrame,
    period: StudyPeriod = STUDY_PERIOD,
    spellings: DataFrame | None = None,
) -> DataFrame:
    """Add ``reasons``, a comma-separated list of the rules a record violates, or null if none."""
    count = F.col(COUNT)
    rules = {
        "no_label": F.col(KEY).isNull() | ~has_key(),
        "no_facility": F.col(FACILITY).isNull(),
        "bad_date": F.col(CARE_DATE).isNull() | ~period.covers_record(),
        "bad_total": count.isNull() | (count < 0),
        "age_mismatch": sum(F.col(band).cast("long") for band in AGE_BANDS) != count,
        "repeat": F.col("is_repeat"),
    }
    reasons = F.concat_ws(
        ",", *(F.when(violated, name) for name, violated in rules.items())
    )
    keyed = with_cached_key(
        flag_duplicates(records), spellings=spellings or common_spellings(records)
    )
    return keyed.select(
        *map(named, records.columns), F.nullif(reasons, F.lit("")).alias("reasons")
    )


def count_rule_violations(screened: DataFrame) -> DataFrame:
    """Count the records that violate each rule."""
    reasons = screened.select(F.explode(F.split("reasons", ",")).alias("reason"))
    return reasons.groupBy("reason").agg(F.count("*").alias("records"))
