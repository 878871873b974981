"""Record-level reconciliation of a curated table against its expected contents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from causebridge.functions.columns import named, present, row_hash
from causebridge.operators.fanout import get_partition_count
from causebridge.operators.joins import lookup_join
from causebridge.operators.skew import HotKeys, find_hot_keys, aggregate_in_one_shuffle
from causebridge.schema import ATTRIBUTES, RECORD_ID, require_columns
from causebridge.sources.scratch import materialize

_COUNT_COLUMNS = ("stored_rows", "expected_rows")
# 1 for a stored row and -1 for an expected one.
_SIGN_COL = "_sign"


def compare_tables(stored_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Compare the tables on the columns of ``expected_df``, returning one row per mismatched id.

    ``finding`` is ``missing``, ``surplus``, ``record_differs`` or ``coding_differs``, and
    ``changed_columns`` lists the columns whose value sets differ. Mismatches are first detected by
    summing 64-bit row hashes. A dictionary edit gives many ids the same old and new coding, and so
    the same changed columns. Full rows are therefore shuffled only for one representative id per
    recoding and for ids with other changes.
    """
    names = expected_df.columns
    require_columns(stored_df, names, "the stored table")
    combined_df = _select_with_sign(stored_df, names, 1).union(
        _select_with_sign(expected_df, names, -1)
    )
    hot = find_hot_keys(combined_df, [RECORD_ID])
    record_hash = row_hash(*(named(name) for name in names if name not in ATTRIBUTES))
    coding_hash = row_hash(
        F.lit(0), *(named(name) for name in names if name in ATTRIBUTES)
    )
    hashes = combined_df.select(
        RECORD_ID, _SIGN_COL, record_hash.alias("record"), coding_hash.alias("coding")
    )
    shuffle_partitions = int(
        stored_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(get_partition_count(2 * stored_df.count()), shuffle_partitions)
    mismatches_df = materialize(
        aggregate_in_one_shuffle(
            hashes, [RECORD_ID], hot, _find_mismatches, num_partitions
        )
    )

    recoded_df = mismatches_df.filter(present("recoding"))
    other_mismatches_df = mismatches_df.filter(~present("recoding"))
    representatives_df = materialize(
        recoded_df.groupBy("recoding").agg(F.min(RECORD_ID).alias(RECORD_ID))
    )
    ids_df = (
        other_mismatches_df.filter(F.least(*_COUNT_COLUMNS) > 0)
        .select(RECORD_ID)
        .union(representatives_df.select(RECORD_ID))
    )
    rows = materialize(
        lookup_join(combined_df, materialize(ids_df), [RECORD_ID], "left_semi")
    )
    changes_df = materialize(_changed_columns(rows, names, hot))
    recoding_changes_df = representatives_df.join(changes_df, RECORD_ID).drop(RECORD_ID)
    report_df = other_mismatches_df.join(changes_df, RECORD_ID, "left").unionByName(
        lookup_join(recoded_df, recoding_changes_df, ["recoding"])
    )
    changed_columns = F.when(F.least(*_COUNT_COLUMNS) > 0, F.concat_ws(",", "changed"))
    return report_df.select(
        RECORD_ID, "finding", *_COUNT_COLUMNS, changed_columns.alias("changed_columns")
    )


def _select_with_sign(rows: DataFrame, names: Sequence[str], sign: int) -> DataFrame:
    return rows.select(*map(named, names), F.lit(sign).alias(_SIGN_COL))


def _checksums_differ(digest: Column) -> Column:
    """Return an aggregate that is true when the stored and expected hash sums differ.

    The high and low 32 bits are summed separately to avoid overflow.
    """
    halves = (F.shiftright(bits, 32) for bits in (digest, F.shiftleft(digest, 32)))
    high, low = (F.sum(half * F.col(_SIGN_COL)) for half in halves)
    return (high != 0) | (low != 0)


def _find_mismatches(hashes: DataFrame) -> DataFrame:
    """Return mismatched ids. If only the coding differs, ``recoding`` hashes the old/new pair."""
    side_conditions = F.col(_SIGN_COL) > 0, F.col(_SIGN_COL) < 0
    stored_count, expected_count = map(F.count_if, side_conditions)
    record_differs = (stored_count != expected_count) | _checksums_differ(
        F.col("record")
    )
    finding = (
        F.when(stored_count == 0, "missing")
        .when(expected_count == 0, "surplus")
        .when(record_differs, "record_differs")
        .when(_checksums_differ(F.xxhash64("record", "coding")), "coding_differs")
    )
    old_coding, new_coding = (
        F.when(condition, F.col("coding")) for condition in side_conditions
    )
    is_uniform = (F.min(old_coding) == F.max(old_coding)) & (
        F.min(new_coding) == F.max(new_coding)
    )
    recoding_hash = F.when(
        ~record_differs & is_uniform, F.xxhash64(F.min(old_coding), F.min(new_coding))
    )
    findings_df = hashes.groupBy(RECORD_ID).agg(
        finding, stored_count, expected_count, recoding_hash
    )
    return findings_df.toDF(RECORD_ID, "finding", *_COUNT_COLUMNS, "recoding").filter(
        present("finding")
    )


def _changed_columns(
    rows: DataFrame, names: Sequence[str], hot: HotKeys | None
) -> DataFrame:
    """For each id, list the columns with a value found in only one table, in column order."""
    column_hashes = F.array(*(row_hash(named(name)) for name in names))
    changed_positions = F.sort_array(F.collect_set("place"))

    def diff_columns(rows: DataFrame) -> DataFrame:
        return (
            rows.select(
                RECORD_ID,
                _SIGN_COL,
                F.posexplode(column_hashes).alias("place", "value"),
            )
            .groupBy(RECORD_ID, "place", "value")
            .agg((F.min(_SIGN_COL) == F.max(_SIGN_COL)).alias("is_one_sided"))
            .filter("is_one_sided")
            .groupBy(RECORD_ID)
            .agg(
                F.transform(
                    changed_positions, lambda pos: F.lit(list(names))[pos]
                ).alias("changed")
            )
        )

    num_partitions = get_partition_count(rows.count() * len(names))
    return aggregate_in_one_shuffle(
        rows, [RECORD_ID], hot, diff_columns, num_partitions
    )
