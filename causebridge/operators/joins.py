"""Skew-resistant joins between a large fact table and a lookup table."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegralType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from causebridge.functions.columns import named
from causebridge.operators.skew import find_hot_keys

BROADCAST_LIMIT_SETTING = "spark.causebridge.broadcastLimitBytes"

_DEFAULT_BROADCAST_LIMIT_BYTES = 64 * 2**20
_BYTES_PER_FIELD = 16
_STREAM_SALT_BUCKETS = 16
# Caps the broadcast Bloom filter near 40 MB. At 20 million keys it still rejects most non-members.
_SIEVE_WORDS = 2**20
_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def fits_broadcast(df: DataFrame) -> bool:
    """Check the estimated size of ``df`` against the session's broadcast limit. Runs one job."""
    variable_sizes = [
        F.coalesce(F.octet_length(named(field.name).cast("string")), F.lit(0))
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    row_bytes = sum(
        variable_sizes, F.lit(_BYTES_PER_FIELD * (len(df.columns) + 1)).cast("long")
    )
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= int(
        df.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT_BYTES)
        )
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Return ``df`` with a broadcast hint if it fits the broadcast limit, otherwise unchanged."""
    return F.broadcast(df) if fits_broadcast(df) else df


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    condition: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on the shared ``keys`` and an optional ``condition``; fact columns come first.

    A small lookup is broadcast, so the facts are not shuffled. Otherwise the facts are split: rows
    with a hot key are joined to just the matching lookup rows, broadcast if they fit, and the
    remaining, unskewed rows use a shuffle join. ``how`` is any join type that is evaluated per
    fact row: inner, left, left_semi or left_anti. The lookup is computed more than once, so it
    should be cheap or materialized. Semi and anti joins on integer keys use a Bloom filter of the
    lookup's keys to avoid shuffling facts that cannot match.
    """
    aliases = {key: f"_lookup_{position}" for position, key in enumerate(keys)}
    lookup = lookup.withColumnsRenamed(aliases)
    key_conditions = [
        F.equal_null(named(key), alias) if nulls_match else named(key) == F.col(alias)
        for key, alias in aliases.items()
    ]
    join_condition = reduce(
        operator.and_,
        key_conditions if condition is None else [*key_conditions, condition],
    )

    def join(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(right, join_condition, how).drop(*aliases.values())

    if fits_broadcast(lookup):
        return join(facts, F.broadcast(lookup))
    if facts.isStreaming:
        # Hot keys cannot be detected in advance on a stream, so salt every key.
        salt = F.pmod(F.xxhash64(F.to_json(F.struct("*"))), F.lit(_STREAM_SALT_BUCKETS))
        lookup_salt = F.explode(F.sequence(F.lit(0), F.lit(_STREAM_SALT_BUCKETS - 1)))
        join_condition &= F.col("_salt") == F.col("_copy")
        salted = join(
            facts.withColumn("_salt", salt), lookup.withColumn("_copy", lookup_salt)
        )
        return salted.drop("_salt", "_copy")

    def skew_join(df: DataFrame) -> DataFrame:
        hot_keys = find_hot_keys(df, keys)
        if hot_keys is None:
            return join(df, lookup)
        hot_rows, other_rows = hot_keys.split(df, keys)
        hot_lookup, _ = hot_keys.split(lookup, list(aliases.values()))
        return join(hot_rows, broadcast_if_small(hot_lookup)).union(
            join(other_rows, lookup)
        )

    lookup_keys = lookup.select(*aliases.values())
    key_fields = [*facts.select(*map(named, keys)).schema, *lookup_keys.schema]
    has_integer_keys = all(
        isinstance(field.dataType, IntegralType) for field in key_fields
    )
    if how not in ("left_semi", "left_anti") or not has_integer_keys:
        return skew_join(facts)
    candidates, unmatched = _split_by_bloom_filter(facts, keys, lookup_keys)
    return (
        skew_join(candidates)
        if how == "left_semi"
        else skew_join(candidates).union(unmatched)
    )


def _split_by_bloom_filter(
    facts: DataFrame, keys: Sequence[str], lookup_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``facts`` into rows that may match ``lookup_keys`` and rows that definitely do not.

    Each lookup key sets four bits in one word of a size-bounded Bloom filter, which is broadcast.
    """

    def hash_to_word_and_mask(key_cols: Sequence[str]) -> tuple[Column, Column]:
        digest = F.xxhash64(*(named(name).cast("long") for name in key_cols))
        shifts = (
            F.shiftright(digest, offset).bitwiseAND(63).cast("int")
            for offset in (40, 46, 52, 58)
        )
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("long"), shift)
            for shift in shifts
        )
        return F.pmod(digest, F.lit(_SIEVE_WORDS)), reduce(
            lambda acc, bit: acc.bitwiseOR(bit), bits
        )

    word, mask = hash_to_word_and_mask(lookup_keys.columns)
    bloom_filter = lookup_keys.groupBy(word.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    word, mask = hash_to_word_and_mask(keys)
    joined = facts.join(F.broadcast(bloom_filter), word == F.col("_word"), "left")
    might_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(might_match).drop(*bloom_filter.columns), joined.filter(
        ~might_match
    ).drop(*bloom_filter.columns)
