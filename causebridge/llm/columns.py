"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\v\f\r"


def doc_id() -> Column:
    """Return the document id as a bigint."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the document text, replacing null with an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def digest() -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 encoded ``text()``."""
    return F.unhex(F.sha2(text(), 256)).alias("digest")


def words(value: Column) -> Column:
    """Split a string into words, in order. A regular expression would be several times slower."""
    for space in WHITESPACE[1:]:
        value = F.replace(value, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(value, " "), "")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``num_folds`` is ``fold``; false for null ids."""
    return F.equal_null(F.crc32(doc_id().cast("string")) % num_folds, F.lit(fold))


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a nested literal, sent to the JVM as one JSON string that Catalyst constant-folds."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def count_at_most(sorted_values: Column, length: int, value: Column) -> Column:
    """Count how many of the ``length`` ascending values are at most ``value``, by binary search."""
    strides = F.lit([1 << bit for bit in reversed(range(max(length, 1).bit_length()))])

    def advance(count: Column, stride: Column) -> Column:
        can_advance = F.get(sorted_values, count + stride - 1) <= value
        return F.when(can_advance, count + stride).otherwise(count)

    return F.aggregate(strides, F.lit(0), advance)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array; ``combine`` must be associative.

    Doubling the stride on each pass takes O(n log n) steps, whereas appending would take O(n^2).
    """
    strides = F.filter(
        F.lit([1 << bit for bit in range(31)]), lambda step: step < F.size(values)
    )

    def apply_stride(acc: Column, stride: Column) -> Column:
        def combine_with_preceding(value: Column, i: Column) -> Column:
            return F.when(i >= stride, combine(acc[i - stride], value)).otherwise(value)

        return F.transform(acc, combine_with_preceding)

    return F.aggregate(strides, values, apply_stride)
