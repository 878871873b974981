"""General-purpose column expressions."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a top-level column by its exact name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def present(*names: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to Parquet."""
    return reduce(operator.and_, (named(name).isNotNull() for name in names))


def row_hash(*cols: Column) -> Column:
    """Compute a 64-bit row hash. Null flags are included because Spark's hash skips nulls."""
    return F.xxhash64(*cols, *(col.isNull() for col in cols))


def evaluate_once(expression: Column) -> Column:
    """Wrap an expression so it is evaluated once per row, in the projection that selects it.

    Catalyst inlines a projected expression into every downstream filter on it and pushes those
    filters down to the scan, below any aggregate. It does not do so for a generator's output.
    """
    return F.explode(F.array(expression))


def sum_or_zero(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value``, optionally over the rows matching ``where``, returning 0 instead of null."""
    column = F.col(value) if isinstance(value, str) else value
    return F.coalesce(
        F.sum(column if where is None else F.when(where, column)), F.lit(0)
    )


def most_frequent(value: Column, frequency: Column) -> Column:
    """Aggregate to the non-null ``value`` with the highest frequency, or the smallest on ties."""
    candidate = F.struct((-frequency).alias("rarity"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), candidate))["value"]


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )


def rollup_level(*names: str) -> Column:
    """Return the row's rollup level name as ``level``; ``names`` are ordered coarse to fine."""
    return F.lit(list(reversed(names)))[F.bit_count(F.grouping_id())].alias("level")


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column of partial totals, preserving its name."""
    return [F.sum(name).alias(name) for name in names]
