"""Join the resolver to individual records or to per-label aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from causebridge.functions.columns import sum_or_zero
from causebridge.functions.lines import (
    has_key,
    is_administrative,
    is_clinical,
    is_mapped,
)
from causebridge.operators.joins import lookup_join
from causebridge.operators.keys import with_cached_key, with_key
from causebridge.schema import ATTRIBUTES, COUNT, KEY, LABEL, require_columns

COLLISION_SUFFIX = "_right"


def resolve_attribute_names(
    record_columns: list[str], attributes: Sequence[str] = ATTRIBUTES
) -> dict[str, str]:
    """Map attributes to names that avoid ``record_columns``, ignoring case as Spark does."""
    existing_names = {name.lower() for name in record_columns}
    aliases = {}
    for attribute in attributes:
        aliases[attribute] = attribute
        while aliases[attribute] in existing_names:
            aliases[attribute] += COLLISION_SUFFIX
    return aliases


def curate(
    records: DataFrame,
    resolver: DataFrame,
    label_col: str = LABEL,
    spellings: DataFrame | None = None,
) -> DataFrame:
    """Append the resolver's attributes to every record, with nulls for unmapped records.

    ``records`` may be a stream and may have extra columns; all are preserved. Attributes with
    colliding names get the suffix ``_right``. For ``spellings``, see ``with_cached_key``.
    """
    require_columns(records, [label_col], "the table of records")
    aliases = resolve_attribute_names(records.columns)
    lookup = resolver.select(
        F.col(KEY).alias("_key"),
        *(
            F.col(name).alias(aliases[name])
            for name in ATTRIBUTES
            if name in resolver.columns
        ),
    )
    keyed = with_cached_key(records, label_col, "_key", spellings)
    return lookup_join(keyed, lookup, ["_key"]).drop("_key")


def coded(
    records: DataFrame, resolver: DataFrame, spellings: DataFrame | None = None
) -> DataFrame:
    """Add the join key and resolver columns to records, for reports by facility, form or day."""
    keyed = with_cached_key(
        records.drop(*ATTRIBUTES, *resolver.columns), spellings=spellings
    )
    return lookup_join(keyed, resolver, [KEY])


def aggregate_by_label(
    records: DataFrame, resolver: DataFrame, *by: Column | str, **measures: Column
) -> DataFrame:
    """Count ``records`` and compute ``measures`` per raw label and ``by``, then join the resolver.

    This is the cheapest basis for a report with few groups. The records are scanned once and
    partially aggregated before the shuffle, and only the totals are normalised and joined.
    """
    totals = records.groupBy(LABEL, *by).agg(
        F.count("*").alias("records"),
        *(expr.alias(name) for name, expr in measures.items()),
    )
    return lookup_join(with_key(totals), resolver, [KEY])


def aggregate_visits_by_label(
    records: DataFrame, resolver: DataFrame, *by: Column | str
) -> DataFrame:
    """Run ``aggregate_by_label``, also summing the count column as ``visits``."""
    return aggregate_by_label(records, resolver, *by, visits=sum_or_zero(COUNT))


def clinical_only(curated: DataFrame, keep_subtotals: bool = False) -> DataFrame:
    """Drop unmapped, administrative and (by default) subtotal rows so the result can be summed."""
    return curated.filter(~is_administrative() if keep_subtotals else is_clinical())


def unmapped_keys(records: DataFrame, resolver: DataFrame) -> DataFrame:
    """Count ``records`` for each non-empty key missing from the resolver."""
    unmapped = aggregate_by_label(records, resolver).filter(has_key() & ~is_mapped())
    return unmapped.groupBy(KEY).agg(F.sum("records").alias("records"))
