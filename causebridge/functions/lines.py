"""Predicates that classify curated records by form line type.

Causes, subtotals and administrative lines share one label column, so summing without
filtering by line type counts most visits two or three times.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from causebridge.schema import ADMINISTRATIVE_CODE, CODE, KEY


def has_key() -> Column:
    """Check whether the normalized key is non-empty. A null key yields null, which filters drop."""
    return F.col(KEY) != ""


def is_mapped() -> Column:
    """Check whether the dictionary maps the label to a code."""
    return F.col(CODE).isNotNull()


def is_administrative() -> Column:
    """Check whether the line counts activity, such as admissions, rather than a cause."""
    return F.col(CODE) == ADMINISTRATIVE_CODE


def is_subtotal() -> Column:
    """Check whether the line is a subtotal of causes that are also reported individually."""
    return ~is_administrative() & F.col("es_total")


def is_clinical() -> Column:
    """Check whether the line counts visits for a single cause, including residual causes."""
    return ~is_administrative() & ~F.col("es_total")
