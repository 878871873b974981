"""Upsert rows into a stored table by key, rewriting only the affected partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from causebridge.operators.joins import lookup_join
from causebridge.sources.tables import StoredTable


def upsert(table: StoredTable, rows: DataFrame, keys: Sequence[str]) -> None:
    """Insert ``rows``, replacing existing rows with matching keys. The operation is idempotent.

    The first key is the partition key.
    """

    def merge_rows(existing_df: DataFrame) -> DataFrame:
        unmatched_df = lookup_join(
            existing_df, rows.select(*keys), keys, "left_anti", nulls_match=True
        )
        return unmatched_df.unionByName(rows)

    if not table.exists():
        table.overwrite(rows.hint("rebalance"))
    elif not rows.isEmpty():
        table.update(rows.select(keys[0]), merge_rows)
