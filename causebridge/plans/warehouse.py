"""A build's output directory and table layout."""

import logging

from pyspark.sql import DataFrame, SparkSession

from causebridge.errors import StaleTableError
from causebridge.sources import files
from causebridge.sources.tables import StoredTable, Version

log = logging.getLogger(__name__)

# Metadata key for the upstream version that a table was built from.
UPSTREAM = "upstream"
# Curated table metadata keys for the label column and the attribute-to-column-name mapping.
LABEL_NOTE, NAMES_NOTE = "label_col", "attributes"


class Warehouse:
    """The tables under ``root``, which may be any path or URI that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.master = self.table("master")
        self.dictionary = self.table("dictionary")
        self.resolver = self.table("resolver")
        self.curated = self.table("curated")
        self.rejected_corrections = self.report("rejected_corrections")

    def path(self, *names: str) -> str:
        """Return a path under the warehouse root."""
        return files.join(self.root, *names)

    def table(self, *names: str) -> StoredTable:
        """Return the table at a path under the warehouse root."""
        return StoredTable(self.spark, self.path(*names))

    def report(self, *names: str) -> StoredTable:
        """Return a report table, which holds a job's findings for manual review."""
        return self.table("reports", *names)

    def applied_corrections(self) -> StoredTable:
        """Return the table of corrections applied to this curated build; a rebuild resets it."""
        return self.table("applied_corrections", self.curated.current().build_id)

    def resolver_version(self) -> Version:
        """Return the resolver version; raise unless committed and built from the current master."""
        return _check_lineage(self.resolver, self.master.current())

    def read_resolver(self) -> DataFrame:
        """Read the resolver; raise if it is uncommitted or stale."""
        self.resolver_version()
        return self.resolver.read()

    def curated_version(self) -> Version:
        """Return the curated version; raise unless it and both upstream stages are up to date."""
        return _check_lineage(self.curated, self.resolver_version())

    def read_curated(self) -> DataFrame:
        """Read the latest committed curated table, logging a warning if it is stale."""
        try:
            self.curated_version()
        except StaleTableError as exc:
            log.warning("%s", exc)
        return self.curated.read()


def _check_lineage(table: StoredTable, upstream: Version) -> Version:
    version = table.current()
    if version.notes.get(UPSTREAM) != upstream.id:
        raise StaleTableError(
            f"{table.path} is older than the stage before it; build it again"
        )
    return version
