"""Quarantine invalid and duplicate records before curation."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from causebridge.operators.screening import count_rule_violations, screen_records
from causebridge.plans.warehouse import Warehouse

log = logging.getLogger(__name__)

SCREENED = "screened_records"


def write_screened_records(warehouse: Warehouse, records: DataFrame) -> dict[str, int]:
    """Write records as accepted or quarantined; write and return the counts per reason.

    Both partitions come from a single write, so together they always match the input.
    """
    status = F.when(F.col("reasons").isNull(), "accepted").otherwise("quarantined")
    warehouse.table(SCREENED).overwrite(
        screen_records(records), folders={"verdict": status}
    )
    report = warehouse.report("quarantine_reasons")
    report.overwrite(count_rule_violations(read_quarantined_records(warehouse)))
    counts = dict(report.read().collect())
    log.info("quarantined records by reason: %s", counts)
    return counts


def read_accepted_records(warehouse: Warehouse) -> DataFrame:
    """Read the records that passed validation, unchanged from the input."""
    return warehouse.table(SCREENED).read(["verdict=accepted"]).drop("reasons")


def read_quarantined_records(warehouse: Warehouse) -> DataFrame:
    """Read the records that failed validation, with all original columns plus ``reasons``."""
    return warehouse.table(SCREENED).read(["verdict=quarantined"])
