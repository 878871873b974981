"""Run a pipeline of corpus stages, persisting each output so an interrupted run can resume."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from causebridge.plans.warehouse import UPSTREAM
from causebridge.sources import files
from causebridge.sources.scratch import scratch_scope
from causebridge.sources.tables import StoredTable, fingerprint, read_parquet

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    out_dir: str,
    resume: bool = False,
) -> dict[str, int]:
    """Run the stages in order on the ``documents`` table and return each output's row count.

    Each output is written atomically as Parquet under its stage's name in ``out_dir``.
    With ``resume``, a stage is skipped if its table was already built from the current input.
    """
    source_path = files.join(data_dir, "documents.parquet")
    docs_df = read_parquet(spark, source_path, ["doc_id", "text"])
    upstream_version = fingerprint(spark, source_path)
    row_counts = {}
    for name, stage in stages:
        table = StoredTable(spark, files.join(out_dir, name))
        metadata = {UPSTREAM: upstream_version}
        if not (resume and table.exists() and table.current().notes == metadata):
            with scratch_scope():
                table.overwrite(stage(spark, docs_df, data_dir), metadata)
        docs_df = table.read()
        upstream_version = table.current().id
        row_counts[name] = docs_df.count()
        log.info("%s: %d rows", name, row_counts[name])
    return row_counts
