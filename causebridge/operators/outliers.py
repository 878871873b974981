"""Detect facilities with much higher shares of unmapped or residual lines than their peers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from causebridge.functions.columns import present
from causebridge.functions.lines import is_clinical, is_mapped
from causebridge.operators.curation import coded
from causebridge.operators.joins import lookup_join
from causebridge.operators.ordering import with_running_totals
from causebridge.schema import FACILITY
from causebridge.sources.scratch import materialize

MEASURES = ("unmapped", "residual")
# An outlier exceeds the peer median by both this margin and this many median absolute deviations.
MIN_EXCESS, MIN_SPREADS = 0.01, 5


def detect_coding_outliers(
    records: DataFrame, resolver: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Compare each clustered facility's shares of unmapped and residual lines with its peers'.

    Peers are the other facilities with the same ``cluster_no``. Medians and spreads (median
    absolute deviations) are exact, and null when there are no peers.
    """
    shares = (
        coded(records.filter(present(FACILITY)), resolver)
        .groupBy(FACILITY)
        .agg(
            F.count("*").alias("records"),
            F.avg((~is_mapped()).cast("int")).alias("unmapped"),
            F.avg(F.when(is_clinical(), F.col("es_residual").cast("int"))).alias(
                "residual"
            ),
        )
    )
    id_cols = [FACILITY, "cluster_no", "records"]
    group_cols = ["measure", "cluster_no"]
    clustered = shares.join(clusters, FACILITY)
    unpivoted = materialize(clustered.unpivot(id_cols, MEASURES, "measure", "share"))
    with_medians = materialize(
        with_leave_one_out_median(unpivoted, group_cols, "share", "median")
    )
    # A cluster has at most three distinct leave-one-out medians.
    medians = with_medians.select(*group_cols, "median").distinct()
    abs_deviation = F.abs(F.col("share") - F.col("median"))
    deviations = lookup_join(unpivoted, medians, group_cols).withColumn(
        "gap", abs_deviation
    )
    spreads = with_leave_one_out_median(
        deviations, [*group_cols, "median"], "gap", "spread"
    )
    join_keys = [FACILITY, "measure", "median"]
    peer_stats = with_medians.join(
        spreads.select(*join_keys, "spread"), join_keys, "left"
    )

    excess = F.col("share") - F.col("median")
    is_outlier = (excess > MIN_EXCESS) & (excess > MIN_SPREADS * F.col("spread"))
    comparison_cols = {
        "peer_{}": F.col("median"),
        "{}_spread": F.col("spread"),
        "{}_outlier": is_outlier,
    }

    def pivot_measure(measure: str, name_template: str, value: Column) -> Column:
        return F.max(F.when(F.col("measure") == measure, value)).alias(
            name_template.format(measure)
        )

    return peer_stats.groupBy(
        FACILITY, "cluster_no", F.col("others").alias("peers"), "records"
    ).agg(
        *(pivot_measure(measure, "{}_share", F.col("share")) for measure in MEASURES),
        *(
            pivot_measure(measure, *column)
            for measure in MEASURES
            for column in comparison_cols.items()
        ),
    )


def with_leave_one_out_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each facility's peer count in its group (``others``) and the peers' median ``value_col``.

    The median is derived from the group's three middle values, found with one distributed sort.
    """
    ranked = with_running_totals(
        df, [*group_cols, value_col, FACILITY], {"place": F.lit(1)}
    )
    group_stats = ranked.groupBy(*group_cols).agg(
        F.min("place").alias("first"), (F.count("*") - 1).alias("others")
    )
    middle_offset = F.col("place") - F.col("first") - F.floor((F.col("others") - 1) / 2)
    middle_aggs = [
        F.max(F.when(middle_offset == n, F.col(value_col))).alias(f"middle_{n}")
        for n in range(3)
    ]
    with_stats = lookup_join(
        ranked, materialize(group_stats), group_cols, nulls_match=True
    )
    middle_values = materialize(
        with_stats.groupBy(*group_cols, "others").agg(*middle_aggs)
    )

    def get_peer_middle(n: int) -> Column:
        current = F.col(f"middle_{n}")
        following = F.col(f"middle_{n + 1}")
        return F.when(current < F.col(value_col), current).otherwise(following)

    upper = F.when(F.col("others") % 2 == 0, get_peer_middle(1)).otherwise(
        get_peer_middle(0)
    )
    median = F.when(F.col("others") > 0, (get_peer_middle(0) + upper) / 2).alias(
        output_col
    )
    joined = lookup_join(df, middle_values, group_cols, nulls_match=True)
    return joined.select(*df.columns, "others", median)
