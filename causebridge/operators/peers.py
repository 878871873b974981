"""Cluster facilities into peer groups by case mix, using k-means.

A single random initialization can converge to a poor local optimum. Many restarts therefore run
together, sharing each pass over the facilities, and the one with the lowest total squared error is
selected. Only centroids and per-cluster aggregates are collected to the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from causebridge.functions.lines import is_clinical
from causebridge.operators.curation import coded
from causebridge.schema import COUNT, FACILITY, MANAGEMENT_GROUP
from causebridge.session import register_pickle_by_value
from causebridge.sources.scratch import materialize

NUM_RESTARTS = 48
# Maximum centroid shift at convergence. No facility is then closer to another cluster by more than
# twice this value.
TOLERANCE = 4e-4

# Sums use fixed-point integers so that they do not depend on row order.
_FIXED_POINT_SCALE = 2**40

register_pickle_by_value(__name__)


def compute_case_mixes(records: DataFrame, resolver: DataFrame) -> DataFrame:
    """Return each facility's clinical ``visits`` and their shares by management group (``mix``)."""
    groups = resolver.filter(is_clinical()).agg(
        F.array_sort(F.collect_set(MANAGEMENT_GROUP))
    )
    by_group = F.map_from_entries(F.collect_list(F.struct(MANAGEMENT_GROUP, "visits")))
    mix = F.transform(
        "groups",
        lambda group: F.zeroifnull(F.try_element_at("by_group", group))
        / F.col("visits"),
    )
    return (
        coded(
            records.filter(F.col(FACILITY).isNotNull() & (F.col(COUNT) > 0)), resolver
        )
        .filter(is_clinical())
        .groupBy(FACILITY, MANAGEMENT_GROUP)
        .agg(F.sum(COUNT).alias("visits"))
        .groupBy(FACILITY)
        .agg(by_group.alias("by_group"), F.sum("visits").alias("visits"))
        .withColumn("groups", groups.scalar())
        .select(FACILITY, "visits", mix.alias("mix"))
    )


def cluster_case_mixes(mixes: DataFrame, k: int = 5) -> DataFrame:
    """Return each facility's ``cluster_no`` and its ``distance`` from that cluster's mean mix.

    There are ``k`` clusters, or one per distinct mix if there are fewer than ``k``. Clusters are
    numbered in order of their lowest facility id.
    """
    if k < 1:
        raise ValueError("there must be at least one cluster")
    mixes = materialize(mixes)
    if mixes.isEmpty():
        return mixes.drop("mix").withColumns(
            {"cluster_no": F.lit(1), "distance": F.lit(0.0)}
        )
    centroids, means = _fit_best_restart(mixes, _init_centroids(mixes, k))

    @F.arrow_udf("long")
    def assign_cluster(mix: pa.Array) -> pa.Array:
        return pa.array(
            _squared_distances(_to_feature_matrix(mix), centroids).argmin(axis=1)
        )

    assigned = mixes.withColumn("cluster", assign_cluster("mix"))
    cluster = F.col("cluster")
    min_ids = dict(assigned.groupBy(cluster).agg(F.min(FACILITY)).collect())
    cluster_no = F.array_position(
        F.lit(sorted(min_ids, key=min_ids.get)), cluster
    ).cast("int")
    distance = _distance_to_centroid(F.lit(means.tolist())[cluster])
    clustered = assigned.withColumns({"cluster_no": cluster_no, "distance": distance})
    return clustered.select(FACILITY, "visits", "cluster_no", "distance")


def _distance_to_centroid(centroid: Column) -> Column:
    diffs = F.zip_with("mix", centroid, lambda share, mean: share - mean)
    return F.sqrt(F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff))


def _to_feature_matrix(mixes: pa.Array) -> np.ndarray:
    return mixes.flatten().to_numpy().reshape(len(mixes), -1)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.square(points[:, None] - centroids).sum(axis=2)


def _init_centroids(mixes: DataFrame, k: int) -> np.ndarray:
    """Sample initial centroids with k-means++, making one pass over the data per cluster.

    The result is indexed by restart, cluster and management group.
    """
    seeds: list[list[list[float]]] = [[] for _ in range(NUM_RESTARTS)]

    def sample_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _to_feature_matrix(batch["mix"])
            weights = [
                _squared_distances(points, np.array(s)).min(axis=1) if s else 1
                for s in seeds
            ]
            scores = np.array(
                [
                    weight / variate
                    for weight, variate in zip(
                        weights, _to_feature_matrix(batch["waits"]).T
                    )
                ]
            )
            best = [
                np.arange(NUM_RESTARTS),
                scores.max(axis=1),
                batch["mix"].take(scores.argmax(axis=1)),
            ]
            yield pa.record_batch(best, ["start", "bid", "mix"])

    for step in range(k):
        draw_ids = F.sequence(
            F.lit(step * NUM_RESTARTS + 1), F.lit((step + 1) * NUM_RESTARTS)
        )
        hashes = F.transform(draw_ids, lambda draw_id: F.xxhash64(FACILITY, draw_id))
        exp_variates = F.transform(
            hashes, lambda h: -F.log((F.pmod(h, F.lit(2**50)) + 0.5) / 2**50)
        )
        candidates = mixes.select("mix", exp_variates.alias("waits")).mapInArrow(
            sample_candidates, "start long, bid double, mix array<double>"
        )
        selected = (
            candidates.filter("bid > 0")
            .groupBy("start")
            .agg(F.max_by("mix", "bid"))
            .collect()
        )
        for restart, mix in selected:
            seeds[restart].append(mix)
    return np.array(seeds)


def _fit_best_restart(
    mixes: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm to convergence and return the best restart's centroids and means."""
    results = []
    while len(centroids):
        totals = _aggregate_cluster_stats(mixes, centroids)
        sizes, errors = totals[:, :, -2:-1], totals[:, :, -1].sum(axis=1)
        means = np.divide(
            totals[:, :, :-2], sizes, out=centroids.copy(), where=sizes > 0
        )
        converged = np.linalg.norm(means - centroids, axis=2).max(axis=1) <= TOLERANCE
        num_empty = (sizes == 0).sum(axis=(1, 2))
        results += [
            (num_empty[i], errors[i], centroids[i], means[i])
            for i in np.flatnonzero(converged)
        ]
        centroids = means[~converged]
    return min(results, key=lambda result: result[:2])[2:]


def _aggregate_cluster_stats(mixes: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Return the sum of mixes, member count and squared error for each restart and cluster."""
    num_restarts, k, num_features = centroids.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _to_feature_matrix(batch["mix"])
            totals = []
            for restart_centroids in centroids:
                distances = _squared_distances(points, restart_centroids)
                terms = np.column_stack(
                    [points, np.ones(len(points)), distances.min(axis=1)]
                )
                membership = distances.argmin(axis=1) == np.arange(k)[:, None]
                totals.append(
                    membership @ np.rint(terms * _FIXED_POINT_SCALE).astype(np.int64)
                )
            flat_totals = np.ravel(totals)
            yield pa.record_batch(
                [np.arange(len(flat_totals)), flat_totals], ["cell", "value"]
            )

    partials = mixes.select("mix").mapInArrow(
        compute_partial_sums, "cell long, value long"
    )
    summed = partials.groupBy("cell").agg(
        F.sum(F.col("value").cast("decimal(20)")).cast("double")
    )
    values = summed.toArrow().sort_by("cell")[1].to_numpy()
    return values.reshape(num_restarts, k, num_features + 2) / _FIXED_POINT_SCALE
