"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from causebridge.operators.skew import salted_join
from causebridge.session import register_pickle_by_value
from causebridge.sources.scratch import materialize

# Bounds task memory: about a million edges per chunk at Spark's default batch size.
_BATCHES_PER_CHUNK = 100

register_pickle_by_value(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node of the undirected bigint edges ``(a, b)``.

    Each iteration rehashes the nodes and merges each into the lowest-hash node reachable within any
    single chunk of edges. The node count shrinks by a constant factor on average, so even long
    chains take O(log n) iterations. A high-degree node's edges are never gathered in one task.
    """
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        hashes = [
            F.xxhash64(F.lit(len(mappings)), end).alias(f"lot_{end}") for end in "ab"
        ]
        roots = edges.select("a", "b", *hashes).mapInArrow(
            _find_local_roots, "node long, root long, lot long"
        )
        mapping = materialize(
            roots.groupBy("node").agg(F.min_by("root", "lot").alias("component"))
        )
        mappings.append(mapping)
        edges = materialize(_contract_edges(edges, mapping))
    components = mappings.pop()
    while mappings:
        components = materialize(relabel_components(mappings.pop(), components))
    return components


def relabel_components(members: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel ``members`` using a ``(node, component)`` mapping; unmatched labels are unchanged."""
    joined = salted_join(
        members, mapping.toDF("component", "merged"), ["component"], "left"
    )
    return joined.withColumn("component", F.coalesce("merged", "component")).select(
        members.columns
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Map edge endpoints to their components, dropping self-loops and duplicate edges."""
    degrees = edges.groupBy("b").agg(F.count("*").alias("rows"))
    a_mapped = salted_join(edges, mapping.toDF("a", "x"), ["a"])
    both_mapped = salted_join(a_mapped, mapping.toDF("b", "y"), ["b"], sizes=degrees)
    remaining = both_mapped.filter(F.col("x") != F.col("y"))
    return remaining.select(
        F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")
    ).distinct()


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on each chunk of edges, mapping every node to its lowest-hash root."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        a, b, hash_a, hash_b = (
            col.to_numpy() for col in pa.Table.from_batches(chunk).columns
        )
        nodes, first_indices, inverse_indices = np.unique(
            np.concatenate([a, b]), True, True
        )
        hashes = np.concatenate([hash_a, hash_b])[first_indices]
        hash_order = np.argsort(hashes)
        nodes = nodes[hash_order]
        hashes = hashes[hash_order]
        left, right = np.split(np.argsort(hash_order)[inverse_indices], 2)
        parent = np.arange(len(nodes))
        while (left != right).any():
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            left, right = parent[left], parent[right]
        yield pa.record_batch(
            [nodes, nodes[parent], hashes[parent]], names=["node", "root", "lot"]
        )
