"""An exact Jaccard self-join on word shingles, by dual traversal of signature trees.

A single tree over the whole corpus would prune nothing, because its upper bitmaps would saturate,
so trees are built per *candidate group*. Two linked texts share a shingle in their prefixes (by
default, the rarest fifth of their shingles). Each such shingle takes the first text containing it
as its leader, and all texts with the same leader form a candidate group. Every link falls within a
group, and each text belongs to only a few groups.

A group too large for one task is split into blocks. The first pass searches each block
independently, which is enough to connect a large cluster of near duplicates. The second pass
traverses block pairs that are not yet connected and whose size ranges allow a link. Spark never
enumerates candidate text pairs.

Shingles are compared as 64-bit hashes; for two texts of n shingles, the collision probability is
about n * n / 2**64.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from causebridge.llm import columns
from causebridge.llm.batches import lengths_to_offsets, split_batches
from causebridge.llm.rows import select_documents
from causebridge.llm.shingles import (
    PREFIX_MARGIN_DIVISOR,
    build_frequency_table,
    select_prefix,
    build_shingle_sets,
)
from causebridge.llm.signature_tree import Link, build_tree, find_links, build_leaves
from causebridge.llm.storage import keeps_only_its_result, materialize
from causebridge.operators.components import connected_components, relabel_components
from causebridge.operators.skew import salted_join

# One in N texts is also assigned to a second block, to connect the blocks of a candidate group.
_BRIDGE_SAMPLE_ONE_IN = 8
_BAND_RATIO = 1.0625
# Weights are integers so that their sums do not depend on row order.
_FULL_BLOCK_WEIGHT = 2**16
_LINKS_PER_BATCH = 65_536
_PROFILE_SCHEMA = "doc_id long, digest binary, size long, prefix array<long>"
_TILE_KEYS = ("leader", "block", "partner")


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the Jaccard self-join.

    Two texts are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``percent`` percent. A block holds about ``block_shingles`` shingles or
    ``block_texts`` texts; these limits do not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    block_shingles: int = 2**19
    block_texts: int = 512

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 1 to 100, and a shingle needs a word"
            )


DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()


@keeps_only_its_result
def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG,
    count_links: bool = False,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per input row: ``doc_id, digest, n_shingles, component_id, is_first``.
    ``component_id`` is the smallest ``doc_id`` in the component (nulls last), and ``is_first`` marks
    one row with that id per component. Only A-Z are lowercased. A text with too few words has one
    shingle; a null or blank text has none and is never linked. Duplicate rows are linked like any
    other identical texts. Empty input produces empty output.

    ``count_links`` adds ``n_links`` as in ``link_counts``, which requires finding every link.
    """
    self_join = _SimilarityJoin(docs, similarity)
    components = connected_components(
        self_join.links_within_blocks(self_join.members, spanning=True)
    )
    multi_block = self_join.members.filter(F.col("blocks") > 1)
    if not multi_block.isEmpty():
        labelled = _with_component(multi_block, components)
        cross_block_links = self_join.links_between_blocks(
            materialize(labelled), spanning=True
        )
        if not cross_block_links.isEmpty():
            all_nodes = _with_component(self_join.texts.select("node"), components)
            components = relabel_components(
                materialize(all_nodes), connected_components(cross_block_links)
            )

    distinct_texts = materialize(_with_component(self_join.distinct, components))
    first = F.min(F.struct(F.col("first_id").isNull(), "first_id", "digest", "node"))
    representatives = distinct_texts.groupBy("component").agg(
        first.first_id.alias("component_id"), first.node.alias("first_row")
    )
    count_cols = ["n_links"] if count_links else []
    texts = (
        self_join.with_link_counts(distinct_texts) if count_links else distinct_texts
    )
    text_groups = salted_join(
        texts.select("digest", "component", *count_cols), representatives, ["component"]
    )
    return salted_join(
        self_join.profiles, text_groups, ["digest"], "left", sizes=distinct_texts
    ).select(
        "doc_id",
        "digest",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("first_row", "row") == F.col("row")).alias("is_first"),
        *(F.zeroifnull(name).alias(name) for name in count_cols),
    )


@keeps_only_its_result
def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Return every link between distinct texts as ``doc_a, doc_b``, using each text's smallest id.

    Unlike ``near_duplicate_groups``, the output is quadratic in the size of a near-duplicate group.
    """
    self_join = _SimilarityJoin(docs, similarity)
    ids = self_join.distinct.select("node", "first_id")
    links_with_left_id = salted_join(self_join.all_links(), ids.toDF("a", "x"), ["a"])
    sorted_ids = F.sort_array(F.array("x", "y"))
    return salted_join(links_with_left_id, ids.toDF("b", "y"), ["b"]).select(
        sorted_ids[0].alias("doc_a"), sorted_ids[1].alias("doc_b")
    )


@keeps_only_its_result
def link_counts(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Count each row's near duplicates, using the same search as ``similar_pairs``.

    Returns one row per input row: ``doc_id, text_id, n_links``. ``text_id`` identifies the row's
    text in ``similar_pairs``. ``n_links`` is the number of other rows it links to; exact duplicates
    are counted without being paired. A null or blank text keeps its own id and has no links. Empty
    input produces empty output.
    """
    self_join = _SimilarityJoin(docs, similarity)
    texts = self_join.with_link_counts(self_join.distinct).select(
        "digest", "first_id", "n_links"
    )
    return salted_join(
        self_join.profiles, texts, ["digest"], "left", sizes=self_join.distinct
    ).select(
        "doc_id",
        F.coalesce("first_id", "doc_id").alias("text_id"),
        F.zeroifnull("n_links").alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Keep the first row of each group from ``near_duplicate_groups``, with all its columns."""
    representatives = near_duplicate_groups(docs, similarity).filter("is_first")
    selection = representatives.groupBy("doc_id", "digest").agg(
        F.count("*").alias("times")
    )
    return select_documents(docs, selection)


class _SimilarityJoin:
    """Materialized tables for one self-join. A ``node`` is a distinct text, keyed by its first row."""

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig):
        self.similarity = similarity
        rows = docs.select(columns.doc_id(), columns.digest(), columns.text())
        self.profiles = materialize(_build_profiles(rows, similarity))
        self.distinct = materialize(_deduplicate_texts(self.profiles))
        members = _build_candidate_groups(
            self.profiles, self.distinct, similarity.percent
        )
        self.members = self._with_blocks(materialize(members))
        candidates = self.distinct.join(self.members, "node", "left_semi")
        texts = rows.select("digest", "text").dropDuplicates(["digest"])
        self.texts = materialize(
            texts.join(candidates, "digest").select("node", "text")
        )

    def all_links(self) -> DataFrame:
        """Return all distinct links ``a, b`` between nodes."""
        single_block, multi_block = (
            self.members.filter(condition) for condition in ("blocks = 1", "blocks > 1")
        )
        unconnected = multi_block.withColumn("component", F.col("node"))
        links = self.links_within_blocks(single_block, spanning=False)
        return links.union(
            self.links_between_blocks(unconnected, spanning=False)
        ).distinct()

    def with_link_counts(self, distinct_texts: DataFrame) -> DataFrame:
        """Add ``n_links`` to the distinct texts, counting per tile to avoid emitting pairs."""
        single_block, multi_block = (
            self.members.filter(condition) for condition in ("blocks = 1", "blocks > 1")
        )
        block_id = F.lit(0).cast("long")
        assignments = single_block.withColumns(
            {"block": block_id, "partner": block_id, "is_partner": F.lit(False)}
        )
        assignments = assignments.select(*_TILE_KEYS, "is_partner", "node")
        if not multi_block.isEmpty():
            pair_assignments = self._meetings_of_blocks(
                multi_block.withColumn("component", F.col("node"))
            )
            assignments = assignments.union(
                pair_assignments.select(assignments.columns)
            )
        memberships = F.collect_list(F.struct("leader", "reach")).alias("homes")
        texts = self.texts.join(self.members.groupBy("node").agg(memberships), "node")
        texts = texts.join(self.distinct.select("node", "rows"), "node")
        tiles = salted_join(assignments, texts, ["node"]).repartition(*_TILE_KEYS)
        similarity = self.similarity

        def count_neighbours(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _count_tile_neighbours(batches, similarity)

        counts = materialize(
            tiles.sortWithinPartitions(*_TILE_KEYS).mapInArrow(
                count_neighbours, "node long, near long"
            )
        )
        totals = counts.groupBy("node").agg(F.sum("near").alias("near"))
        n_links = F.col("rows") - 1 + F.zeroifnull("near")
        return (
            distinct_texts.join(totals, "node", "left")
            .withColumn("n_links", n_links)
            .drop("near")
        )

    def links_within_blocks(self, members: DataFrame, spanning: bool) -> DataFrame:
        """Return the links ``a, b`` between nodes hashed to the same block."""
        primary, secondary = (_assign_block(seed) for seed in (1, 2))
        is_bridge = F.xxhash64("node") % _BRIDGE_SAMPLE_ONE_IN == 0
        blocks = F.array_distinct(
            F.array(primary, F.when(is_bridge, secondary).otherwise(primary))
        )
        assignments = members.withColumn("block", F.explode(blocks)).withColumns(
            {
                "partner": F.col("block"),
                "is_partner": F.lit(False),
                "component": F.col("node"),
            }
        )
        return self._links(assignments, spanning)

    def links_between_blocks(self, members: DataFrame, spanning: bool) -> DataFrame:
        """Return the links ``a, b`` between ``component`` values across each whole candidate group."""
        return self._links(self._meetings_of_blocks(members), spanning)

    def _meetings_of_blocks(self, members: DataFrame) -> DataFrame:
        block_members = materialize(self._sorted_into_blocks(members))
        pairs = materialize(
            _candidate_block_pairs(block_members, self.similarity.percent)
        )
        own_block = F.explode(F.array_distinct(F.array("block", "partner"))).alias(
            "own"
        )
        tile_blocks = pairs.select(*_TILE_KEYS, own_block)
        block_nodes = block_members.select(
            "leader", F.col("block").alias("own"), "node", "component"
        )
        assignments = salted_join(tile_blocks, block_nodes, ["leader", "own"])
        is_partner = F.col("own") != F.col("block")
        return materialize(assignments.withColumn("is_partner", is_partner))

    def _links(self, assignments: DataFrame, spanning: bool) -> DataFrame:
        assignments = assignments.select(*_TILE_KEYS, "is_partner", "component", "node")
        tiles = salted_join(assignments, self.texts, ["node"]).repartition(*_TILE_KEYS)
        similarity = self.similarity

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            links = _search_tiles(batches, similarity, spanning)
            while link_batch := list(islice(links, _LINKS_PER_BATCH)):
                yield pa.record_batch(list(np.sort(link_batch).T), names=["a", "b"])

        return materialize(
            tiles.sortWithinPartitions(*_TILE_KEYS).mapInArrow(
                search_partition, "a long, b long"
            )
        )

    def _load(self) -> Column:
        """Return a text's weight in a block, capped so that at least four texts fit in one."""
        limits = self.similarity
        fraction = F.greatest(
            F.col("size") / limits.block_shingles, F.lit(1 / limits.block_texts)
        )
        return F.ceil(F.least(fraction, F.lit(1 / 4)) * _FULL_BLOCK_WEIGHT)

    def _blocks_needed(self) -> Column:
        return F.ceil(F.sum(self._load()) / _FULL_BLOCK_WEIGHT).alias("blocks")

    def _with_blocks(self, members: DataFrame) -> DataFrame:
        block_counts = members.groupBy("leader").agg(self._blocks_needed())
        return materialize(salted_join(members, block_counts, ["leader"]))

    def _sorted_into_blocks(self, members: DataFrame) -> DataFrame:
        """Group similarly sized texts into blocks, giving large components dedicated blocks.

        ``clan`` identifies a large component, one that fills more than a quarter of a block.
        ``shelf`` is the bucket key: one size band of a large component, or of the remaining texts.
        """
        component_keys = ["leader", "component"]
        bucket_keys = ["leader", "shelf"]
        components = members.groupBy(*component_keys).agg(
            F.sum(self._load()).alias("load")
        )
        components = components.filter(
            F.col("load") > _FULL_BLOCK_WEIGHT / 4
        ).withColumn("clan", F.col("component"))
        largest_component = F.max_by("clan", F.struct("load", "clan")).alias(
            "main_clan"
        )
        labelled = salted_join(
            members.drop("blocks"), components, component_keys, "left"
        )
        labelled = salted_join(
            labelled,
            components.groupBy("leader").agg(largest_component),
            ["leader"],
            "left",
        )
        bucketed = materialize(
            labelled.withColumn("shelf", F.xxhash64(_size_band(F.col("size")), "clan"))
        )
        block_counts = bucketed.groupBy(*bucket_keys).agg(self._blocks_needed())
        block = F.xxhash64("shelf", _assign_block(3))
        return salted_join(bucketed, block_counts, bucket_keys).withColumn(
            "block", block
        )


def _build_profiles(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle count and prefix; ``row`` is a stable id once materialized."""
    frequency_table = build_frequency_table(docs, similarity.shingle_words)
    frequency_broadcast = docs.sparkSession.sparkContext.broadcast(frequency_table)

    def profile_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = build_shingle_sets(batch["text"], similarity.shingle_words)
            prefixes = [
                select_prefix(shingles, frequency_broadcast.value, similarity.percent)
                for shingles in shingle_sets
            ]
            offsets = lengths_to_offsets([len(prefix) for prefix in prefixes])
            prefix_array = pa.ListArray.from_arrays(
                offsets, np.concatenate(prefixes).view(np.int64)
            )
            values = [
                batch["doc_id"],
                batch["digest"],
                [len(shingles) for shingles in shingle_sets],
                prefix_array,
            ]
            yield pa.record_batch(values, names=["doc_id", "digest", "size", "prefix"])

    return docs.mapInArrow(profile_partition, _PROFILE_SCHEMA).withColumn(
        "row", F.monotonically_increasing_id()
    )


def _deduplicate_texts(profiles: DataFrame) -> DataFrame:
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    return (
        profiles.filter(F.col("size") > 0)
        .groupBy("digest", "size")
        .agg(
            first.row.alias("node"),
            first.doc_id.alias("first_id"),
            F.count("*").alias("rows"),
        )
    )


def _build_candidate_groups(
    profiles: DataFrame, distinct_texts: DataFrame, percent: int
) -> DataFrame:
    """Return ``leader, node, size, reach`` for each text and each candidate group it belongs to.

    ``reach`` is the number of a text's shingles from a given shingle onward. At the first shingle
    shared with another text, it bounds their overlap and therefore the other text's size (positional
    filtering). Each text probes the size bands of the smaller texts it could link to, and is kept
    only where it finds a candidate.
    """
    size = F.col("size")
    reach = F.col("reach")
    band = F.col("band")
    min_size = _min_overlap(size, percent)
    max_size = F.least(size, F.floor((100 + percent) * reach / percent) - size)
    probes = (
        _shared_postings(profiles, percent)
        .filter(max_size >= min_size)
        .withColumn(
            "band", F.explode(F.sequence(_size_band(min_size), _size_band(max_size)))
        )
    )
    is_probe_target = (max_size == size) & (band == _size_band(size))
    buckets = probes.groupBy("shingle", "band").agg(
        F.min("key").alias("first"),
        F.count("*").alias("rows"),
        F.max(is_probe_target).alias("has_host"),
    )
    leader = F.min("first").over(Window.partitionBy("shingle"))
    matched_buckets = materialize(
        buckets.filter("has_host AND rows > 1").withColumn("leader", leader)
    )
    matched_probes = salted_join(
        probes, matched_buckets, ["shingle", "band"], sizes=matched_buckets
    )
    members = matched_probes.groupBy("key", "leader").agg(F.max(reach).alias("reach"))
    nodes = distinct_texts.select(F.xxhash64("digest").alias("key"), "node", "size")
    return members.join(nodes, "key").drop("key")


@keeps_only_its_result
def _shared_postings(profiles: DataFrame, percent: int) -> DataFrame:
    """Return prefix shingles shared by distinct texts, for texts that share enough for a link."""
    size = F.col("size")
    postings = profiles.select(
        F.xxhash64("digest").alias("key"),
        size,
        F.posexplode("prefix").alias("place", "shingle"),
    ).select("shingle", "key", size, (size - F.col("place")).alias("reach"))
    shingle_stats = postings.groupBy("shingle").agg(
        (F.min("key") != F.max("key")).alias("is_shared"), F.count("*").alias("rows")
    )
    shared_shingles = materialize(shingle_stats.filter("is_shared"))
    matched = salted_join(
        postings, shared_shingles, ["shingle"], "left_semi", sizes=shared_shingles
    ).distinct()
    min_margin = F.floor(
        _min_overlap(_min_overlap(size, percent), percent) / PREFIX_MARGIN_DIVISOR
    )
    with_counts = matched.withColumn(
        "count", F.count("*").over(Window.partitionBy("key"))
    )
    return with_counts.filter(F.col("count") > min_margin).drop("count")


def _min_overlap(size: Column, percent: int) -> Column:
    """Return the minimum overlap for a link, which is also the minimum size of the other text."""
    return F.ceil(size * percent / 100)


def _size_band(size: Column) -> Column:
    return F.floor(F.log(_BAND_RATIO, size))


def _assign_block(seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "leader", "node"), F.col("blocks"))


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _candidate_block_pairs(block_members: DataFrame, percent: int) -> DataFrame:
    """Return the block pairs, including self-pairs, that may contain a link.

    This is the top level of the traversal. Blocks of a candidate group's dominant component
    (``main_clan``) are never compared with each other.
    """
    is_main = F.coalesce(F.col("clan") == F.col("main_clan"), F.lit(False))
    blocks = block_members.groupBy(
        "leader", "block", "clan", is_main.alias("is_main")
    ).agg(F.min("size").alias("smallest"), F.max("reach").alias("reach"))
    partners = blocks.filter(~F.col("is_main")).drop("is_main")
    partners = partners.toDF(
        "leader", "partner", "other_clan", "other_smallest", "other_reach"
    )
    max_overlap = F.least("reach", "other_reach")
    min_size_sum = F.col("smallest") + F.col("other_smallest")
    return (
        salted_join(blocks, partners, ["leader"])
        .filter(F.col("is_main") | (F.col("block") <= F.col("partner")))
        .filter(F.col("clan").isNull() | ~F.equal_null("clan", "other_clan"))
        .filter((100 + percent) * max_overlap >= percent * min_size_sum)
        .select(*_TILE_KEYS)
    )


def _iter_tiles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig, *column_names: str
) -> Iterator[tuple]:
    """Yield each tile's leader, its shingle sets, and its values for ``column_names``.

    A tile is a block or a pair of blocks. Its rows must be contiguous in the input.
    """

    def iter_rows() -> Iterator[tuple]:
        for batch in split_batches(batches):
            tile_keys = zip(*(batch[name].to_pylist() for name in _TILE_KEYS))
            shingle_sets = build_shingle_sets(batch["text"], similarity.shingle_words)
            yield from zip(
                tile_keys,
                shingle_sets,
                *(batch[name].to_pylist() for name in column_names),
            )

    for (leader, *_), tile in groupby(iter_rows(), lambda row: row[0]):
        _, *values = zip(*tile)
        yield leader, *values


def _find_tile_links(
    shingle_sets: Sequence[np.ndarray],
    sides: Sequence[bool],
    labels: Sequence[int],
    percent: int,
    spanning: bool,
) -> Iterator[Link]:
    leaves = list(zip(sides, build_leaves(shingle_sets, labels)))
    trees = [
        build_tree([leaf for leaf_side, leaf in leaves if leaf_side == side])
        for side in set(sides)
    ]
    return find_links(trees[0], trees[-1], percent, spanning)


def _search_tiles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig, spanning: bool
) -> Iterator[Link]:
    for _, shingle_sets, sides, labels in _iter_tiles(
        batches, similarity, "is_partner", "component"
    ):
        yield from _find_tile_links(
            shingle_sets, sides, labels, similarity.percent, spanning
        )


def _count_tile_neighbours(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """For each tile and ``node``, count the linked rows of other texts as ``near``.

    Two texts can share several candidate groups. Their link is counted only in the group with the
    smallest leader among those where both ``reach`` values allow it, because their block pair is
    never pruned there.
    """
    percent = similarity.percent
    tiles = _iter_tiles(batches, similarity, "is_partner", "node", "rows", "homes")
    for leader, shingle_sets, sides, nodes, row_counts, memberships in tiles:
        links = _find_tile_links(
            shingle_sets, sides, range(len(shingle_sets)), percent, spanning=False
        )
        a, b = np.fromiter(chain.from_iterable(links), np.int64).reshape(-1, 2).T
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        reach_by_leader = defaultdict(partial(np.zeros_like, sizes))
        for text_index, groups in enumerate(memberships):
            for group in groups:
                if group["leader"] <= leader:
                    reach_by_leader[group["leader"]][text_index] = group["reach"]
        for group_leader, reach in reach_by_leader.items():
            max_overlap = np.minimum(reach[a], reach[b])
            can_link = (100 + percent) * max_overlap >= percent * (sizes[a] + sizes[b])
            keep_mask = can_link if group_leader == leader else ~can_link
            a, b = a[keep_mask], b[keep_mask]
        if len(a):
            neighbour_counts = np.zeros_like(sizes)
            weights = np.array(row_counts)
            np.add.at(neighbour_counts, a, weights[b])
            np.add.at(neighbour_counts, b, weights[a])
            yield pa.record_batch(
                [np.array(nodes), neighbour_counts], names=["node", "near"]
            )
