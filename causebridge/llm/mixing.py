"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled, concatenated once per epoch, and split into blocks with a
fixed word count. The van der Corput sequence, mapped through the cumulative source weights, assigns
a source to each slot, and a source's n-th slot takes its n-th block. As a result, every contiguous
range of the schedule approximates the target proportions, as does the schedule overall.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from causebridge.functions.columns import evaluate_once
from causebridge.llm import columns
from causebridge.llm.rows import (
    random_key_bucket,
    select_ordered_documents,
    with_copy_numbers,
    with_running_sums,
)
from causebridge.llm.storage import materialize
from causebridge.operators.skew import salted_join

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

# Weights are assigned per source on the driver, so limit the number of sources collected.
MAX_SOURCES = 2**18

# Spans are sliced from chunks of this many words, so no span has to carry an entire long text.
_WORDS_PER_CHUNK = 1024
_WORD_WITH_SPACE_PATTERN = f"[^{columns.WHITESPACE}]+[{columns.WHITESPACE}]*"
_SOURCE_SCHEMA = (
    "source string, number int, source_size long, target double, quota long"
)


@dataclass(frozen=True)
class MixPlan:
    """The documents and word spans selected for a mix.

    ``documents`` has one row per input row: ``doc_id, digest, source, size, source_size, target,
    taken``, the ascending ``slots`` that contain its words, and ``starts``, the ``slot, at``
    position where it begins in each epoch. ``spans`` describes the block contents: starting at word
    offset ``at``, block ``slot`` contains the words ``word_from`` to ``word_to`` (exclusive) of
    ``doc_id, digest, source``, in that source's ``epoch``.
    """

    documents: DataFrame
    spans: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 2,
    block_words: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``budget`` times the word count of ``docs`` across its ``source`` values.

    ``weights`` is a mapping, or a function that builds one from the sources in code point order
    with null last. Sources without a weight contribute nothing. Each source contributes its target
    rounded down to whole words, using each document at most once per epoch. Null is a valid source,
    null text has no words, and duplicate rows count as separate documents. The result is
    deterministic, and empty input produces empty output.
    """
    spark = docs.sparkSession
    doc_sizes = materialize(_compute_document_sizes(docs))
    source_sizes = _collect_source_sizes(doc_sizes)
    source_weights = weights(list(source_sizes)) if callable(weights) else weights
    targets = allocate_capped_targets(
        source_sizes,
        source_weights,
        Fraction(budget) * sum(source_sizes.values()),
        max_epochs,
    )
    source_rows = [
        (source, source_index, size, float(targets[source]), int(targets[source]))
        for source_index, (source, size) in enumerate(source_sizes.items())
    ]
    sources = F.broadcast(
        spark.createDataFrame(source_rows, _SOURCE_SCHEMA).withColumnRenamed(
            "source", "name"
        )
    )
    docs_with_quotas = doc_sizes.join(sources, F.equal_null("source", "name")).drop(
        "name"
    )

    block_counts = [-(-int(targets[source]) // block_words) for source in source_sizes]
    spans = _block_spans(docs_with_quotas, block_words, seed).join(
        build_source_schedule(spark, block_counts), ["number", "block"]
    )
    doc_start = F.when(F.col("word_from") == 0, F.struct("slot", "at"))
    doc_usage = spans.groupBy("row").agg(
        F.sum(F.col("word_to") - F.col("word_from")).alias("taken"),
        F.sort_array(F.collect_set("slot")).alias("slots"),
        F.sort_array(F.collect_list(doc_start)).alias("starts"),
    )
    documents = docs_with_quotas.join(doc_usage, "row", "left").fillna({"taken": 0})
    position_cols = [
        F.coalesce(name, F.array()).alias(name) for name in ("slots", "starts")
    ]
    key_cols = ["doc_id", "digest", "source"]
    return MixPlan(
        documents.select(
            *key_cols, "size", "source_size", "target", "taken", *position_cols
        ),
        spans.select("slot", "at", *key_cols, "epoch", "word_from", "word_to"),
    )


def get_mixed_documents(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the rows of ``docs`` with all columns, repeated as often as ``plan`` selects them.

    Texts are never truncated: the document at which a source reaches its target is included if at
    least half of it is selected. Rows are ordered by their start position in the schedule, which
    interleaves the sources.
    """
    selected_docs = plan.documents.filter(F.col("taken") > 0)
    repeat_count = F.round(F.col("taken") / F.col("size")).cast("int")
    position = F.explode(F.slice("starts", 1, repeat_count)).alias("place")
    selection = selected_docs.select("doc_id", "digest", "source", position)
    return select_ordered_documents(docs, selection, also_by=["source"])


def build_mixed_blocks(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Build the training stream ``slot, source, n_words, passages``, to be read in ``slot`` order.

    A block's ``passages`` are ordered ``doc_id, word_from, text`` structs. Each word keeps its
    trailing whitespace, so concatenating a document's passages reproduces its text from the first
    word on. Only a source's last block can be partial. Texts without words are excluded, and empty
    input produces empty output.
    """
    spans = materialize(plan.spans)
    words = F.col("words")
    chunk_start = F.col("run") * _WORDS_PER_CHUNK
    chunk_indices = F.expr(
        f"sequence(word_from div {_WORDS_PER_CHUNK}, (word_to - 1) div {_WORDS_PER_CHUNK})"
    )
    span_chunks = spans.withColumn("run", F.explode(chunk_indices))
    start = F.greatest("word_from", chunk_start)
    stop = F.least("word_to", chunk_start + _WORDS_PER_CHUNK)
    fragment_text = F.array_join(
        F.slice(words, start - chunk_start + 1, stop - start), ""
    ).alias("text")
    blocks = (
        salted_join(span_chunks, _split_word_chunks(docs), ["digest", "run"])
        .groupBy("slot", "source")
        .agg(
            F.sum(stop - start).alias("n_words"),
            F.sort_array(
                F.collect_list(
                    F.struct("at", "run", "doc_id", "word_from", fragment_text)
                )
            ).alias("cuttings"),
        )
    )
    return blocks.select(
        "slot", "source", "n_words", _assemble_passages(F.col("cuttings"))
    )


def allocate_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: Fraction,
    max_epochs: float,
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over ``max_epochs`` of a source."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    positive_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        cap = Fraction(max_epochs) * sizes[source]
        targets[source] = min(cap, total * positive_weights[source] / remaining_weight)
        total -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


def build_source_schedule(
    spark: SparkSession, block_counts: Sequence[int]
) -> DataFrame:
    """Assign each consecutive ``slot`` a source ``number`` and a ``block`` index in that source.

    The first 2**k van der Corput points, scaled by 2**k, are the bit-reversed integers below 2**k.
    Each source is assigned one point per block in ``block_counts``, and the rest are skipped.
    Indices are computed directly from the bits, which avoids both a sort and a shuffle.
    """
    offsets = list(accumulate(block_counts, initial=0))
    n_bits = max(offsets[-1] - 1, 1).bit_length()
    step, point = F.col("id"), F.col("point")
    is_set = [F.getbit(step, F.lit(bit)).cast("long") for bit in range(n_bits)]
    reversed_bits = sum(
        F.shiftleft(is_set[bit], n_bits - 1 - bit) for bit in range(n_bits)
    )

    def count_earlier_points_below(limit: Column) -> Column:
        # Each set bit of the step represents 2**bit earlier steps with evenly spaced points.
        count = F.lit(0)
        for bit in range(n_bits):
            spacing = 1 << (n_bits - bit)
            first_point = point % (spacing // 2)
            count += is_set[bit] * F.shiftright(
                limit - first_point + (spacing - 1), n_bits - bit
            )
        return count

    starts = columns.nested_literal(offsets, "array<long>")
    points = (
        spark.range(1 << n_bits)
        .withColumn("point", reversed_bits)
        .filter(point < offsets[-1])
    )
    source_lookup = columns.count_at_most(starts, len(offsets), point) - 1
    assigned_points = points.withColumn("number", evaluate_once(source_lookup))
    source_index = F.col("number")
    with_bounds = assigned_points.withColumns(
        {"low": starts[source_index], "high": starts[source_index + 1]}
    )
    return with_bounds.select(
        count_earlier_points_below(F.lit(offsets[-1])).alias("slot"),
        "number",
        (
            count_earlier_points_below(F.col("high"))
            - count_earlier_points_below(F.col("low"))
        ).alias("block"),
    )


def _split_word_chunks(docs: DataFrame) -> DataFrame:
    """Split each distinct text into numbered chunks of ``words``, keeping trailing whitespace."""
    texts = docs.select(columns.digest(), columns.text()).dropDuplicates(["digest"])
    tokenized = texts.withColumn(
        "words", F.regexp_extract_all("text", F.lit(_WORD_WITH_SPACE_PATTERN), 0)
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(_WORDS_PER_CHUNK)
    )
    chunks = F.transform(
        starts, lambda start: F.slice("words", start, _WORDS_PER_CHUNK)
    )
    exploded = tokenized.select("digest", F.posexplode(chunks).alias("run", "words"))
    return exploded.withColumn("run", F.col("run").cast("long"))


def _assemble_passages(fragments: Column) -> Column:
    """Concatenate the sorted fragments of each span, which share the block offset ``at``."""

    def is_span_start(fragment: Column, i: Column) -> Column:
        return ~F.equal_null(F.get(fragments, i - 1).at, fragment.at)

    def build_passage(start: Column, stop: Column) -> Column:
        first = fragments[start]
        span_fragments = F.slice(fragments, start + 1, stop - start)
        text = F.array_join(span_fragments.text, "").alias("text")
        return F.struct(
            first.doc_id.alias("doc_id"), first.word_from.alias("word_from"), text
        )

    starts = F.array_compact(
        F.transform(
            fragments, lambda fragment, i: F.when(is_span_start(fragment, i), i)
        )
    )
    stops = F.array_append(F.slice(starts, 2, F.size(fragments)), F.size(fragments))
    return F.zip_with(starts, stops, build_passage).alias("passages")


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Replace each text with its word count; ``row`` is a stable id only once materialized."""
    size = F.size(columns.words(columns.text())).cast("long").alias("size")
    source = F.col("source").cast("string").alias("source")
    metadata = with_copy_numbers(
        docs.select(columns.doc_id(), columns.digest(), source, size)
    )
    return metadata.withColumn("row", F.monotonically_increasing_id())


def _collect_source_sizes(doc_sizes: DataFrame) -> dict[Source, int]:
    totals = doc_sizes.groupBy("source").agg(F.sum("size"))
    source_sizes = (
        totals.orderBy(F.asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
    )
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(
            f"more than {MAX_SOURCES} sources; group them before weighting them"
        )
    return dict(source_sizes)


def _block_spans(docs_with_quotas: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Compute each document's word span in each block of its source, up to the source's quota."""
    size, quota, start, stop = map(F.col, ("size", "quota", "start", "stop"))
    last_epoch = F.expr("(quota - 1) div source_size")
    doc_epochs = docs_with_quotas.filter((size > 0) & (quota > 0)).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), last_epoch))
    )
    with_sort_key = doc_epochs.withColumn(
        "lot", F.xxhash64(F.lit(seed), "epoch", "doc_id", "digest", "copy")
    )
    with_end_offset = with_running_sums(
        with_sort_key,
        ["number", "epoch"],
        random_key_bucket("lot"),
        ["lot", "doc_id", "digest"],
        {"end": size},
    )
    with_offsets = with_end_offset.withColumn(
        "start", F.col("epoch") * F.col("source_size") + F.col("end") - size
    )
    within_quota = with_offsets.filter(start < quota).withColumn(
        "stop", F.least(start + size, quota)
    )
    block_indices = F.expr(
        f"sequence(start div {block_words}, (stop - 1) div {block_words})"
    )
    block_start = F.col("block") * block_words
    return within_quota.withColumn("block", F.explode(block_indices)).withColumns(
        {
            "at": F.greatest(start - block_start, F.lit(0)),
            "word_from": F.greatest(block_start - start, F.lit(0)),
            "word_to": F.least(block_start + block_words, stop) - start,
        }
    )
