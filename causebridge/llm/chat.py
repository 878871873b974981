"""Deduplicate cumulative snapshots in chat logs and render the conversations for training.

A service that logs the whole conversation on every request stores many snapshots of it, each
slightly longer. A rolling hash after every turn identifies those snapshots: a conversation whose
final hash occurs before the end of another is a prefix of it. Prefix detection uses only hashes;
the texts are shuffled once, for rendering.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from causebridge.llm import columns
from causebridge.llm.storage import keeps_only_its_result, materialize
from causebridge.operators.joins import lookup_join
from causebridge.operators.skew import salted_join

TURNS_PER_PART = 1024

_PART_KEYS = ["conv_id", "part"]
_HASH_COLUMNS = ("hash_1", "hash_2")


@dataclass(frozen=True)
class ChatTemplate:
    """The markup around each turn (ChatML by default) and the roles included in the training loss.

    ``reserved`` lists the special tokens that a tokenizer would treat as turn boundaries.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    reserved: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")


CHATML = ChatTemplate()


def format_conversations(
    turns: DataFrame, template: ChatTemplate = CHATML, part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Render ``(conv_id, turn, role, text)`` rows, dropping duplicate and prefix conversations.

    Returns ``conv_id, first_turn, n_turns, n_copies, text, loss_spans, has_markup``. A conversation
    is one row with ``first_turn`` 0, unless it exceeds ``part_turns``. It is then split into parts,
    each with its turn offset, and concatenating them in that order gives the full text.
    ``loss_spans`` holds the ``start`` and ``stop``, in code points of the row's text, of each
    trained turn with its closing markup. Of ``n_copies`` duplicates, the smallest id is kept.

    Conversations are compared by their ordered roles and texts; turn numbers only set the order.
    Nulls default to an empty text, the role ``unknown`` and turn -1. Duplicate rows count once;
    distinct rows that share a turn number are all kept, ordered by role and digest. Rows with a
    null ``conv_id`` are dropped. A reserved token inside a role or text could spoof another
    speaker's turn; it is left unescaped, and the row is flagged with ``has_markup``.
    """
    messages = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("unknown")).alias("role"),
        columns.text(),
    )
    messages = _with_part_ids(messages, part_turns)
    parts = messages.groupBy(*_PART_KEYS).agg(
        F.collect_set(F.struct("turn", "role", "text")).alias("messages")
    )
    return _render_parts(
        parts.join(_drop_prefix_conversations(messages), _PART_KEYS), template
    ).select(
        "conv_id",
        "first_turn",
        "n_turns",
        "n_copies",
        "text",
        "loss_spans",
        "has_markup",
    )


def _digest(text: Column) -> Column:
    """Compute a 128-bit digest of a text, as a struct with one bigint per hash column."""
    hashes = (
        F.xxhash64(F.lit(name), F.sha2(text, 256)).alias(name) for name in _HASH_COLUMNS
    )
    return F.struct(*hashes).alias("digest")


def _with_part_ids(messages: DataFrame, part_turns: int) -> DataFrame:
    """Add ``part``, which splits a conversation into ordered ranges of bounded size.

    Rows are bucketed by turn number. Oversized buckets are split further by digest.
    """
    bucket_keys = ["conv_id", "stretch"]
    bucketed = messages.withColumn(
        "stretch", F.floor(F.greatest("turn", F.lit(0)) / part_turns)
    )
    split_counts = bucketed.groupBy(*bucket_keys).agg(
        F.floor(F.count("*") / part_turns).alias("cuts")
    )
    with_splits = lookup_join(
        bucketed, materialize(split_counts.filter(F.col("cuts") > 1)), bucket_keys
    )
    hash_fraction = _digest(F.col("text"))[_HASH_COLUMNS[0]] / 2.0**64 + 0.5
    sub_bucket = F.when(
        F.col("cuts") > 1,
        F.struct("turn", "role", F.floor(hash_fraction * F.col("cuts"))),
    )
    return with_splits.withColumn("part", F.struct("stretch", sub_bucket)).drop(
        "stretch", "cuts"
    )


@keeps_only_its_result
def _drop_prefix_conversations(messages: DataFrame) -> DataFrame:
    """Return the parts and counts of distinct conversations that are not a prefix of another."""
    sorted_turns = F.sort_array(
        F.collect_set(F.struct("turn", "role", _digest(F.col("text"))))
    )
    parts = _with_positions(
        materialize(messages.groupBy(*_PART_KEYS).agg(sorted_turns.alias("turns")))
    )
    hashed = _with_rolling_hashes(parts)
    last_parts = hashed.filter(F.col("first_turn") + F.col("size") == F.col("n_turns"))
    deduplicated = last_parts.groupBy(F.element_at("prefixes", -1).alias("prefix")).agg(
        F.min("conv_id").alias("conv_id"),
        F.min("n_turns").alias("n_turns"),
        F.count("*").alias("n_copies"),
    )
    proper_prefixes = hashed.select(
        F.explode(F.slice("prefixes", 1, "size")).alias("prefix")
    ).distinct()
    maximal = materialize(
        deduplicated.join(proper_prefixes, "prefix", "left_anti").drop("prefix")
    )
    part_counts = (
        parts.filter("is_cut").groupBy("conv_id").agg(F.count("*").alias("rows"))
    )
    return salted_join(
        parts.select(*_PART_KEYS, "first_turn"), maximal, ["conv_id"], sizes=part_counts
    )


def _with_positions(parts: DataFrame) -> DataFrame:
    """Add each part's turn count (``size``), offset (``first_turn``) and total (``n_turns``).

    Only conversations split into multiple parts (``is_cut``) need entries in the lookup table.
    """
    with_size = parts.withColumn("size", F.size("turns"))
    conv_window = Window.partitionBy("conv_id")
    positions = with_size.select(
        *_PART_KEYS,
        "size",
        _over_preceding_parts(F.sum("size")).alias("first_turn"),
        F.sum("size").over(conv_window).alias("n_turns"),
    )
    multipart_positions = materialize(
        positions.filter(F.col("size") < F.col("n_turns")).drop("size")
    )
    return lookup_join(with_size, multipart_positions, _PART_KEYS).withColumns(
        {
            "is_cut": F.col("n_turns").isNotNull(),
            "first_turn": F.zeroifnull("first_turn"),
            "n_turns": F.coalesce("n_turns", "size"),
        }
    )


def _with_rolling_hashes(parts: DataFrame) -> DataFrame:
    """Add ``prefixes``: the conversation's 128-bit hash before the part and after each turn in it.

    The hash is the XOR of position-dependent turn hashes, so it is independent of part boundaries
    and the parts of a very long conversation can be hashed in separate tasks.
    """

    def hash_turns(hash_col: str) -> Column:
        def hash_turn(turn: Column, i: Column) -> Column:
            return F.xxhash64(
                F.lit(hash_col), F.col("first_turn") + i, turn.role, turn.digest
            )

        return F.transform("turns", hash_turn)

    def xor_preceding_parts(hash_col: str) -> Column:
        part_hash = F.aggregate(hash_col, F.lit(0).cast("long"), Column.bitwiseXOR)
        return _over_preceding_parts(F.bit_xor(part_hash)).alias(hash_col)

    hashed = parts.withColumns({name: hash_turns(name) for name in _HASH_COLUMNS})
    start_hashes = hashed.filter("is_cut").select(
        *_PART_KEYS, F.struct(*map(xor_preceding_parts, _HASH_COLUMNS)).alias("start")
    )
    with_start_hash = lookup_join(
        hashed, materialize(start_hashes), _PART_KEYS
    ).withColumns(
        {
            name: F.array_prepend(name, F.zeroifnull(F.col("start")[name]))
            for name in _HASH_COLUMNS
        }
    )
    rolling_hashes = (
        columns.prefix_scan(F.col(name), Column.bitwiseXOR).alias(name)
        for name in _HASH_COLUMNS
    )
    return with_start_hash.withColumn("prefixes", F.arrays_zip(*rolling_hashes))


def _over_preceding_parts(agg_expr: Column) -> Column:
    """Aggregate over the preceding parts of the same conversation; null for the first part."""
    window = Window.partitionBy("conv_id").orderBy("part")
    return agg_expr.over(window.rowsBetween(Window.unboundedPreceding, -1))


def _render_parts(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Add ``text``, ``loss_spans`` and ``has_markup``, from each part's set of ``messages``."""

    def render_message(message: Column) -> Column:
        header = F.concat(
            F.lit(template.before_role), message.role, F.lit(template.after_role)
        )
        return F.struct(
            message.turn.alias("turn"),
            message.role.alias("role"),
            _digest(message.text),
            F.concat(header, message.text, F.lit(template.after_text)).alias("text"),
            (F.length(message.text) + len(template.after_text)).alias("body_length"),
        )

    def build_loss_span(turn: Column, stop: Column) -> Column:
        span = F.struct((stop - turn.body_length).alias("start"), stop.alias("stop"))
        return F.when(turn.role.isin(*template.trained_roles), span)

    def contains_markup(message: Column) -> Column:
        fields = (message.role, message.text)
        matches = (
            field.contains(token) for field in fields for token in template.reserved
        )
        return reduce(operator.or_, matches, F.lit(False))

    rendered = parts.withColumn(
        "turns", F.sort_array(F.transform("messages", render_message))
    )
    with_lengths = rendered.withColumn("lengths", F.transform("turns.text", F.length))
    end_offsets = columns.prefix_scan(F.col("lengths"), operator.add)
    return with_lengths.withColumns(
        {
            "text": F.array_join("turns.text", ""),
            "loss_spans": F.array_compact(
                F.zip_with("turns", end_offsets, build_loss_span)
            ),
            "has_markup": F.exists("messages", contains_markup),
        }
    )
