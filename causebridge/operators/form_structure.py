"""Infer which lines of a form are subtotals of other lines, using only their counts.

Only lines that co-occur on a form are compared, and each line is evaluated on the forms that
contain it, however small their share of all forms. Each of three steps aggregates co-occurrences:

1. A line is a candidate part of another only if it almost never exceeds it.
2. Least squares, with weights bounded to [0, 1], regresses each line on its candidate parts.
3. The parts with a weight near 1 are summed on every form, and the line is a subtotal if that
   sum usually matches it.

Co-occurrences far outnumber records, so they are not shuffled or materialized. Forms are hashed
into similarly sized blocks, and a block's co-occurrences are aggregated in the task that finds them.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from causebridge.functions.columns import sum_columns
from causebridge.functions.lines import has_key
from causebridge.operators.fanout import spread
from causebridge.operators.joins import lookup_join
from causebridge.operators.keys import label_keys, with_cached_key
from causebridge.operators.ordering import first_per_group
from causebridge.schema import COUNT, FORM, KEY
from causebridge.session import register_pickle_by_value
from causebridge.sources.scratch import materialize

# Keys on fewer forms are reported but not evaluated, as they could be data entry errors.
MIN_FORMS = 10
# Minimum co-occurrences of a part with its subtotal, and minimum matching sums per part.
MIN_EVIDENCE = 3
# Maximum rate at which a part may exceed its subtotal, to allow for typing errors.
MAX_EXCESS_RATE = 0.05
# Relative tolerance for matching a sum to its subtotal, since misspelt lines drop out of the sum.
SUM_TOLERANCE = 0.1
MIN_AGREEMENT = 0.6

# Fixed-point scale for fractions, so that their sums are exact in any order.
_SCALE = 256
_PAIR_KEYS = ["whole", "part"]
# These two limits bound per-task memory and do not affect results.
_BLOCK_MEETINGS = 10_000_000
_DENSE_PARTS = 96

register_pickle_by_value(__name__)


class _Observations(NamedTuple):
    """One line's ``totals`` per form, with the ``counts`` of its ``parts`` as a sparse COO matrix.

    ``rows`` is sorted ascending and indexes ``totals``; ``columns`` indexes ``parts``.
    """

    totals: np.ndarray
    parts: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray


_Measure = Callable[[_Observations], np.ndarray]


@dataclass(frozen=True)
class _Evidence:
    """``forms`` split into ``blocks``, each block's ``pairs``, and wide-form co-occurrences."""

    forms: DataFrame
    blocks: int
    pairs: DataFrame
    wide_meetings: DataFrame

    def about(self, pairs: DataFrame) -> "_Evidence":
        """Return the evidence filtered to the given pairs."""
        block_pairs = lookup_join(
            self.pairs.select("block", *_PAIR_KEYS), pairs, _PAIR_KEYS, "left_semi"
        )
        wide_cooccurrences = lookup_join(
            self.wide_meetings, pairs, _PAIR_KEYS, "left_semi"
        )
        return replace(
            self,
            pairs=materialize(block_pairs),
            wide_meetings=materialize(wide_cooccurrences),
        )

    def measured(self, measure: _Measure, *names: str) -> DataFrame:
        """Compute partial sums per ``whole``; ``measure`` returns one row of integers per name."""
        names = ("whole", *names)
        schema = ", ".join(f"{name} long" for name in names)

        def measure_block(forms: pa.Table, pairs: pa.Table) -> pa.Table:
            return _apply_measure(
                _iter_block_observations(forms, pairs), measure, names
            )

        def measure_wide_forms(cooccurrences: pa.Table) -> pa.Table:
            return _apply_measure(
                [_cooccurrences_to_observations(cooccurrences)], measure, names
            )

        forms, pairs = (
            spread(df, "block", self.blocks).groupBy("block")
            for df in (self.forms.drop(FORM), self.pairs)
        )
        wide_sums = self.wide_meetings.groupBy("whole").applyInArrow(
            measure_wide_forms, schema
        )
        return forms.cogroup(pairs).applyInArrow(measure_block, schema).union(wide_sums)


def infer_form_structure(records: DataFrame) -> DataFrame:
    """Return one row per key and subtotal that includes it; ``part_of`` is null if none does.

    Every key with a positive count on a form is listed. For keys on too few ``forms``, ``judged``
    is false and ``es_total`` is null. ``es_total`` and ``grupo`` are suggested dictionary values.
    ``agreement`` is the share of forms on which the subtotal matches the sum of its parts.
    """
    form_records = records.filter(F.col(FORM).isNotNull() & (F.col(COUNT) > 0))
    line_id = F.xxhash64(KEY).alias("line")
    max_count = F.max(COUNT).alias("count")
    cells = materialize(
        with_cached_key(form_records)
        .filter(has_key())
        .groupBy(FORM, line_id)
        .agg(max_count)
    )
    line_keys = (
        label_keys(form_records).filter(has_key()).select(KEY, line_id).distinct()
    )
    form_counts = cells.groupBy("line").agg(F.count("*").alias("forms"))
    lines = materialize(
        line_keys.join(form_counts, "line").withColumn(
            "judged", F.col("forms") >= MIN_FORMS
        )
    )
    usage = lines.filter("judged").select("line", "forms")
    evidence = _find_candidate_parts(cells, usage)
    parts = materialize(_fit_parts(evidence))
    subtotals = materialize(
        parts.join(_compute_agreement_rates(evidence, parts, usage), "whole")
    )

    def build_key_lookup(id_col: str, key_col: str) -> DataFrame:
        return lines.filter("judged").select("line", KEY).toDF(id_col, key_col)

    links = subtotals.join(
        build_key_lookup("whole", "part_of"), "whole"
    ).withColumnRenamed("part", "line")
    groups = _group_subtotals(subtotals, usage).join(
        build_key_lookup("head", "grupo"), "head"
    )
    is_total = F.when(F.col("judged"), F.coalesce("is_total", F.lit(False))).alias(
        "es_total"
    )
    enriched = lines.join(groups, "line", "left").join(links, "line", "left")
    return enriched.select(
        KEY, "forms", "judged", is_total, "grupo", "part_of", "agreement"
    )


def _find_candidate_parts(cells: DataFrame, usage: DataFrame) -> _Evidence:
    """Return the co-occurrence evidence for each line and its candidate parts.

    A placeholder id can put every line on one form. Any pair with enough co-occurrences must also
    occur outside the widest forms, so those are only searched for pairs seen elsewhere.
    """
    form_widths = materialize(cells.groupBy(FORM).agg(F.count("*").alias("lines")))
    widest_forms = form_widths.orderBy(F.desc("lines"), FORM).take(MIN_EVIDENCE - 1)
    is_wide = F.col(FORM).isin([row[FORM] for row in widest_forms])
    (num_cooccurrences,) = (
        form_widths.filter(~is_wide).agg(F.sum(F.pow("lines", 2))).first()
    )
    num_blocks = math.ceil((num_cooccurrences or 1) / _BLOCK_MEETINGS)

    eligible_cells = lookup_join(cells, usage, ["line"], "left_semi")
    cell_list = F.collect_list(F.struct("line", "count")).alias("cells")
    forms = (
        spread(eligible_cells.filter(~is_wide), FORM, num_blocks)
        .groupBy(FORM)
        .agg(cell_list)
    )
    forms = materialize(
        forms.withColumn("block", F.pmod(F.xxhash64(FORM), F.lit(num_blocks)))
    )
    block_counts = materialize(
        _count_cooccurrences(_meetings(spread(forms, "block", num_blocks)), "block")
    )
    pair_counts = materialize(
        block_counts.groupBy(*_PAIR_KEYS).agg(*sum_columns("met", "over"))
    )
    wide_cooccurrences = _get_pair_cooccurrences(
        pair_counts.select(*_PAIR_KEYS), materialize(eligible_cells.filter(is_wide))
    )

    support = F.col("met")
    candidates = (
        pair_counts.union(_count_cooccurrences(wide_cooccurrences))
        .groupBy(*_PAIR_KEYS)
        .agg(*sum_columns("met", "over"))
        .filter(
            (support >= MIN_EVIDENCE) & (F.col("over") <= MAX_EXCESS_RATE * support)
        )
    )
    return _Evidence(forms, num_blocks, block_counts, wide_cooccurrences).about(
        materialize(candidates.select(*_PAIR_KEYS))
    )


def _meetings(forms: DataFrame) -> DataFrame:
    """Explode forms into ordered line pairs: ``whole`` with ``total``, ``part`` with ``count``."""
    wholes = forms.select("block", "cells", F.inline("cells").alias("whole", "total"))
    pairs = wholes.select(
        "block", "whole", "total", F.inline("cells").alias("part", "count")
    )
    return pairs.filter(F.col("whole") != F.col("part"))


def _get_pair_cooccurrences(pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """Find the co-occurrences of ``pairs`` with joins, without collecting a form into an array."""
    wholes = cells.toDF(FORM, "whole", "total")
    parts = cells.toDF(FORM, "part", "count")
    pairs_with_totals = lookup_join(pairs, wholes, ["whole"], "inner")
    return materialize(lookup_join(pairs_with_totals, parts, [FORM, "part"], "inner"))


def _count_cooccurrences(cooccurrences: DataFrame, *by: str) -> DataFrame:
    """Count co-occurrences per pair (``met``) and those where part exceeds whole (``over``)."""
    excess_count = F.count_if(F.col("count") > F.col("total"))
    return cooccurrences.groupBy(*by, *_PAIR_KEYS).agg(
        F.count("*").alias("met"), excess_count.alias("over")
    )


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into two arrays: the range id and the index of every element."""
    range_ids = np.arange(len(starts)).repeat(lengths)
    return range_ids, np.arange(len(range_ids)) + (
        starts + lengths - lengths.cumsum()
    ).repeat(lengths)


def _iter_block_observations(
    forms: pa.Table, pairs: pa.Table
) -> Iterator[tuple[int, _Observations]]:
    """Yield each ``whole`` in ``pairs`` with its observations on ``forms``."""
    if not len(pairs):
        return
    cells = forms["cells"].combine_chunks()
    hashes, counts = (
        field.to_numpy(zero_copy_only=False) for field in cells.flatten().flatten()
    )
    widths = cells.value_lengths().to_numpy()
    form_starts = widths.cumsum() - widths
    cell_to_form = np.arange(len(widths)).repeat(widths)
    line_ids, cell_to_line, line_counts = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    cells_by_line = np.argsort(cell_to_line, kind="stable")
    line_ends = line_counts.cumsum()

    pairs = pairs.sort_by("whole")
    wholes, parts = (
        np.searchsorted(line_ids, pairs[name].to_numpy()) for name in _PAIR_KEYS
    )
    line_to_column = np.full(len(line_ids), -1)
    for start, stop in pairwise(
        [*np.unique(wholes, return_index=True)[1], len(wholes)]
    ):
        whole = wholes[start]
        candidate_parts = parts[start:stop]
        whole_cells = cells_by_line[
            line_ends[whole] - line_counts[whole] : line_ends[whole]
        ]
        rows, form_cells = _expand_ranges(
            form_starts[cell_to_form[whole_cells]], widths[cell_to_form[whole_cells]]
        )
        line_to_column[candidate_parts] = np.arange(len(candidate_parts))
        columns = line_to_column[cell_to_line[form_cells]]
        line_to_column[candidate_parts] = -1
        (matched_idx,) = (columns >= 0).nonzero()
        entries = (
            rows[matched_idx],
            columns[matched_idx],
            counts[form_cells[matched_idx]],
        )
        yield line_ids[whole], _Observations(
            counts[whole_cells], line_ids[candidate_parts], *entries
        )


def _cooccurrences_to_observations(
    cooccurrences: pa.Table,
) -> tuple[int, _Observations]:
    """Convert the co-occurrences of a single ``whole`` to its id and observations."""
    sorted_table = cooccurrences.sort_by(FORM).select(
        [FORM, "whole", "total", "part", "count"]
    )
    forms, wholes, totals, parts, counts = (
        column.to_numpy() for column in sorted_table
    )
    _, form_starts, rows = np.unique(forms, return_index=True, return_inverse=True)
    part_ids, columns = np.unique(parts, return_inverse=True)
    return wholes[0], _Observations(
        totals[form_starts], part_ids, rows, columns, counts
    )


def _apply_measure(
    observations: Iterable[tuple[int, _Observations]],
    measure: _Measure,
    names: tuple[str, ...],
) -> pa.Table:
    results = {whole: measure(obs) for whole, obs in observations}
    wholes = np.fromiter(results, np.int64).repeat(
        [values.shape[1] for values in results.values()]
    )
    empty = np.empty((len(names) - 1, 0), np.int64)
    return pa.table([wholes, *np.hstack([empty, *results.values()])], names)


def _fit_parts(evidence: _Evidence) -> DataFrame:
    partial_sums = evidence.measured(
        _build_normal_equations, "a", "b", "product", "target"
    )
    # Sums are already aggregated per block, so map-side aggregation would only spill.
    terms = partial_sums.repartition(evidence.blocks, "whole", "a", "b")
    equations = terms.groupBy("whole", "a", "b").agg(*sum_columns("product", "target"))
    equations_by_line = spread(equations, "whole", evidence.blocks).groupBy("whole")
    return equations_by_line.applyInArrow(
        _solve_bounded_least_squares, "whole long, part long"
    )


def _build_normal_equations(seen: _Observations) -> np.ndarray:
    """Build sparse normal equations on fractions of the whole, so that no large form dominates.

    The matrix is symmetric, so only the non-zero entries with ``a <= b`` are returned.
    """
    fractions = np.rint(np.minimum(seen.counts / seen.totals[seen.rows], 2) * _SCALE)
    num_parts = len(seen.parts)
    frequency_order = np.argsort(-np.bincount(seen.columns, minlength=num_parts))
    part_ids = seen.parts[frequency_order]
    ranks = frequency_order.argsort()[seen.columns]
    a, b, products = _dense_products(seen.rows, ranks, fractions)
    if num_parts > _DENSE_PARTS:
        sparse_terms = _sparse_products(seen.rows, ranks, fractions)
        a, b, products = map(np.concatenate, zip((a, b, products), sparse_terms))
    targets = (
        (a == b) * np.bincount(ranks, fractions, num_parts).astype(np.int64)[a] * _SCALE
    )
    a, b = part_ids[a], part_ids[b]
    return np.array(
        [np.minimum(a, b), np.maximum(a, b), products.astype(np.int64), targets]
    )


def _dense_products(rows: np.ndarray, ranks: np.ndarray, values: np.ndarray) -> tuple:
    """Compute Gram matrix entries among the most frequent parts by dense multiplication."""
    width = min(ranks.max() + 1, _DENSE_PARTS)
    matrix = np.zeros((rows[-1] + 1, width + 1))
    matrix[rows, np.minimum(ranks, width)] = values
    products = (matrix.T @ matrix)[:width, :width]
    a, b = products.nonzero()
    a, b = a[a <= b], b[a <= b]
    return a, b, products[a, b]


def _sparse_products(rows: np.ndarray, ranks: np.ndarray, values: np.ndarray) -> tuple:
    """Compute Gram matrix entries involving rarer parts, using only the forms that contain them."""
    num_parts = ranks.max() + 1
    widths = np.bincount(rows)
    (rare_idx,) = (ranks >= _DENSE_PARTS).nonzero()
    range_ids, left_idx = _expand_ranges(
        (widths.cumsum() - widths)[rows[rare_idx]], widths[rows[rare_idx]]
    )
    right_idx = rare_idx[range_ids]
    a = ranks[left_idx]
    b = ranks[right_idx]
    products = values[left_idx] * values[right_idx]
    mask = (a <= b) & (products > 0)
    pairs, pair_idx = np.unique((a * num_parts + b)[mask], return_inverse=True)
    return *np.divmod(pairs, num_parts), np.bincount(pair_idx, products[mask])


def _solve_bounded_least_squares(equations: pa.Table) -> pa.Table:
    """Fit one line's weights in [0, 1] by coordinate descent and return the parts above 0.5."""
    whole, a, b, products, targets = (column.to_numpy() for column in equations)
    products = products.astype(float)
    targets = targets.astype(float)
    off_diagonal = a != b
    diagonal = np.flatnonzero(a == b)
    diagonal = diagonal[a[diagonal].argsort()]
    part_ids = a[diagonal]
    squared_norms = products[diagonal]
    targets = targets[diagonal]
    a = np.searchsorted(part_ids, a)
    b = np.searchsorted(part_ids, b)
    rows = np.append(a, b[off_diagonal])
    columns = np.append(b, a[off_diagonal])
    order = np.argsort(rows * len(part_ids) + columns)
    columns = columns[order]
    products = np.append(products, products[off_diagonal])[order]
    widths = np.bincount(rows)
    starts = widths.cumsum() - widths
    updates = []
    for batch in _group_independent_parts(
        np.argsort(-targets, kind="stable"), np.split(columns, starts[1:])
    ):
        _, terms = _expand_ranges(starts[batch], widths[batch])
        i, offsets = (
            (batch, widths[batch].cumsum() - widths[batch])
            if batch[1:]
            else (batch[0], None)
        )
        updates.append(
            (i, products[terms], columns[terms], offsets, targets[i], squared_norms[i])
        )
    weights = np.zeros(len(part_ids))
    prev_weights = np.ones(len(part_ids))
    while np.abs(weights - prev_weights).max() > 1e-3:
        prev_weights = weights.copy()
        for i, coefficients, neighbours, offsets, target, squared_norm in updates:
            if offsets is None:
                weight = (
                    weights[i]
                    + (target - coefficients.dot(weights[neighbours])) / squared_norm
                )
                weights[i] = min(1.0, max(0.0, weight))
            else:
                fitted = np.add.reduceat(coefficients * weights[neighbours], offsets)
                weights[i] = (weights[i] + (target - fitted) / squared_norm).clip(
                    0.0, 1.0
                )
    parts = part_ids[weights > 0.5]
    return pa.table({"whole": whole[: len(parts)], "part": parts})


def _group_independent_parts(
    order: np.ndarray, neighbours: list[np.ndarray]
) -> list[list[int]]:
    """Batch parts that never co-occur, so batched updates equal sequential ones in ``order``."""
    batches = {}
    batch_ids = np.zeros(len(order), np.int64)
    for part in order.tolist():
        batch_ids[part] = batch_ids[neighbours[part]].max() + 1
        batches.setdefault(batch_ids[part], []).append(part)
    return list(batches.values())


def _count_matching_sums(seen: _Observations) -> np.ndarray:
    """Count the forms whose parts sum to about the whole, and how many have multiple parts."""
    part_sums = np.bincount(seen.rows, seen.counts, len(seen.totals))
    is_match = np.abs(part_sums - seen.totals) <= SUM_TOLERANCE * seen.totals
    has_multiple_parts = np.bincount(seen.rows, minlength=len(seen.totals)) > 1
    return np.array([[is_match.sum()], [(is_match & has_multiple_parts).sum()]])


def _compute_agreement_rates(
    evidence: _Evidence, parts: DataFrame, usage: DataFrame
) -> DataFrame:
    """Return confirmed subtotals with the share of forms on which they match their parts' sum."""
    has_enough_evidence = F.col("true_sums") >= MIN_EVIDENCE * F.col("parts")
    return (
        evidence.about(parts)
        .measured(_count_matching_sums, "agreeing", "true_sums")
        .groupBy("whole")
        .agg(*sum_columns("agreeing", "true_sums"))
        .join(parts.groupBy("whole").agg(F.count("*").alias("parts")), "whole")
        .join(usage.toDF("whole", "forms"), "whole")
        .filter(
            has_enough_evidence & (F.col("agreeing") >= MIN_AGREEMENT * F.col("forms"))
        )
        .select("whole", (F.col("agreeing") / F.col("forms")).alias("agreement"))
    )


def _group_subtotals(subtotals: DataFrame, usage: DataFrame) -> DataFrame:
    """Return each grouped ``line`` with its canonical subtotal (``head``) and ``is_total`` flag.

    Subtotals with largely the same parts are variants in one group; the most used is canonical.
    Any other line is assigned to the group of the narrowest subtotal that includes it.
    """
    weighted = materialize(subtotals.join(usage.toDF("part", "weight"), "part"))
    total_weights = weighted.groupBy("whole").agg(F.sum("weight").alias("width"))
    similar_pairs = (
        weighted.join(weighted.select("part", F.col("whole").alias("head")), "part")
        .groupBy("whole", "head")
        .agg(F.sum("weight").alias("shared"))
        .join(total_weights, "whole")
        .join(total_weights.toDF("head", "head_width"), "head")
        .filter(3 * F.col("shared") > F.col("width") + F.col("head_width"))
        .join(usage.toDF("head", "head_forms"), "head")
    )
    usage_order = (F.desc("head_forms"), "head")
    heads = materialize(first_per_group(similar_pairs, ["whole"], *usage_order))
    subtotal_groups = heads.withColumns(
        {"line": F.col("whole"), "is_total": F.lit(True)}
    )
    part_groups = heads.join(
        weighted.select("whole", F.col("part").alias("line")), "whole"
    )
    candidates = subtotal_groups.unionByName(
        part_groups.withColumn("is_total", F.lit(False))
    )
    assignments = first_per_group(
        candidates, ["line"], F.desc("is_total"), "head_width", *usage_order
    )
    return assignments.select("line", "head", "is_total")
