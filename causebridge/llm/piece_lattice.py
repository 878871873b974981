"""Batched Viterbi search over the piece lattice, in the max-plus semiring.

In a unigram model, an edge's weight is its piece's score. BPE is also a best-path problem: its
output is the only sequence in which every adjacent pair, encoded in isolation, yields the same pair
(Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). A BPE edge has weight -1 if its
piece may follow the previous one, and negative infinity otherwise.
"""

import math
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from causebridge.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    split_by_size,
)
from causebridge.llm.piece_model import PieceModel

# Sentinel id for the piece before the start of a text.
START = -1

# Boundary state: the piece covering the preceding byte, and its overhang past the boundary in bytes.
State = tuple[int, int]
Matrix = dict[tuple[State, State], float]

_BYTES_PER_BATCH = 2**18
_CACHE_SLOTS = 2_097_143
# Sentinel bytes absent from UTF-8, and so from pieces. Paths end at _WALL and continue past _SEAM.
_WALL, _SEAM = b"\xff", b"\xfe"


class Lattice:
    """Best-path search using lookup tables that each task builds from a model."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._longest = max(map(len, model.ids))
        self._lengths = np.array([*map(len, model.surfaces), 1])
        self._byte_ids = np.array(model.byte_ids)
        self._weights = (
            np.full(len(model.scores), -1.0) if model.is_bpe else np.array(model.scores)
        )
        self._neighbours = _BpeAdjacencyCache(model) if model.is_bpe else None
        self._inside_a_piece = np.zeros(2**16, bool)
        nodes = {b"": 0}
        for surface in model.ids:
            for end in range(1, len(surface) + 1):
                nodes.setdefault(surface[:end], len(nodes))
        self._inside_a_piece[
            [int.from_bytes(prefix[-2:]) for prefix in nodes if len(prefix) > 1]
        ] = True
        self._trie = pd.Index(
            [
                nodes[prefix[:-1]] * 256 + prefix[-1] if prefix else -1
                for prefix in nodes
            ]
        )
        self._piece_at = np.array([model.ids.get(prefix, -1) for prefix in nodes])

    def encode(self, strings: pa.Array) -> pa.ListArray:
        """Return the piece ids on the best path through each string.

        Strings are split at positions no piece can span, and each distinct fragment is encoded once.
        """
        data, offsets = flatten_bytes(strings)
        is_split = self._forced_cuts(data)
        is_split[offsets] = True
        split_points = np.flatnonzero(is_split)
        fragments = to_binary_array(data, split_points).dictionary_encode()
        unique_fragments = fragments.dictionary
        sizes = np.diff(flatten_bytes(unique_fragments)[1])
        batch_paths = [
            self._best_paths(unique_fragments[batch])
            for batch in split_by_size(sizes, _BYTES_PER_BATCH)
        ]
        paths = pa.chunked_array(batch_paths, pa.list_(pa.int32())).combine_chunks()
        ids = paths.take(fragments.indices)
        first_fragments = np.searchsorted(split_points, offsets)
        return pa.ListArray.from_arrays(ids.offsets.take(first_fragments), ids.values)

    def transfer_matrices(
        self, chunks: list[tuple[bytes, bytes, bytes]]
    ) -> list[Matrix]:
        """Compute the best score from each entry state to each exit state of every chunk.

        Chunks include their context, as ``(before, body, after)``. All paths agree between a
        chunk's first and last forced split. That range adds a constant to every entry, so it is
        skipped.
        """
        entries = []
        for chunk_index, (before, body, after) in enumerate(chunks):
            states, body = self._states_between(before, body + after), self._shortened(
                body
            )
            entries += [
                (chunk_index, state, (body + after)[state[1] :], len(body))
                for state in states
            ]
        matrices: list[Matrix] = [{} for _ in chunks]
        for batch in split_by_size(
            np.array([len(entry[2]) for entry in entries]), _BYTES_PER_BATCH
        ):
            chunk_indices, states, strings, sizes = zip(*entries[batch])
            best_scores, last_pieces, origins = self._forward(
                pa.array(strings), [piece for piece, _ in states]
            )
            extents = pairwise(origins)
            for chunk_index, state, size, (origin, limit) in zip(
                chunk_indices, states, sizes, extents
            ):
                boundary = origin + size - state[1]
                for node in range(boundary, limit):
                    if (
                        best_scores[node] > -math.inf
                        and node - self._lengths[last_pieces[node]] < boundary
                    ):
                        exit_state = (int(last_pieces[node]), int(node - boundary))
                        matrices[chunk_index][state, exit_state] = float(
                            best_scores[node]
                        )
        return matrices

    def _forced_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the positions that no piece can span, including both ends."""
        is_split = np.ones(len(data) + 1, bool)
        is_split[1:-1] = ~self._inside_a_piece[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        return is_split

    def _shortened(self, body: bytes) -> bytes:
        is_split = self._forced_cuts(np.frombuffer(body, np.uint8))
        split_points = self._longest + np.flatnonzero(
            is_split[self._longest : -self._longest]
        )
        return (
            body[: split_points[0]] + _SEAM + body[split_points[-1] :]
            if len(split_points)
            else body
        )

    def _states_between(self, before: bytes, after: bytes) -> list[State]:
        if not before:
            return [(START, 0)]
        states = [(self._model.byte_ids[before[-1]], 0)]
        for n_before in range(1, min(len(before), self._longest) + 1):
            for n_after in range(min(len(after), self._longest - n_before) + 1):
                if (
                    piece := self._model.ids.get(before[-n_before:] + after[:n_after])
                ) is not None:
                    states.append((piece, n_after))
        return states

    def _edges(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and id of each piece in ``data``, which must end in ``_WALL``.

        Positions where no piece starts use byte fallback.
        """
        starts, pieces = [], []
        active_starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        while len(active_starts):
            nodes = self._trie.get_indexer(
                nodes * 256 + data[active_starts + len(starts)]
            )
            active_starts = active_starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            matched_ids = self._piece_at[nodes]
            starts.append(active_starts[matched_ids >= 0])
            pieces.append(matched_ids[matched_ids >= 0])
        needs_fallback = data != _WALL[0]
        needs_fallback[np.concatenate(starts)] = False
        fallback_starts = np.flatnonzero(needs_fallback)
        fallback_ids = self._byte_ids[data[fallback_starts]]
        return np.concatenate([*starts, fallback_starts]), np.concatenate(
            [*pieces, fallback_ids]
        )

    def _forward(
        self, strings: pa.Array, previous_pieces: list[int] | int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the best score and last piece at each position, and each string's start offset."""
        data, offsets = flatten_bytes(strings)
        data = np.insert(data, offsets[1:], _WALL[0])
        origins = offsets + np.arange(len(offsets))
        best_scores = np.full(len(data), -np.inf)
        last_pieces = np.full(len(data), START)
        best_scores[origins[:-1]], last_pieces[origins[:-1]] = 0, previous_pieces
        depths = np.arange(len(data)) - np.repeat(origins[:-1], np.diff(origins))
        starts, pieces = self._edges(data)
        steps = depths.astype(np.min_scalar_type(depths.max()))[starts]
        step_order = np.argsort(steps, kind="stable")
        starts = starts[step_order]
        pieces = pieces[step_order]
        ends = starts + self._lengths[pieces]
        weights = self._weights[pieces]
        for low, high in pairwise(lengths_to_offsets(np.bincount(steps)).tolist()):
            start = starts[low:high]
            piece = pieces[low:high]
            end = ends[low:high]
            score = best_scores[start] + weights[low:high]
            improved = np.flatnonzero(score > best_scores[end])
            if self._neighbours:
                improved = improved[
                    self._neighbours.allowed(
                        last_pieces[start[improved]], piece[improved]
                    )
                ]
            best_scores[end[improved]], last_pieces[end[improved]] = (
                score[improved],
                piece[improved],
            )
        return best_scores, last_pieces, origins

    def _best_paths(self, strings: pa.Array) -> pa.ListArray:
        _, last_pieces, origins = self._forward(strings, START)
        on_path = np.zeros(len(last_pieces), bool)
        nodes, start_nodes = origins[1:] - 1, origins[:-1]
        while (is_active := nodes > start_nodes).any():
            nodes = nodes[is_active]
            start_nodes = start_nodes[is_active]
            on_path[nodes] = True
            nodes = nodes - self._lengths[last_pieces[nodes]]
        ids = last_pieces[on_path].astype(np.int32)
        return pa.ListArray.from_arrays(lengths_to_offsets(on_path)[origins], ids)


class _BpeAdjacencyCache:
    """A fixed-size cache of whether one BPE piece may follow another."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._barriers = {START, *model.byte_ids}
        self._histories: dict[int, list[tuple[float, bytes, bytes]]] = {}
        self._answers = np.full(_CACHE_SLOTS, -1)

    def allowed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        vocab_size = len(self._model.surfaces)
        pair_keys = (left - START) * vocab_size + right
        entries = self._answers[pair_keys % _CACHE_SLOTS]
        is_miss = entries >> 1 != pair_keys
        if is_miss.any():
            new_keys, inverse = np.unique(pair_keys[is_miss], return_inverse=True)
            new_entries = 2 * new_keys + [
                self._stay_apart(key // vocab_size + START, key % vocab_size)
                for key in new_keys.tolist()
            ]
            self._answers[new_keys % _CACHE_SLOTS], entries[is_miss] = (
                new_entries,
                new_entries[inverse],
            )
        return entries & 1 == 1

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check whether ``right`` may follow ``left`` by replaying the merges of both pieces.

        Ties go to the leftmost merge.
        """
        if right in self._barriers:
            return True
        right_history = self._history(right)
        if right_history[-1][1] != self._model.surfaces[right]:
            return False
        if left in self._barriers:
            return True
        left_history, i, j = self._history(left), 0, 0
        while True:
            (left_score, _, tail), (right_score, head, _) = (
                left_history[i],
                right_history[j],
            )
            boundary_score = self._model.merge_score(tail + head)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)

    def _history(self, piece: int) -> list[tuple[float, bytes, bytes]]:
        """Return the next merge score and the first and last symbols at each stage of merging."""
        if piece not in self._histories:
            symbols = [char.encode() for char in self._model.surfaces[piece].decode()]
            stages = self._histories[piece] = []
            while not stages or stages[-1][0] > -math.inf:
                scores = [self._model.merge_score(a + b) for a, b in pairwise(symbols)]
                scores.append(-math.inf)
                stages.append((max(scores), symbols[0], symbols[-1]))
                merge_index = scores.index(max(scores))
                symbols[merge_index : merge_index + 2] = [
                    b"".join(symbols[merge_index : merge_index + 2])
                ]
        return self._histories[piece]
