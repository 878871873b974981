"""The scaled forward-backward algorithm for hidden Markov models (Rabiner, 1989).

The recursions are vectorized across sequences, with one matrix product per time step.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from causebridge.llm.batches import lengths_to_offsets

# Start with a high self-transition probability so that states learn to represent types of text.
_INITIAL_SELF_TRANSITION_PROB = 0.95


class HmmTables(NamedTuple):
    """Probabilities or expected counts, indexed by [state], [state, next] and [symbol, state]."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray


def initialize_model(unigram: np.ndarray, num_states: int, seed: int) -> HmmTables:
    """Initialize an HMM with sticky transitions and randomly perturbed ``unigram`` emissions."""
    emission = unigram[:, None] * np.random.default_rng(seed).lognormal(
        size=(len(unigram), num_states)
    )
    transition = (
        _INITIAL_SELF_TRANSITION_PROB * np.eye(num_states)
        + (1 - _INITIAL_SELF_TRANSITION_PROB) / num_states
    )
    return HmmTables(
        np.full(num_states, 1 / num_states), transition, emission / emission.sum(axis=0)
    )


def reestimate_model(counts: HmmTables, unigram: np.ndarray) -> HmmTables:
    """Run the Baum-Welch M-step; emissions get one pseudocount per symbol, weighted by unigram."""
    start = counts.start + 1
    transition = counts.transition + 1
    emission = counts.emission + len(unigram) * unigram[:, None]
    return HmmTables(
        start / start.sum(),
        transition / transition.sum(axis=1, keepdims=True),
        emission / emission.sum(axis=0),
    )


def log10_likelihoods(
    model: HmmTables, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute exact log10 likelihoods of non-empty sequences, storing one state vector for each."""
    order, step_offsets = _time_major_order(offsets)
    scales = np.empty(len(symbols))
    for (start, stop), (_, scale) in zip(
        pairwise(step_offsets), _forward(model, symbols[order], step_offsets)
    ):
        scales[order[start:stop]] = scale
    return np.add.reduceat(np.log10(scales), offsets[:-1])


def expected_counts(
    model: HmmTables, symbols: np.ndarray, offsets: np.ndarray
) -> HmmTables:
    """Run the Baum-Welch E-step over non-empty sequences."""
    order, step_offsets = _time_major_order(offsets)
    symbols, steps = symbols[order], list(pairwise(step_offsets))
    forward = list(_forward(model, symbols, step_offsets))
    occupancy = np.empty((len(model.start), len(symbols)))
    transitions = np.zeros_like(model.transition)
    weighted_beta = np.empty((0, len(model.start)))
    for (start, stop), (alpha, scale) in zip(reversed(steps), reversed(forward)):
        num_continuing = len(weighted_beta)
        beta = np.ones_like(alpha)
        beta[:num_continuing] = weighted_beta @ model.transition.T
        transitions += alpha[:num_continuing].T @ weighted_beta
        occupancy[:, start:stop] = (alpha * beta).T
        weighted_beta = (
            beta * model.emission.take(symbols[start:stop], axis=0) / scale[:, None]
        )
    emissions = [
        np.bincount(symbols, weights, len(model.emission)) for weights in occupancy
    ]
    start_counts = occupancy[:, : step_offsets[1]].sum(axis=1)
    return HmmTables(
        start_counts, transitions * model.transition, np.stack(emissions, axis=1)
    )


def _time_major_order(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return indices sorted by time step, then longest sequence first, and each step's offset."""
    lengths = np.diff(offsets)
    active_counts = len(lengths) - np.bincount(lengths).cumsum()[:-1]
    step_offsets = lengths_to_offsets(active_counts)
    time_steps = np.repeat(np.arange(len(active_counts)), active_counts)
    starts = offsets[np.argsort(-lengths, kind="stable")]
    return (
        starts[np.arange(step_offsets[-1]) - step_offsets[time_steps]] + time_steps,
        step_offsets,
    )


def _forward(
    model: HmmTables, symbols: np.ndarray, step_offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each step's state distributions and symbol probabilities given preceding symbols."""
    prior = model.start[None, :]
    ones = np.ones(len(model.start))
    for start, stop in pairwise(step_offsets):
        alpha = prior[: stop - start] * model.emission.take(symbols[start:stop], axis=0)
        scale = alpha @ ones
        alpha /= scale[:, None]
        yield alpha, scale
        prior = alpha @ model.transition
