"""ProbMinHash (Ertl, 2020): signatures whose collision probability is weighted set similarity.

The similarity measure is the probability Jaccard index. It depends only on each set's normalized
weights, and reduces to the standard Jaccard index when all weights are equal.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from firmpanel.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    offsets_to_parent_indices,
    mark_run_starts,
    mix64,
)
from firmpanel.llm.words import split_words, ngram_hashes, ngram_starts

# A set's elements in ascending order, and their normalized weights.
WeightedSet = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class WeightedSets:
    """A batch of weighted sets, stored as flat arrays with offsets in ``bounds``."""

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def __getitem__(self, index: int) -> WeightedSet:
        set_slice = slice(self.bounds[index], self.bounds[index + 1])
        return (
            self.elements[set_slice],
            self.weights[set_slice] / self.weights[set_slice].sum(),
        )


def build_weighted_shingles(texts: pa.Array, shingle_words: int) -> WeightedSets:
    """Return each text's shingles of ``shingle_words`` lowercased words, weighted by frequency.

    A shorter text yields a single shingle, and a text without words yields none.
    """
    words = split_words(pc.utf8_lower(texts))
    n_words = np.diff(words.bounds)
    padding = np.maximum(shingle_words - n_words, 0) * (n_words > 0)
    hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    word_offsets = lengths_to_offsets(n_words + padding)
    starts = ngram_starts(word_offsets, shingle_words)
    shingles = ngram_hashes(hashes, shingle_words)[starts]
    shingle_offsets = np.searchsorted(starts, word_offsets)
    for start, end in zip(shingle_offsets, shingle_offsets[1:]):
        shingles[start:end].sort()
    run_starts = np.flatnonzero(
        mark_run_starts(shingles, offsets_to_parent_indices(shingle_offsets))
    )
    counts = np.diff(run_starts, append=len(shingles))
    return WeightedSets(
        shingles[run_starts], counts, np.searchsorted(run_starts, shingle_offsets)
    )


def compute_signatures(sets: WeightedSets, size: int) -> np.ndarray:
    """Return each set's signature: the element with the earliest arrival in each of ``size`` registers.

    Each element seeds a Poisson process with its weight as the rate, and each arrival is assigned
    to a random register. An element is pruned once its arrival time exceeds that of every register
    in its set, so ``n`` elements need about ``n + size * log(size)`` arrivals instead of ``n * size``.
    """
    n_sets = len(sets.bounds) - 1
    min_times = np.full(n_sets * size, np.inf)
    signatures = np.zeros(n_sets * size, np.uint64)
    elements = sets.elements
    rates = sets.weights
    set_indices = offsets_to_parent_indices(sets.bounds)
    last_times, n_drawn = np.zeros(len(elements)), 0
    while len(elements):
        # Draw arrivals in increasingly large batches for the few elements that remain active.
        steps = np.arange(
            n_drawn, n_drawn + n_drawn // 3 + 1, dtype=np.uint64
        ) + np.uint64(1)
        random_bits = mix64(steps[:, None] * GOLDEN_GAMMA + elements)
        uniform = ((random_bits >> np.uint64(24)).view(np.int64) + 0.5) / (1 << 40)
        times = last_times - np.cumsum(np.log(uniform), axis=0) / rates
        registers = (random_bits.view(np.int64) & 0xFFFFFF) * size >> 24
        slots = registers + set_indices * size
        np.minimum.at(min_times, slots.ravel(), times.ravel())
        min_indices = np.flatnonzero(min_times[slots] == times)
        signatures[slots.ravel()[min_indices]] = elements[min_indices % len(elements)]
        active = np.flatnonzero(
            times[-1] < min_times.reshape(n_sets, size).max(axis=1)[set_indices]
        )
        elements = elements[active]
        rates = rates[active]
        set_indices = set_indices[active]
        last_times = times[-1, active]
        n_drawn = n_drawn + len(steps)
    return signatures.reshape(n_sets, size)


def probability_jaccard(first: WeightedSet, second: WeightedSet) -> float:
    """Compute the exact index: the sum over shared ``i`` of ``1 / sum_j max(a_j / a_i, b_j / b_i)``."""
    _, first_indices, second_indices = np.intersect1d(
        first[0], second[0], True, return_indices=True
    )
    a = first[1][first_indices]
    b = second[1][second_indices]
    # When sorted by a / b, the maximum comes from b for earlier elements and from a for the rest.
    order = np.argsort(a / b)
    a, b = a[order], b[order]
    mass_a = 1 - np.cumsum(a)
    mass_b = 1 - b.sum() + np.cumsum(b)
    return float(np.sum(1 / (mass_a / a + mass_b / b)))
