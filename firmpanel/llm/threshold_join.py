"""Exact inner-product search within one tile, based on L2AP (Anastasiu and Karypis, 2014).

Anchors are stored in an inverted index. Each anchor omits the longest suffix of dimensions that
could not reach its threshold even against the row with the largest norm. Rows accumulate partial
scores over the postings. The product of the two suffix norms is an upper bound on the omitted
contribution, and only pairs not pruned by this bound are scored exactly, in integer arithmetic.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from firmpanel.llm.arrays import lengths_to_offsets, expand_ranges

# Dimensions are indexed or omitted in slabs of this size, so that postings are small matrices.
_SLAB_SIZE = 4
# How far each join pass lowers a window's threshold, as a fraction of the window's score range.
_SEARCH_DEPTHS = (0.25, 0.5, 0.65, 0.8, 1.0)
# Maximum number of accumulators, or vector components being multiplied, held in memory at once.
_MAX_VALUES_PER_BATCH = 1 << 19
# Bounds are computed in floating point, so widen them by this fraction of the maximum score.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Vectors:
    """Integer vectors with their suffix norms, precomputed at each slab boundary."""

    exact: np.ndarray
    values: np.ndarray
    remaining: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> "Vectors":
        """Build from the rows of ``matrix``. Pruning works best with high-magnitude dimensions first."""
        exact = np.pad(matrix, [(0, 0), (0, -matrix.shape[1] % _SLAB_SIZE)])
        exact = np.ascontiguousarray(exact)
        values = exact.astype(float)
        squared_norms = (
            np.square(values)
            .reshape(len(exact), exact.shape[1] // _SLAB_SIZE, _SLAB_SIZE)
            .sum(axis=2)
        )
        reverse_cumsum = np.cumsum(
            np.pad(squared_norms.T, [(0, 1), (0, 0)])[::-1], axis=0
        )
        return cls(exact, values, np.ascontiguousarray(np.sqrt(reverse_cumsum[::-1])))

    def __len__(self) -> int:
        return len(self.exact)

    def __getitem__(self, indices: np.ndarray) -> "Vectors":
        return Vectors(
            self.exact[indices], self.values[indices], self.remaining[:, indices]
        )

    @property
    def norms(self) -> np.ndarray:
        """The L2 norm of each vector."""
        return self.remaining[0]


class ScoreWindows(NamedTuple):
    """Inclusive score ranges, sorted by the ``anchor`` that each belongs to."""

    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray


class LabelConstraint(NamedTuple):
    """Anchor and row labels, and whether a pair's labels must match (``same``) or differ."""

    of_anchors: np.ndarray
    of_rows: np.ndarray
    same: bool


def find_top_k_in_windows(
    anchors: Vectors,
    rows: Vectors,
    constraint: LabelConstraint,
    windows: ScoreWindows,
    k: int,
) -> np.ndarray:
    """Return the ``k`` highest-scoring rows within each window, as (windows, rows, scores).

    Ties are broken by lowest row index. Each join pass lowers the thresholds for anchors that
    still have a window with too few rows. The last pass uses the windows' lower bounds.
    """
    max_scores = (
        anchors.norms[windows.anchor] * rows.norms.max() * (1 + _ROUNDING_TOLERANCE)
    )
    spans = np.maximum(np.minimum(windows.high, max_scores) - windows.low, 0)
    is_pending = (windows.low <= windows.high) & (windows.low <= max_scores)
    results = [np.empty((3, 0), np.int64)]
    for depth in _SEARCH_DEPTHS:
        thresholds = windows.low + ((1 - depth) * spans).astype(np.int64)
        pending_idx = np.flatnonzero(is_pending)
        search_windows = ScoreWindows(
            windows.anchor[pending_idx],
            thresholds[pending_idx],
            windows.high[pending_idx],
        )
        for matches in _iter_window_matches(anchors, rows, constraint, search_windows):
            window_idx, row_idx, scores = matches[
                :, np.lexsort((matches[1], -matches[2], matches[0]))
            ]
            starts, ends = (
                np.searchsorted(window_idx, window_idx, side)
                for side in ("left", "right")
            )
            is_final = (ends - starts >= k) | (depth == 1)
            is_top_k = is_final & (np.arange(len(window_idx)) < starts + k)
            results.append(
                [pending_idx[window_idx[is_top_k]], row_idx[is_top_k], scores[is_top_k]]
            )
            is_pending[pending_idx[window_idx[is_top_k]]] = False
    return np.concatenate(results, axis=1)


def find_candidate_pairs(
    anchors: Vectors, thresholds: np.ndarray, rows: Vectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return (anchor, row) indices that may reach the anchor's threshold, with no false negatives."""
    max_row_norm = rows.norms.max()
    relaxed_thresholds = thresholds - _ROUNDING_TOLERANCE * anchors.norms * max_row_norm
    n_indexed = (anchors.remaining[:-1] * max_row_norm >= relaxed_thresholds).sum(
        axis=0
    )
    # Sort so that the postings of every dimension form a prefix of the anchors.
    order = np.argsort(-n_indexed, kind="stable")
    n_indexed = n_indexed[order]
    accumulators = np.zeros((len(anchors), len(rows)))
    slab_bounds = np.union1d(n_indexed, [0])
    for start, end in zip(slab_bounds, slab_bounds[1:]):
        dimensions = slice(start * _SLAB_SIZE, end * _SLAB_SIZE)
        postings = anchors.values[order[n_indexed >= end], dimensions]
        accumulators[: len(postings)] += postings @ rows.values[:, dimensions].T
    accumulators += (
        anchors.remaining[n_indexed, order][:, None] * rows.remaining[n_indexed]
    )
    anchor_idx, row_idx = np.divmod(
        np.flatnonzero(accumulators >= relaxed_thresholds[order, None]), len(rows)
    )
    return order[anchor_idx], row_idx


def _iter_window_matches(
    anchors: Vectors, rows: Vectors, constraint: LabelConstraint, windows: ScoreWindows
) -> Iterator[np.ndarray]:
    """Yield all (windows, rows, scores) with the score inside the window, in batches of anchors."""
    anchor_ids, n_windows = np.unique(windows.anchor, return_counts=True)
    window_starts = lengths_to_offsets(n_windows)[:-1]
    thresholds = np.minimum.reduceat(windows.low, window_starts)
    for anchor_batch in _batch_slices(len(anchor_ids), len(rows)):
        anchor_idx, row_idx = find_candidate_pairs(
            anchors[anchor_ids[anchor_batch]], thresholds[anchor_batch], rows
        )
        anchor_idx += anchor_batch.start
        is_allowed = (
            constraint.of_anchors[anchor_ids[anchor_idx]] == constraint.of_rows[row_idx]
        ) == constraint.same
        anchor_idx = anchor_idx[is_allowed]
        row_idx = row_idx[is_allowed]
        scores = np.empty(len(row_idx), np.int64)
        for pair_batch in _batch_slices(len(row_idx), rows.exact.shape[1]):
            operands = (
                anchors.exact[anchor_ids[anchor_idx[pair_batch]]],
                rows.exact[row_idx[pair_batch]],
            )
            scores[pair_batch] = np.einsum("ij,ij->i", *operands)
        pair_idx, window_idx = expand_ranges(
            window_starts[anchor_idx],
            n_windows[anchor_idx] * (scores >= thresholds[anchor_idx]),
        )
        in_window = (windows.low[window_idx] <= scores[pair_idx]) & (
            scores[pair_idx] <= windows.high[window_idx]
        )
        yield np.array(
            [
                window_idx[in_window],
                row_idx[pair_idx[in_window]],
                scores[pair_idx[in_window]],
            ]
        )


def _batch_slices(n_items: int, values_per_item: int) -> Iterator[slice]:
    batch_size = _MAX_VALUES_PER_BATCH // (values_per_item + 1) + 1
    return (slice(start, start + batch_size) for start in range(0, n_items, batch_size))
