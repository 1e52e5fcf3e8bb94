"""Minimal finite-state acceptors for word lists, and their composition with a one-edit transducer.

One acceptor stores many lists, each with its own initial state. Operations on states and paths are
vectorized one level at a time, so Python loops over character positions rather than words.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa

from firmpanel.llm.arrays import (
    lengths_to_offsets,
    to_code_points,
    expand_ranges,
    offsets_to_parent_indices,
    mark_run_starts,
)

# Symbols are code points plus one, which reserves zero for an end-of-word marker that sorts first.
_END_SYMBOL = 0
_N_SYMBOLS = 0x110001

# Field indices of a path through the composed automaton. Each side stores an acceptor state,
# followed by the index of the first word still reachable on that side.
_LEFT, _RIGHT, _EDIT_POSITION = 0, 2, 4


@dataclass(frozen=True)
class Acceptor:
    """A deterministic acyclic automaton. A state with no outgoing arcs is final.

    The arcs of state ``s`` are stored from ``bounds[s]`` to ``bounds[s + 1]``, sorted by symbol.
    For each arc, ``skipped`` counts the words reachable through its state's earlier arcs. Summing
    these along a path and adding the list's ``first_words`` entry gives the accepted word's index.
    """

    initial: np.ndarray
    first_words: np.ndarray
    bounds: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray
    skipped: np.ndarray

    @cached_property
    def degrees(self) -> np.ndarray:
        """The out-degree of each state."""
        return np.diff(self.bounds)

    @cached_property
    def _keys(self) -> np.ndarray:
        return offsets_to_parent_indices(self.bounds) * _N_SYMBOLS + self.symbols

    def arcs_of(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all outgoing arcs of ``states`` as (indices into ``states``, arc indices)."""
        return expand_ranges(self.bounds[states], self.degrees[states])

    def arcs_reading(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up (state, symbol) pairs; return the indices of those with an arc, and their arcs."""
        lookup_keys = states * _N_SYMBOLS + symbols
        arcs = np.searchsorted(self._keys[:-1], lookup_keys)
        match_indices = np.flatnonzero(self._keys[arcs] == lookup_keys)
        return match_indices, arcs[match_indices]


def build_minimal_acceptor(
    words: pa.Array | pa.ChunkedArray, list_starts: np.ndarray
) -> Acceptor:
    """Build the minimal acceptor for the lists in ``words`` that begin at ``list_starts``.

    Each list must be sorted and deduplicated. States that accept the same suffixes are merged,
    including across lists, in order of height starting from the final state (Revuz, 1992).
    """
    trie, heights = _build_trie(words, list_starts)
    representatives = np.arange(len(heights))
    states_by_height = np.argsort(heights, kind="stable")
    for states in np.split(states_by_height, np.cumsum(np.bincount(heights))[:-1]):
        representatives[states] = states[
            _find_equivalent_states(trie, states, representatives)
        ]
    is_representative = representatives == np.arange(len(heights))
    new_state_ids = (np.cumsum(is_representative) - 1)[representatives]
    _, arcs = trie.arcs_of(np.flatnonzero(is_representative))
    return Acceptor(
        new_state_ids[trie.initial],
        list_starts,
        lengths_to_offsets(trie.degrees[is_representative]),
        trie.symbols[arcs],
        new_state_ids[trie.targets[arcs]],
        trie.skipped[arcs],
    )


def find_one_edit_pairs(acceptor: Acceptor) -> np.ndarray:
    """Find word pairs at edit distance one within each list, as (left, right, edit position).

    This composes the acceptor, a one-edit transducer and the acceptor again. The transducer copies
    a prefix, makes one edit, and copies the rest. The edit either substitutes a greater symbol or
    deletes a symbol that differs from the next. Two words that are one insertion, deletion or
    substitution apart therefore have exactly one path, on which the right word is no longer than
    the left and the edit is at their first difference. Only reachable paths are built.
    """

    def follow_arcs(
        paths: np.ndarray, side: int, path_indices: np.ndarray, arcs: np.ndarray
    ) -> np.ndarray:
        paths = paths.take(path_indices, axis=1)
        paths[side] = acceptor.targets[arcs]
        paths[side + 1] += acceptor.skipped[arcs]
        return paths

    def copy_symbol(
        paths: np.ndarray, excluded_symbols: np.ndarray | None = None
    ) -> np.ndarray:
        path_indices, arcs = acceptor.arcs_of(paths[_LEFT])
        match_indices, right_arcs = acceptor.arcs_reading(
            paths[_RIGHT][path_indices], acceptor.symbols[arcs]
        )
        if excluded_symbols is not None:
            is_allowed = (
                acceptor.symbols[right_arcs]
                != excluded_symbols[path_indices[match_indices]]
            )
            match_indices = match_indices[is_allowed]
            right_arcs = right_arcs[is_allowed]
        paths = follow_arcs(
            paths, _LEFT, path_indices[match_indices], arcs[match_indices]
        )
        return follow_arcs(paths, _RIGHT, np.arange(len(match_indices)), right_arcs)

    def substitute_symbol(paths: np.ndarray, left_symbols: np.ndarray) -> np.ndarray:
        path_indices, arcs = acceptor.arcs_of(paths[_RIGHT])
        is_greater = acceptor.symbols[arcs] > left_symbols[path_indices]
        return follow_arcs(paths, _RIGHT, path_indices[is_greater], arcs[is_greater])

    start = [acceptor.initial, acceptor.first_words]
    unedited = np.array([*start, *start, np.zeros_like(acceptor.initial)])
    edited, accepted = unedited[:, :0], []
    while unedited.size:
        path_indices, arcs = acceptor.arcs_of(unedited[_LEFT])
        left_advanced = follow_arcs(unedited, _LEFT, path_indices, arcs)
        consumed = acceptor.symbols[arcs]
        edited = np.hstack(
            [
                copy_symbol(edited),
                substitute_symbol(left_advanced, consumed),
                copy_symbol(left_advanced, consumed),
            ]
        )
        is_final = (acceptor.degrees[edited[[_LEFT, _RIGHT]]] == 0).all(axis=0)
        accepted.append(edited[:, is_final])
        # Before the edit, both sides are in the same state and follow the same arc.
        unedited = follow_arcs(left_advanced, _RIGHT, np.arange(len(arcs)), arcs)
        unedited[_EDIT_POSITION] += 1
    return np.hstack([edited[:, :0], *accepted])[
        [_LEFT + 1, _RIGHT + 1, _EDIT_POSITION]
    ]


def _build_trie(
    words: pa.Array | pa.ChunkedArray, list_starts: np.ndarray
) -> tuple[Acceptor, np.ndarray]:
    """Return the trie of the word lists and each state's height (longest path to a final state)."""
    code_points, offsets = to_code_points(words)
    word_symbols = np.insert(code_points.astype(np.int64) + 1, offsets[1:], _END_SYMBOL)
    lengths = np.diff(offsets) + 1
    starts = offsets[:-1] + np.arange(len(words))
    active_words = np.arange(len(words))
    states = offsets_to_parent_indices(np.append(list_starts, len(words)))
    n_states, levels = len(list_starts), []
    for depth in count():
        is_active = lengths[active_words] > depth
        active_words = active_words[is_active]
        states = states[is_active]
        if not len(active_words):
            break
        level_symbols = word_symbols[starts[active_words] + depth]
        is_new_arc = mark_run_starts(states, level_symbols)
        run_starts = np.flatnonzero(is_new_arc)
        heights = np.maximum.reduceat(lengths[active_words], run_starts) - depth - 1
        levels.append(
            [
                states[run_starts],
                level_symbols[run_starts],
                active_words[run_starts],
                heights,
            ]
        )
        states = n_states + np.cumsum(is_new_arc) - 1
        n_states = n_states + len(run_starts)
    sources, symbols, arc_first_words, heights = np.concatenate(levels, axis=1)
    trie = Acceptor(
        initial=np.arange(len(list_starts)),
        first_words=list_starts,
        bounds=lengths_to_offsets(np.bincount(sources, minlength=n_states)),
        symbols=symbols,
        targets=np.arange(len(list_starts), n_states),
        skipped=arc_first_words - np.append(list_starts, arc_first_words)[sources],
    )
    return trie, np.append(np.maximum.reduceat(lengths, list_starts), heights)


def _find_equivalent_states(
    trie: Acceptor, states: np.ndarray, representatives: np.ndarray
) -> np.ndarray:
    """Map each of ``states`` to the index of the first with the same arcs after merging targets."""
    _, arcs = trie.arcs_of(states)
    arc_keys = representatives[trie.targets[arcs]] * _N_SYMBOLS + trie.symbols[arcs]
    unique_keys, key_ids = np.unique(arc_keys, return_inverse=True)
    degrees = trie.degrees[states]
    arc_offsets = lengths_to_offsets(degrees)
    classes = np.zeros(len(states), np.int64)
    n_classes = 1
    active_indices = np.arange(len(states))
    for arc_position in range(degrees.max()):
        active_indices = active_indices[degrees[active_indices] > arc_position]
        signatures = (
            classes[active_indices] * len(unique_keys)
            + key_ids[arc_offsets[active_indices] + arc_position]
        )
        unique_signatures, signature_ids = np.unique(signatures, return_inverse=True)
        classes[active_indices], n_classes = n_classes + signature_ids, n_classes + len(
            unique_signatures
        )
    first_index_by_class = np.full(n_classes, len(states))
    np.minimum.at(first_index_by_class, classes, np.arange(len(states)))
    return first_index_by_class[classes]
