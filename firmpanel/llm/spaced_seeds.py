"""Spaced seeds: hashes of text spans that tolerate some word substitutions.

A *seed* is the hash of the words selected by a mask; the words in between are ignored. Each seed
also stores four hash bits per context word in ``around``. These reject most spurious matches in
the join condition, so a phrase that is common on both sides does not cause a row explosion.

A Bloom filter of bounded size drops nearly all unmatched seeds before the join. It has no false
negatives, so overfilling it affects performance but not results.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmpanel.llm.arrays import GOLDEN_GAMMA, to_list_array, split_batches
from firmpanel.llm.words import NON_PUNCTUATION_MASK, split_words
from firmpanel.schemas import build_schema

# The Bloom filter uses 64-bit cells: four per seed, capped at 64 MiB. A seed sets one bit in its
# cell for each of these 6-bit fields of its hash.
_CELLS_PER_SEED = 4
_MAX_CELLS = 1 << 23
_BIT_FIELDS = (34, 40, 46, 52, 58)

_BITS_PER_WORD = 4
_SEED = "struct<seed: long, start: long, end: long, around: array<long>>"
_ADDED = f"words array<long>, seeds array<{_SEED}>"
_OTHER_PUNCTUATION = r"[^\x00-\x7F\pL\pM\pN]"
# Matches one character from a script that is written without spaces.
_UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``min_matches`` equal words in ``window`` consecutive aligned words.

    An item with fewer than ``min_matches`` words must match in full. One with fewer than
    ``min_words``, such as "Yes" or "Not at all", appears in many unrelated texts, so it must match
    the entire document. The masks are validated to detect every overlap, regardless of where its
    substitutions fall. An item shorter than every mask is hashed as a single seed.
    """

    min_matches: int = 13
    window: int = 16
    masks: Sequence[str] = ("#######", "###--#-###", "##-##--###", "###--#----###")
    min_words: int = 4

    @property
    def shortest_mask(self) -> int:
        """Length of the shortest mask, in words."""
        return min(map(len, self.masks))

    def __post_init__(self) -> None:
        if not 0 < self.min_matches <= self.window <= 32:
            raise ValueError("the window must hold min_matches words, and at most 32")
        if self.min_words > self.shortest_mask:
            raise ValueError(
                "an item that a mask fits into is always searched for within texts"
            )
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(
            range(self.window), self.window - self.min_matches
        ):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"the masks miss an overlap with substitutions at {mismatches}"
                )


class SeedFilter(NamedTuple):
    """Prefilter for document seeds: the Bloom filter ``cells`` and the lengths of short items."""

    cells: Broadcast
    short_lengths: Sequence[int]


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, char in enumerate(mask) if char == "#"]


def with_seeds(
    texts: DataFrame, rule: OverlapRule, seed_filter: SeedFilter | None = None
) -> DataFrame:
    """Replace the ``text`` column of items or documents with hashed ``words`` and ``seeds``.

    For documents, pass ``seed_filter`` to keep only matching seeds and drop rows that have none.
    """

    def add_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, max_bytes=1 << 19):
            normalized = pc.replace_substring_regex(
                batch["text"], _OTHER_PUNCTUATION, " "
            )
            normalized = pc.replace_substring_regex(normalized, _UNSPACED, r" \0 ")
            words = split_words(pc.utf8_lower(normalized), NON_PUNCTUATION_MASK)
            hashes = words.hashes()
            seeds = _compute_seeds(hashes, words.bounds, rule, seed_filter)
            result = (
                batch.drop_columns("text")
                .append_column(
                    "words", to_list_array(hashes.view(np.int64), words.bounds)
                )
                .append_column("seeds", seeds)
            )
            yield (
                result.filter(pc.greater(seeds.value_lengths(), 0))
                if seed_filter
                else result
            )

    schema = build_schema(texts.drop("text").schema, StructType.fromDDL(_ADDED))
    return texts.mapInArrow(add_seeds, schema)


def match_upper_bound(around: Column, other: Column) -> Column:
    """Return an upper bound on the matching words in any window that contains a seed match."""
    equal_bits = (
        F.bitwise_not(around[bit].bitwiseXOR(other[bit]))
        for bit in range(1, _BITS_PER_WORD + 1)
    )
    both_present = around[0].bitwiseAND(other[0])
    return F.bit_count(
        reduce(lambda acc, bits: acc.bitwiseAND(bits), equal_bits, both_present)
    )


def build_bloom_filter(seeds: DataFrame) -> Broadcast:
    """Build a Bloom filter over the ``seed`` column and broadcast its cells."""
    n_cells = min(1 << (_CELLS_PER_SEED * seeds.count()).bit_length(), _MAX_CELLS)
    bits_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in _BIT_FIELDS
    )
    nonzero_cells = seeds.groupBy(F.col("seed").bitwiseAND(n_cells - 1)).agg(
        F.bit_or(F.expr(bits_sql))
    )
    indices, values = (column.to_numpy() for column in nonzero_cells.toArrow().columns)
    cells = np.zeros(n_cells, np.uint64)
    cells[indices] = values.view(np.uint64)
    return seeds.sparkSession.sparkContext.broadcast(cells)


def _probe_bloom_filter(seeds: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return the positions of the seeds that may be in the Bloom filter."""
    seed_cells = cells[seeds.view(np.int64) & len(cells) - 1]
    positions = np.flatnonzero(seed_cells)
    for shift in _BIT_FIELDS:
        positions = positions[
            seed_cells[positions] >> (seeds[positions] >> shift & 63) & 1 == 1
        ]
    return positions


def _compute_seeds(
    hashes: np.ndarray,
    bounds: np.ndarray,
    rule: OverlapRule,
    seed_filter: SeedFilter | None,
) -> pa.ListArray:
    chunks = []
    short_lengths = (
        seed_filter.short_lengths if seed_filter else range(1, rule.shortest_mask)
    )
    for mask in [*rule.masks, *("#" * length for length in short_lengths)]:
        mask_bits = sum(1 << offset for offset in _mask_offsets(mask))
        seeds = np.full(max(len(hashes) - len(mask) + 1, 0), mask_bits, np.uint64)
        for offset in _mask_offsets(mask):
            seeds *= GOLDEN_GAMMA
            seeds += hashes[offset : offset + len(seeds)]
        starts = (
            _probe_bloom_filter(seeds, seed_filter.cells.value)
            if seed_filter
            else np.arange(len(seeds))
        )
        text_indices = np.searchsorted(bounds, starts, "right") - 1
        ends = starts + len(mask)
        if len(mask) < (rule.min_words if seed_filter else rule.shortest_mask):
            valid = (starts == bounds[text_indices]) & (
                ends == bounds[text_indices + 1]
            )
        else:
            valid = ends <= bounds[text_indices + 1]
        chunks.append(
            [
                text_indices[valid],
                seeds[starts[valid]].view(np.int64),
                starts[valid],
                ends[valid],
            ]
        )
    columns = np.concatenate(chunks, axis=1)
    text_indices, seeds, starts, ends = columns[
        :, np.argsort(columns[0], kind="stable")
    ]
    text_starts = bounds[text_indices]
    context = _compute_context_bitmaps(
        hashes, starts, text_starts, bounds[text_indices + 1], rule
    )
    fields = {
        "seed": seeds,
        "start": starts - text_starts,
        "end": ends - text_starts,
        "around": context,
    }
    seed_structs = pa.record_batch(fields).to_struct_array()
    return to_list_array(
        seed_structs, np.searchsorted(text_indices, np.arange(len(bounds)))
    )


def _compute_context_bitmaps(
    hashes: np.ndarray,
    starts: np.ndarray,
    text_starts: np.ndarray,
    text_ends: np.ndarray,
    rule: OverlapRule,
) -> pa.ListArray:
    """Return bitmaps with one bit per position near each seed. The first marks the positions that
    hold a word, and each of the rest stores one low-order bit of those words' hashes.
    """
    planes = np.zeros((_BITS_PER_WORD + 1, len(starts)), np.int64)
    for offset in range(rule.shortest_mask - rule.window, rule.window):
        positions = starts + offset
        present = (text_starts <= positions) & (positions < text_ends)
        bits = hashes.view(np.int64).take(positions, mode="clip") << 1 | present
        planes = planes << 1 | bits >> np.arange(len(planes))[:, None] & 1
    return to_list_array(planes.T.ravel(), np.arange(len(starts) + 1) * len(planes))
