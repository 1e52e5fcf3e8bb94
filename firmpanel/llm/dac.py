"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for a sequence of token ids.

Ids are first replaced by their rank in the sequence's *alphabet*, most frequent first. The first
level stores the low byte of every rank. Each subsequent level stores four more bits, only for the
ranks that need them. A level's bitmap holds the continuation bits, and the number of set bits
before a position is that value's index in the next level. A directory of those counts makes the
lookup constant-time, so any token can be read without decoding its neighbours.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from firmpanel.llm.arrays import lengths_to_offsets

# Number of 64-bit bitmap words per rank directory entry.
_WORDS_PER_ENTRY = 8


@dataclass(frozen=True)
class _Level:
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    @classmethod
    def of(cls, chunks: np.ndarray, has_next: np.ndarray) -> "_Level":
        bits = np.packbits(has_next, bitorder="little")
        bitmap = np.pad(bits, (0, -len(bits) % (8 * _WORDS_PER_ENTRY))).view("<u8")
        popcounts = np.bitwise_count(bitmap).reshape(-1, _WORDS_PER_ENTRY).sum(axis=1)
        return cls(chunks, bitmap, lengths_to_offsets(popcounts).astype("<u4"))

    def goes_on(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.bitmap[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        entries, word_offsets = np.divmod(positions >> 6, _WORDS_PER_ENTRY)
        word_popcounts = np.bitwise_count(
            self.bitmap.reshape(-1, _WORDS_PER_ENTRY)[entries]
        )
        is_preceding = np.arange(_WORDS_PER_ENTRY) < word_offsets[:, None]
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        partial_popcounts = np.bitwise_count(self.bitmap[positions >> 6] & low_mask)
        return (
            self.directory[entries]
            + (word_popcounts * is_preceding).sum(axis=1, dtype=np.int64)
            + partial_popcounts
        )

    def nibbles(self, positions: np.ndarray) -> np.ndarray:
        return (self.chunks[positions >> 1] >> 4 * (positions & 1) & 15).astype(
            np.uint32
        )


@dataclass(frozen=True)
class DirectCodes:
    """An encoded sequence. Index it with an array of positions, or :meth:`decode` all of it."""

    alphabet: np.ndarray
    levels: Sequence[_Level]

    @classmethod
    def encode(cls, ids: np.ndarray) -> "DirectCodes":
        counts = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
        np.add.at(counts, ids, 1)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        rank_by_id = np.zeros(len(counts), np.uint32)
        rank_by_id[alphabet] = np.arange(len(alphabet))
        remaining = rank_by_id[ids]
        has_next = remaining > 255
        levels = [_Level.of(remaining.astype(np.uint8), has_next)]
        remaining = remaining[has_next] >> 8
        while len(remaining):
            has_next = remaining > 15
            nibbles = np.pad(remaining.astype(np.uint8) & 15, (0, len(remaining) % 2))
            levels.append(_Level.of(nibbles[::2] | nibbles[1::2] << 4, has_next))
            remaining = remaining[has_next] >> 4
        return cls(alphabet.astype("<u4"), levels)

    @classmethod
    def from_sections(cls, sections: Sequence[np.ndarray]) -> "DirectCodes":
        """Create a zero-copy view over the bytes from :meth:`sections`, without reading them."""
        levels = [
            _Level(chunks, bitmap.view("<u8"), directory.view("<u4"))
            for chunks, bitmap, directory in zip(
                sections[1::3], sections[2::3], sections[3::3]
            )
        ]
        return cls(sections[0].view("<u4"), levels)

    def sections(self) -> list[np.ndarray]:
        """Return the arrays to serialize: the alphabet, then each level's chunks, bitmap and directory."""
        level_arrays = [
            (level.chunks, level.bitmap, level.directory) for level in self.levels
        ]
        return [self.alphabet, *(array for arrays in level_arrays for array in arrays)]

    def __len__(self) -> int:
        return len(self.levels[0].chunks)

    def __getitem__(self, positions: Sequence[int] | np.ndarray) -> np.ndarray:
        positions = np.asarray(positions, np.int64)
        if ((positions < 0) | (positions >= len(self))).any():
            raise IndexError("token position out of range")
        ranks = self.levels[0].chunks[positions].astype(np.uint32)
        pending = np.arange(len(positions))
        for depth, (prev_level, level) in enumerate(zip(self.levels, self.levels[1:])):
            has_next = prev_level.goes_on(positions)
            pending = pending[has_next]
            positions = prev_level.rank(positions[has_next])
            ranks[pending] |= level.nibbles(positions) << 8 + 4 * depth
        return self.alphabet[ranks]

    def decode(self) -> np.ndarray:
        """Decode all ids in a single pass over each level."""
        ranks = self.levels[0].chunks.astype(np.uint32)
        pending = None
        for depth, (prev_level, level) in enumerate(zip(self.levels, self.levels[1:])):
            bits = np.unpackbits(prev_level.bitmap.view(np.uint8), bitorder="little")
            set_positions = np.flatnonzero(bits.view(bool))
            pending = set_positions if pending is None else pending[set_positions]
            ranks[pending] |= (
                level.nibbles(np.arange(len(set_positions))) << 8 + 4 * depth
            )
        return self.alphabet[ranks]
