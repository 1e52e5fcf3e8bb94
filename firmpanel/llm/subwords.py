"""Hashed word and character n-gram features for the quality classifier."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from firmpanel.llm.arrays import (
    to_code_points,
    offsets_to_parent_indices,
    mark_run_starts,
)
from firmpanel.llm.words import split_words, ngram_hashes, ngram_starts

# Odd multipliers for hashing n-grams: two of the 32-bit primes of xxHash.
_STEP = np.uint32(2654435761)
_FINISH = np.uint32(2246822519)
_SPACE = np.uint32(ord(" "))
# Bits kept from a word n-gram's hash, leaving the rest of an int64 for the text index.
_GRAM_BITS = 44


@dataclass(frozen=True)
class SubwordConfig:
    """N-gram sizes and bucket count for feature hashing.

    Words are split on ASCII whitespace and keep their case and punctuation, which are strong
    quality signals. A character n-gram stays within one word and may include either word boundary.

    Each repeat of a word n-gram within a text also emits a marker feature with its own bucket.
    Without it, averaged features could not distinguish repetitive text from its first few lines.
    """

    bucket_bits: int = 18
    max_words: int = 2
    min_chars: int = 3
    max_chars: int = 5

    def __post_init__(self) -> None:
        if not (
            8 <= self.bucket_bits <= 24
            and 1 <= self.max_words <= 8
            and self.min_chars >= 3
        ):
            raise ValueError(
                "use 8 to 24 bucket bits, 1 to 8 words, and 3 or more characters"
            )

    def buckets(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the bucket ids and per-text offsets for each n-gram type and length."""
        yield from self._word_grams(texts)
        yield from self._character_grams(texts)

    def bags(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct bucket ids and their relative frequencies."""
        keys = [
            offsets_to_parent_indices(bounds) << self.bucket_bits | ids
            for ids, bounds in self.buckets(texts)
        ]
        keys = np.sort(np.concatenate(keys))
        run_starts = np.flatnonzero(mark_run_starts(keys))
        text_indices, buckets = np.divmod(keys[run_starts], 1 << self.bucket_bits)
        counts = np.diff(run_starts, append=len(keys)).astype(np.float32)
        bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        for text_slice in map(slice, bounds, bounds[1:]):
            yield buckets[text_slice], counts[text_slice] / max(
                counts[text_slice].sum(), 1
            )

    def _word_grams(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        words = split_words(texts)
        hashes = words.hashes()
        for width in range(1, self.max_words + 1):
            starts = ngram_starts(words.bounds, width)
            ngrams = (ngram_hashes(hashes, width)[starts] >> 64 - _GRAM_BITS).view(
                np.int64
            )
            bounds = np.searchsorted(starts, words.bounds)
            yield ngrams >> _GRAM_BITS - self.bucket_bits, bounds
            sorted_keys = np.sort(
                offsets_to_parent_indices(bounds) << _GRAM_BITS | ngrams
            )
            repeats = np.flatnonzero(~mark_run_starts(sorted_keys))
            yield np.full(len(repeats), width), np.searchsorted(repeats, bounds)

    def _character_grams(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        codes, bounds = to_code_points(texts)
        codes = np.insert(codes, bounds, _SPACE)
        codes[(codes >= ord("\t")) & (codes <= ord("\r"))] = _SPACE
        bounds = bounds + np.arange(len(bounds))
        hashes = codes[:-1] * _STEP + codes[1:]
        within_word = np.ones(len(hashes), bool)
        for width in range(3, self.max_chars + 1):
            hashes = (hashes[:-1] ^ hashes[:-1] >> np.uint32(15)) * _STEP + codes[
                width - 1 :
            ]
            within_word = within_word[:-1] & (codes[width - 2 : -1] != _SPACE)
            if width >= self.min_chars:
                starts = np.flatnonzero(within_word)
                buckets = hashes[starts] * _FINISH >> np.uint32(32 - self.bucket_bits)
                yield buckets.view(np.int32), np.searchsorted(starts, bounds)
