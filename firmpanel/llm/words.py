"""Vectorized word splitting and hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from firmpanel.llm.arrays import chain, flatten_bytes, mix64

# Lookup tables marking which byte values can be part of a word.
NON_WHITESPACE_MASK = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
NON_PUNCTUATION_MASK = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


@dataclass(frozen=True)
class WordSpans:
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and ``bounds`` holds each text's word offsets."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of every word, computed eight bytes at a time."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64((lengths + (seed << 32)).view(np.uint64))
        pending_idx = np.arange(len(lengths))
        for offset in range(0, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending_idx] - offset
            chunk = (
                uint64_view[self.starts[pending_idx] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending_idx] = mix64(hashes[pending_idx] ^ chunk)
            pending_idx = pending_idx[remaining_bytes > 8]
        for word_idx in pending_idx:
            word = self.data[self.starts[word_idx] : self.ends[word_idx]]
            hashes[word_idx] = xxhash.xxh3_64_intdigest(word, seed)
        return hashes


def split_words(
    texts: pa.Array | pa.ChunkedArray, word_byte_mask: bytes = NON_WHITESPACE_MASK
) -> WordSpans:
    """Split ``texts``, which must be non-null, into maximal runs of bytes set in ``word_byte_mask``."""
    content, text_offsets = flatten_bytes(texts)
    # Terminate each text with a space, and pad so the last word can be read eight bytes at a time.
    data = np.insert(content, text_offsets[1:], ord(" ")).tobytes() + b" " * 8
    in_word = np.frombuffer(data.translate(word_byte_mask), bool)
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    word_offsets = np.searchsorted(starts, text_offsets + np.arange(len(text_offsets)))
    return WordSpans(data, starts, ends, word_offsets)


def ngram_starts(word_offsets: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the index of the first word of every n-gram that fits within a single text."""
    text_ends = np.repeat(word_offsets[1:], np.diff(word_offsets))
    return np.flatnonzero(
        np.arange(ngram_size, ngram_size + len(text_ends)) <= text_ends
    )


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Combine word ``hashes`` into an n-gram hash at each position, in ``log2(ngram_size)`` passes."""
    current_size = 1
    while current_size < ngram_size:
        shift = min(current_size, ngram_size - current_size)
        hashes = chain(hashes[:-shift], hashes[shift:])
        current_size += shift
    return hashes
