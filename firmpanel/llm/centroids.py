"""Batched character n-gram vectorization and cosine similarity against sparse centroids."""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from firmpanel.llm.arrays import (
    lengths_to_offsets,
    to_code_points,
    expand_ranges,
    flat_lists,
    offsets_to_parent_indices,
)

# Odd multipliers for hashing n-grams: two of the 32-bit primes of xxHash.
_STEP = np.uint32(2654435761)
_FINISH = np.uint32(2246822519)
# Maximum number of centroid weights to expand into a dense matrix at once.
_MAX_DENSE_WEIGHTS = 1 << 20
# Round cosine similarities so that floating-point summation order cannot break ties.
_ROUNDING_DIGITS = 9


def count_ngrams(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the features present in ``texts`` and a count matrix with one row per text.

    Features are bigrams and trigrams of lowercased letters, hashed to ``bits`` bits. Each run of
    non-letters collapses to a single separator, and both ends of a text count as separators.
    """
    codes, offsets = to_code_points(pc.utf8_lower(texts))
    codes = np.insert(_build_letter_table().take(codes), offsets, 0)
    kept_indices = np.flatnonzero((codes[:-1] | codes[1:]) != 0)
    codes = np.append(codes[kept_indices], np.uint32(0))
    offsets = np.searchsorted(kept_indices, offsets + np.arange(len(offsets)))
    text_indices = offsets_to_parent_indices(offsets)
    bigrams = (codes[:-1] + np.uint32(1)) * _STEP + codes[1:]
    trigrams = (bigrams[:-1] ^ bigrams[:-1] >> np.uint32(15)) * _STEP + codes[2:]
    in_same_text = text_indices[:-1] == text_indices[1:]
    features = np.append(bigrams, trigrams[in_same_text]) * _FINISH >> np.uint32(
        32 - bits
    )
    features = features.astype(np.int64)
    columns = np.zeros(1 << bits, np.int32)
    columns[features] = 1
    vocab = np.flatnonzero(columns)
    columns[vocab] = np.arange(len(vocab))
    flat_indices = np.append(text_indices, text_indices[1:][in_same_text]) * len(
        vocab
    ) + columns.take(features)
    return vocab, np.bincount(flat_indices, minlength=len(texts) * len(vocab)).reshape(
        len(texts), len(vocab)
    )


class Centroids:
    """Inverted index by feature over rows of ``lang``, ``spread``, ``features`` and ``weights``."""

    def __init__(self, centroids: pa.Table, idf: np.ndarray) -> None:
        self._idf = idf
        self._spreads = centroids["spread"].to_numpy()
        self._languages = centroids["lang"].combine_chunks()
        features, offsets = flat_lists(centroids["features"])
        order = np.argsort(features.to_numpy())
        self._sizes = np.bincount(features.to_numpy(), minlength=len(idf))
        self._starts = lengths_to_offsets(self._sizes)
        self._holders = offsets_to_parent_indices(offsets).astype(np.int32)[order]
        self._weights = flat_lists(centroids["weights"])[0].to_numpy()[order]

    def nearest(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's nearest centroid as a struct that sorts by ``distance`` and ``lang``.

        The struct also holds the ``cosine`` similarity and its value ``adjusted`` for text length.
        Ties go to the first centroid. The result is null for texts with no letters.
        """
        features, counts = count_ngrams(texts, len(self._idf).bit_length() - 1)
        vectors = counts * self._idf[features]
        n_ngrams = counts.sum(axis=1)
        dot_products = np.zeros((len(texts), len(self._spreads)))
        chunk_size = _MAX_DENSE_WEIGHTS // len(self._spreads) + 1
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(features), chunk_size)
        ):
            dot_products += vectors[:, chunk] @ self._dense(features[chunk])
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        cosines = np.round(
            dot_products / np.maximum(norms, 1)[:, None], _ROUNDING_DIGITS
        )
        best = cosines.argmax(axis=1)
        cosine = np.minimum(cosines.max(axis=1), 1)
        fields = {
            "distance": 1 - cosine,
            "lang": self._languages.take(best),
            "cosine": cosine,
            "adjusted": cosine * (1 + self._spreads[best] / np.maximum(n_ngrams, 1)),
        }
        null_mask = pa.array(n_ngrams == 0)
        return pa.StructArray.from_arrays(fields.values(), list(fields), mask=null_mask)

    def _dense(self, features: np.ndarray) -> np.ndarray:
        rows, entries = expand_ranges(self._starts[features], self._sizes[features])
        matrix = np.zeros((len(features), len(self._spreads)))
        matrix[rows, self._holders[entries]] = self._weights[entries]
        return matrix


@cache
def _build_letter_table() -> np.ndarray:
    """Build a lookup table that maps letters to their code points and everything else to zero."""
    codes = np.arange(0x110000, dtype=np.uint32)
    return codes * np.strings.isalpha(codes.view("U1"))
