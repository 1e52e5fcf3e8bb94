"""Batch tokenization with a ``tokenizers`` definition, caching the ids of each distinct word."""

import json
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from firmpanel.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    to_list_array,
)

_MEMORY_BYTES = 32 << 20
_PIECES_PER_CALL = 256

_SPACE, _STOP, _LETTER = 1, 2, 3
_BYTE_KINDS = bytes(
    _SPACE * byte.isspace() + _STOP * (byte in b".,") + _LETTER * byte.isalpha()
    for byte in (bytes([value]) for value in range(256))
)


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class BatchEncoder:
    """Batch encoder whose ids exactly match ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level BPE tokenizer never merges across the start of a whitespace run, or between a
    letter and a following period or comma. Texts are split into *pieces* at these boundaries, and
    the ids of recent pieces are kept in a size-bounded cache. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_piece = _supports_presplitting(json.loads(tokenizer_json))
        self._token_bytes = _token_bytes(self._tokenizer)
        self._known: list[tuple[pa.Array, pa.Array]] = []

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets of each text."""
        if not self._by_piece:
            encodings = self._encode(texts.to_pylist(), is_pretokenized=False)
            ids = np.fromiter(chain.from_iterable(encodings), np.uint32)
            return ids, lengths_to_offsets(
                np.array([len(encoding) for encoding in encodings])
            )
        data, text_offsets = flatten_bytes(texts)
        split_offsets = _find_split_offsets(data, text_offsets)
        pieces = to_binary_array(data, split_offsets).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        token_offsets = ids.offsets.to_numpy()[
            np.searchsorted(split_offsets, text_offsets)
        ]
        return ids.values.to_numpy(), token_offsets.astype(np.int64)

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct ``pieces``, encoding only the cache misses."""
        positions, ids = [], []
        is_cache_miss = np.ones(len(pieces), bool)
        if self._known:
            cached_pieces, cached_ids = (
                pa.chunked_array(chunks) for chunks in zip(*self._known)
            )
            match_idx = pc.index_in(cached_pieces, pieces)
            positions.append(match_idx.drop_null().to_numpy())
            ids += cached_ids.filter(match_idx.is_valid()).chunks
            is_cache_miss[positions[0]] = False
            if cached_pieces.nbytes + cached_ids.nbytes > _MEMORY_BYTES:
                self._known.clear()
        new_pieces = pieces.filter(is_cache_miss)
        self._known.append((new_pieces, self._encode_pieces(new_pieces)))
        positions.append(np.flatnonzero(is_cache_miss))
        ids.append(self._known[-1][1])
        return pa.concat_arrays(ids).take(np.argsort(np.concatenate(positions)))

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        words = pieces.cast(pa.string()).to_pylist()
        batches = (
            words[start : start + _PIECES_PER_CALL]
            for start in range(0, len(words), _PIECES_PER_CALL)
        )
        encoded = (self._encode([batch], is_pretokenized=True)[0] for batch in batches)
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        piece_offsets = lengths_to_offsets(pc.binary_length(pieces).to_numpy())
        return to_list_array(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), piece_offsets),
        )

    def _encode(self, inputs: list, is_pretokenized: bool) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(
            inputs, is_pretokenized=is_pretokenized, add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]


def _supports_presplitting(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            re.search(r"[\s.,]", token["content"])
            or any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in config["added_tokens"]
        )
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token in a byte-level vocabulary, indexed by id."""
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        lengths[token_id] = len(token.content.encode())
    return lengths


def _find_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    byte_kinds = np.frombuffer(data.tobytes().translate(_BYTE_KINDS), np.uint8)
    # All non-ASCII whitespace starts with one of these lead bytes; don't split after such characters.
    may_end_space = byte_kinds == _SPACE
    may_end_space[1:] |= data[:-1] == 0xC2
    may_end_space[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (byte_kinds[1:] == _SPACE) & ~may_end_space[:-1]
    is_split[1:-1] |= (byte_kinds[1:] == _STOP) & (byte_kinds[:-1] == _LETTER)
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)
