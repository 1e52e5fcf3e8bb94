"""Remove duplicate passages from a corpus, using a count-min sketch as a prefilter.

Documents are shuffled once, into *blocks* of a few megabytes. The number of blocks scales with the
corpus, so memory per task is bounded, and nothing is broadcast.

1. Each block counts its word windows in a count-min sketch whose counters saturate at two. The
   sketches of all blocks are merged by key range, and each block looks up its windows in the
   merged sketch. A sketch never underestimates, so no duplicate window is missed.
2. Only windows with an estimated count of two are grouped exactly, by 126-bit fingerprints.

:mod:`firmpanel.llm.tallies` merges the counts in both passes. Each block pre-aggregates its own
windows, so even a passage shared by a third of all documents is emitted only once per block.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from firmpanel.functions.numbers import coalesce_zero
from firmpanel.llm.arrays import (
    to_binary_array,
    to_list_array,
    offsets_to_parent_indices,
    mark_run_starts,
    mix64,
)
from firmpanel.llm.tables import (
    repartition_round_robin,
    doc_id,
    has_duplicate_ids,
    text_or_empty,
)
from firmpanel.llm.tallies import (
    KEY_BITS,
    MESSAGE_SCHEMA,
    Routes,
    SparseCounters,
    sum_counters,
    saturated,
)
from firmpanel.llm.words import WordSpans, split_words, ngram_hashes, ngram_starts
from firmpanel.session import get_shuffle_partitions

# Bytes of text per block, per shard, and per word of typical prose.
_BLOCK_BYTES = 3 << 20
_SHARD_BYTES = 8 << 20
_WORD_BYTES = 6
# These settings give the sketch a false positive rate of about 1 in 70 unique windows.
_SKETCH_DEPTH = 2
_COUNTERS_PER_WINDOW = 8.0

_CLEANED_SCHEMA = (
    "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, "
    "text string, copies long"
)


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 35,
    counters_per_window: float = _COUNTERS_PER_WINDOW,
    max_fan_out: int = 8192,
) -> DataFrame:
    """Remove every word covered by a window that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are
    removed, including repeats within a document, and duplicates are detected on the original text
    only. ``counters_per_window`` sets the sketch width, and a block emits at most ``max_fan_out``
    rows per pass. Both affect performance but not results.

    For each input row, returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word ranges
    (zero-based, end exclusive) and ``text``, the remaining words joined by single spaces. Null or
    empty text has no words, and text shorter than a window keeps all of its words. A very long
    text is loaded in full and needs about 25 times its size in working memory. Duplicate rows
    count as repeated text. Ids may be null or duplicated. Other columns are ignored, and empty
    input returns no rows.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    unique_docs = _collapse_duplicate_rows(docs.select(doc_id(), text_or_empty()))
    n_bytes = docs.agg(coalesce_zero(F.sum(F.octet_length(text_or_empty())))).first()[0]
    n_blocks, n_shards = (
        max(math.ceil(n_bytes / size), get_shuffle_partitions(docs.sparkSession))
        for size in (_BLOCK_BYTES, _SHARD_BYTES)
    )
    width = math.ceil(counters_per_window * (n_bytes + 1) / _WORD_BYTES)
    sketch_routes = Routes.to(n_shards, _SKETCH_DEPTH * width, max_fan_out)
    fingerprint_routes = Routes.to(n_shards, 1 << KEY_BITS, max_fan_out)
    block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).cast("int")

    def group_by_block() -> GroupedData:
        # Spark runs this shuffle once and reuses it for all three passes.
        with_block_id = unique_docs.toDF(*unique_docs.columns).withColumn(
            "block", block_id
        )
        return repartition_round_robin(with_block_id, "block").groupBy("block")

    def emit_sketch(texts: pa.Table) -> pa.Table:
        sketch, _ = build_count_min_sketch(
            _Block.of(texts, window_words).windows, width
        )
        return sketch_routes.messages(sketch, texts["block"][0].as_py())

    def emit_candidates(texts: pa.Table, responses: pa.Table) -> pa.Table:
        windows = _Block.of(texts, window_words).windows
        is_candidate = is_probable_duplicate(windows, width, saturated(responses))
        candidates = SparseCounters(*(column[is_candidate] for column in windows))
        return fingerprint_routes.messages(candidates, texts["block"][0].as_py())

    def deduplicate_block(texts: pa.Table, responses: pa.Table) -> pa.Table:
        block = _Block.of(texts, window_words)
        is_exact = responses["exact"]
        is_saturated = saturated(responses.filter(pc.invert(is_exact)))
        is_duplicate = is_probable_duplicate(block.windows, width, is_saturated)
        is_duplicate[np.flatnonzero(is_duplicate)] = saturated(
            responses.filter(is_exact)
        )
        return block.without(is_duplicate)

    estimated = sketch_routes.answers(
        group_by_block().applyInArrow(emit_sketch, MESSAGE_SCHEMA)
    )
    requests = (
        group_by_block()
        .cogroup(estimated.groupBy("sender"))
        .applyInArrow(emit_candidates, MESSAGE_SCHEMA)
    )
    confirmed = fingerprint_routes.answers(requests).withColumn("exact", F.lit(True))
    combined = repartition_round_robin(
        estimated.withColumn("exact", F.lit(False)).unionByName(confirmed), "sender"
    )
    cleaned = (
        group_by_block()
        .cogroup(combined.groupBy("sender"))
        .applyInArrow(deduplicate_block, _CLEANED_SCHEMA)
    )
    return cleaned.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).drop(
        "copies"
    )


def build_count_min_sketch(
    windows: SparseCounters, width: int
) -> tuple[SparseCounters, np.ndarray]:
    """Build a sketch of ``windows``, flattened row by row with ``width`` counters per row.

    Also returns, for each sketch row and window, the index of its counter among the non-zero ones.
    """
    rows = np.arange(_SKETCH_DEPTH, dtype=np.uint64)[:, None]
    cells = (mix64(windows.keys.view(np.uint64) + rows) % width + rows * width).view(
        np.int64
    )
    empty_checksums = np.empty((cells.size, 0), np.uint64)
    sketch, indices = sum_counters(
        cells.ravel(), empty_checksums, np.tile(windows.twice, len(rows))
    )
    return sketch, indices.reshape(cells.shape)


def is_probable_duplicate(
    windows: SparseCounters, width: int, is_saturated: np.ndarray
) -> np.ndarray:
    """Return whether each window's minimum counter has reached two in the merged sketch."""
    return is_saturated[build_count_min_sketch(windows, width)[1]].min(axis=0)


def _collapse_duplicate_rows(docs: DataFrame) -> DataFrame:
    """Collapse identical rows, which would skew one block. Skip the shuffle if ids are unique."""
    if has_duplicate_ids(docs):
        return docs.groupBy("doc_id", "text").agg(F.count("*").alias("copies"))
    return docs.withColumn("copies", F.lit(1).cast("long"))


@dataclass(frozen=True)
class _Block:
    """A block's documents and distinct ``windows``, whose order is stable across task retries."""

    rows: pa.Table
    words: WordSpans
    width: int
    starts: np.ndarray
    windows: SparseCounters
    places: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, width: int) -> "_Block":
        words = split_words(rows["text"])
        starts = ngram_starts(words.bounds, width)
        high, low = (ngram_hashes(words.hashes(seed), width)[starts] for seed in (1, 2))
        in_duplicate_row = np.repeat(
            rows["copies"].to_numpy() > 1, np.diff(words.bounds)
        )[starts]
        keys = (high >> np.uint64(64 - KEY_BITS)).view(np.int64)
        return cls(
            rows,
            words,
            width,
            starts,
            *sum_counters(keys, low[:, None], in_duplicate_row)
        )

    def without(self, is_duplicate: np.ndarray) -> pa.Table:
        """Remove the words covered by the distinct windows flagged in ``is_duplicate``."""
        words, bounds = self.words, self.words.bounds
        starts = self.starts[is_duplicate[self.places]]
        deltas = np.zeros(len(words.starts) + 1, np.int32)
        deltas[starts] += 1
        deltas[starts + self.width] -= 1
        is_removed = np.cumsum(deltas[:-1]) > 0
        kept_indices = np.flatnonzero(~is_removed)
        kept_bounds = np.searchsorted(kept_indices, bounds)
        offsets = np.append(
            np.column_stack([words.starts, words.ends]), len(words.data)
        )
        kept_words = to_binary_array(np.frombuffer(words.data, np.uint8), offsets).take(
            2 * kept_indices
        )
        return pa.table(
            {
                "doc_id": self.rows["doc_id"],
                "n_words": np.diff(bounds),
                "n_removed": np.diff(bounds) - np.diff(kept_bounds),
                "removed": _mask_to_ranges(is_removed, bounds),
                "text": pc.binary_join(
                    to_list_array(kept_words, kept_bounds), b" "
                ).cast(pa.string()),
                "copies": self.rows["copies"],
            }
        )


def _mask_to_ranges(mask: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Return the ranges of consecutive words selected by ``mask`` in each text."""
    text_indices = offsets_to_parent_indices(bounds)
    run_bounds = np.append(
        np.flatnonzero(mark_run_starts(mask, text_indices)), len(mask)
    )
    is_selected = mask[run_bounds[:-1]]
    starts = run_bounds[:-1][is_selected]
    ends = run_bounds[1:][is_selected]
    text_starts = bounds[text_indices[starts]]
    ranges = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return to_list_array(ranges, np.searchsorted(starts, bounds))
