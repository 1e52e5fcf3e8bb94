"""Group the spelling variants in a corpus under their canonical forms.

Neighbors (words at edit distance one) are found by composing the vocabulary's acceptor with a
one-edit transducer and with itself; see :mod:`firmpanel.llm.automata`. No task holds the whole
vocabulary. A *partition* owns the pairs whose shorter word has length ``size`` and whose first
difference is in the range ``[low, high)``. Such words match before and after that range, so each
prefix and suffix combination gets its own initial state and only the middles are compared. An
oversized partition splits its range in half, and every pair belongs to exactly one partition.
"""

import math
import string
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmpanel.functions.numbers import coalesce_zero
from firmpanel.llm.arrays import mark_run_starts
from firmpanel.llm.automata import build_minimal_acceptor, find_one_edit_pairs
from firmpanel.llm.tables import repartition_round_robin, doc_id, stored, text_or_empty
from firmpanel.operators.joins import broadcast_if_small
from firmpanel.session import get_shuffle_partitions
from firmpanel.sources.scratch import materialize

LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"


@dataclass(frozen=True)
class Variants:
    """Thresholds for variants: words need ``min_length`` code points and ``min_count`` occurrences.

    A canonical form must be at least ``min_ratio`` times as frequent as its variant. Partitions
    with more than ``partition_words`` words are split, which does not affect results.
    """

    min_length: int = 5
    min_count: int = 3
    min_ratio: float = 2.0
    partition_words: int = 20_000

    def __post_init__(self) -> None:
        if self.min_length < 1 or self.min_ratio <= 1:
            raise ValueError(
                "words need a character, and a form must be the more frequent word"
            )


def extract_word_occurrences(
    docs: DataFrame, pattern: str = LATIN_WORD_PATTERN
) -> DataFrame:
    """Return a ``doc_id`` and ``word`` for every match of ``pattern``, lowercasing only A to Z.

    Null and empty texts produce no rows. Duplicate rows are kept, and other columns are ignored.
    """
    word = F.col("word")
    translated = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    # lower() is much faster than translate() and is equivalent for ASCII-only words.
    lowercased = F.when(
        F.octet_length(word) == F.length(word), F.lower(word)
    ).otherwise(translated)
    matches = F.explode(F.regexp_extract_all(text_or_empty(), F.lit(pattern), 0))
    return docs.select(doc_id(), matches.alias("word")).withColumn("word", lowercased)


def find_spelling_variants(
    occurrences: DataFrame, config: Variants = Variants()
) -> DataFrame:
    """Return each distinct ``word`` with its canonical ``form`` and the ``root`` of its group.

    Words are *neighbors* if they differ by one inserted, deleted or substituted code point. A
    word's form is its most frequent neighbor, with ties broken by lowest code point order, or null
    if that neighbor is not frequent enough. The root is the end of the chain of forms and may be
    the word itself. Also returns the word count ``n``, neighbor count ``n_near`` and ``form_n``.

    Each input row is one occurrence. Null words are dropped, there is no maximum word length,
    other columns are ignored, and empty input returns no rows.
    """
    vocabulary = materialize(
        occurrences.filter(F.length("word") >= config.min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= config.min_count)
    )
    canonical = F.when(
        F.col("best.near_n") >= config.min_ratio * F.col("n"), F.col("best")
    )
    word_forms = vocabulary.join(
        _find_near_words(vocabulary, config), "word", "left"
    ).select(
        "word",
        canonical["near_word"].alias("form"),
        "n",
        coalesce_zero("n_near").alias("n_near"),
        canonical["near_n"].alias("form_n"),
    )
    return _with_roots(stored(word_forms)).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def partition_vocabulary(vocabulary: DataFrame, config: Variants) -> DataFrame:
    """Assign each word to every ``partition`` where it can be a pair's shorter or longer word."""
    length = F.length("word")
    pending = (
        vocabulary.withColumn("size", F.explode(F.array(length - 1, length)))
        .filter(F.col("size") >= config.min_length)
        .withColumns({"low": F.lit(0), "high": F.col("size") + 1})
    )
    finalized = []
    while True:
        partitioned = _split_partitions(pending)
        # A one-position range has at most two free characters, so the alphabet bounds its size.
        splittable = partitioned.filter(F.col("high") - F.col("low") > 1)
        sizes = splittable.groupBy("partition").count()
        oversized = materialize(sizes.filter(F.col("count") > config.partition_words))
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finalized, partitioned)
        oversized = broadcast_if_small(oversized)
        finalized.append(partitioned.join(oversized, "partition", "left_anti"))
        pending = materialize(partitioned.join(oversized, "partition", "left_semi"))


def _split_partitions(words: DataFrame) -> DataFrame:
    word, size, low, high = map(F.col, ("word", "size", "low", "high"))

    def make_range(start: Column, end: Column) -> Column:
        return F.struct(start.alias("low"), end.alias("high"))

    midpoint = F.shiftright(low + high, 1)
    suffix_length = F.greatest(size - high, F.lit(0))
    affixes = F.concat(F.left(word, low), F.right(word, suffix_length))
    halves = F.inline(F.array(make_range(low, midpoint), make_range(midpoint, high)))
    return words.select(word, "n", size, halves).withColumns(
        {
            "partition": F.concat_ws(":", size, low, high, affixes),
            "middle": F.substr(word, low + 1, F.length(word) - low - suffix_length),
        }
    )


def _find_near_words(vocabulary: DataFrame, config: Variants) -> DataFrame:
    """Return the neighbor count and most frequent neighbor (``best``) of words that have any."""
    # Each word is in four partitions, unless they were split further.
    min_shards = math.ceil(4 * vocabulary.count() / config.partition_words)
    n_shards = max(min_shards, get_shuffle_partitions(vocabulary.sparkSession))
    shard = F.pmod(F.xxhash64("partition"), F.lit(n_shards)).cast("int")
    best = F.min(F.struct(-F.col("near_n"), "near_word", "near_n"))
    return (
        repartition_round_robin(
            partition_vocabulary(vocabulary, config).withColumn("shard", shard), "shard"
        )
        .groupBy("shard")
        .applyInArrow(
            _aggregate_near_pairs,
            "word string, n_near long, near_word string, near_n long",
        )
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    )


def _aggregate_near_pairs(rows: pa.Table) -> pa.Table:
    """Find the neighbor pairs in a shard and pre-aggregate them by word before the shuffle."""
    partition_ids = _encode_partition_ids(rows)
    rows = rows.filter(np.bincount(partition_ids)[partition_ids] > 1)
    rows = rows.sort_by([("partition", "ascending"), ("middle", "ascending")])
    left, right = _find_owned_pairs(rows) if len(rows) else np.empty((2, 0), np.int64)
    words = np.append(left, right)
    neighbors = np.append(right, left)
    rank_order = pc.sort_indices(
        rows, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    best_ranks = np.full(len(rows), len(rows))
    np.minimum.at(best_ranks, words, np.argsort(rank_order)[neighbors])
    n_near = np.bincount(words, minlength=len(rows))
    matched = np.flatnonzero(n_near)
    best = rows.select(["word", "n"]).take(rank_order[best_ranks[matched]])
    columns = [rows["word"].take(matched), n_near[matched], *best.columns]
    return pa.table(columns, ["word", "n_near", "near_word", "near_n"])


def _find_owned_pairs(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of neighbor pairs, excluding pairs owned by another partition."""
    partition_starts = np.flatnonzero(mark_run_starts(_encode_partition_ids(rows)))
    left, right, position = find_one_edit_pairs(
        build_minimal_acceptor(rows["middle"], partition_starts)
    )
    size, low, high = (rows[name].to_numpy()[right] for name in ("size", "low", "high"))
    owned = (pc.utf8_length(rows["word"]).to_numpy()[right] == size) & (
        low + position < high
    )
    return left[owned], right[owned]


def _encode_partition_ids(rows: pa.Table) -> np.ndarray:
    return rows["partition"].combine_chunks().dictionary_encode().indices.to_numpy()


def _with_roots(word_forms: DataFrame) -> DataFrame:
    """Propagate roots from forms to their variants, one tree level at a time.

    Counts drop by at least a fixed ratio per level, so the trees are shallow. The join key is the
    form, which only its neighbors can share, so large groups under one root do not cause skew.
    """
    levels = [
        word_forms.filter(F.col("form").isNull()).withColumn("root", F.col("word"))
    ]
    while not levels[-1].isEmpty():
        parents = levels[-1].select(F.col("word").alias("form"), "root")
        levels.append(stored(word_forms.join(parents.hint("merge"), "form")))
    return reduce(DataFrame.unionByName, levels)
