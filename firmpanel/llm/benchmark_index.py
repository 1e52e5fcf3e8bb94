"""Index a benchmark for the seed join, deduplicating passages shared between its items.

Items often start with the same instruction. A document that quotes it overlaps all of them, so
checking each item would produce a row per document-item pair. Instead, a word span that is shared
by several items and long enough to count as an overlap becomes a *passage*, which is checked once.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmpanel.functions.numbers import coalesce_zero
from firmpanel.llm.spaced_seeds import (
    OverlapRule,
    SeedFilter,
    build_bloom_filter,
    with_seeds,
)
from firmpanel.llm.tables import text_or_empty
from firmpanel.operators.joins import join_lookup
from firmpanel.sources.scratch import materialize

logger = logging.getLogger(__name__)

NO_PASSAGE = ""

# Passages are extracted at frequency thresholds that are successive powers of this value. This
# keeps a common instruction as one passage even if some items also share the words after it.
_PASSAGE_STRIDE = 4


class BenchmarkIndex(NamedTuple):
    """The items, shared passages and seeds of an indexed benchmark.

    ``items`` and ``passages`` both have an ``item`` key, an ``item_id`` and hashed ``words``. A
    passage is listed once for each ``item_id`` that contains it.

    ``seeds`` has each ``seed`` of an item with its ``item_start``, its context words (``near``),
    and its ``passage_start`` within the shortest enclosing ``passage``.
    """

    items: DataFrame
    passages: DataFrame
    seeds: DataFrame
    wanted: SeedFilter


def build_benchmark_index(benchmark_df: DataFrame, rule: OverlapRule) -> BenchmarkIndex:
    """Index a DataFrame of ``item_id`` and ``text``, logging the number of items with no words."""
    items_df = materialize(_build_seeded_items(benchmark_df, rule))
    n_words = F.size("words")
    n_blank, short_lengths = items_df.agg(
        F.count_if(n_words == 0),
        F.collect_set(F.when(n_words.between(1, rule.shortest_mask - 1), n_words)),
    ).first()
    if n_blank:
        logger.warning(
            "%d benchmark items have no words and can never be found", n_blank
        )
    spans_df = materialize(_locate_passages(items_df, rule))
    passages_df = spans_df.select(F.col("passage").alias("item"), "item_id", "words")
    seeds_df = materialize(_explode_item_seeds(items_df, spans_df))
    return BenchmarkIndex(
        items_df,
        passages_df,
        seeds_df,
        SeedFilter(build_bloom_filter(seeds_df), short_lengths),
    )


def benchmark_coverage(
    benchmark_df: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return each distinct item's ``item_id``, ``n_words`` and supported match type (``found``)."""
    n_words = F.size("words")
    match_type = (
        F.when(n_words == 0, "never")
        .when(n_words < rule.min_words, "as a whole document")
        .when(n_words <= rule.min_matches, "word for word")
        .otherwise("with substitutions")
    )
    items_df = _build_seeded_items(benchmark_df, rule)
    return items_df.select(
        "item_id", n_words.alias("n_words"), match_type.alias("found")
    )


def _build_seeded_items(benchmark_df: DataFrame, rule: OverlapRule) -> DataFrame:
    distinct_df = benchmark_df.select(
        F.col("item_id").cast("string"), text_or_empty()
    ).distinct()
    keyed_df = distinct_df.select(
        F.sha2(F.to_json(F.struct("*")), 256).alias("item"), "item_id", "text"
    )
    return with_seeds(keyed_df, rule)


def _locate_passages(items_df: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return each ``passage`` of an item with its offset (``first``), ``length`` and ``words``."""
    words = F.col("words")
    ngram_size = rule.min_matches
    starts = F.when(
        F.size(words) >= ngram_size,
        F.sequence(F.lit(1), F.size(words) - ngram_size + 1),
    )
    ngram_hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, ngram_size))
    )
    ngrams_df = items_df.select("item", F.posexplode(ngram_hashes).alias("at", "run"))
    frequent_ngrams_df = (
        ngrams_df.groupBy("run").count().filter(F.col("count") >= _PASSAGE_STRIDE)
    )
    levels = F.sequence(
        F.lit(1), F.floor(F.log(float(_PASSAGE_STRIDE), F.col("count") + 0.5))
    )
    position_window = Window.partitionBy("item", "level").orderBy("at")
    return (
        join_lookup(ngrams_df, frequent_ngrams_df, ["run"], counted_in="count")
        .withColumn("level", F.explode(levels))
        .withColumn("island", F.col("at") - F.row_number().over(position_window))
        .groupBy("item", "level", "island")
        .agg(
            F.min("at").alias("first"),
            (F.count("*") + ngram_size - 1).cast("int").alias("length"),
        )
        .join(items_df.drop("seeds"), "item")
        .withColumn("words", F.slice(words, F.col("first") + 1, "length"))
        .withColumn("passage", F.sha2(F.to_json(words), 256))
        .drop("level", "island")
        .distinct()
    )


def _explode_item_seeds(items_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    item_spans_df = spans_df.groupBy("item").agg(
        F.collect_list(F.struct("length", "first", "passage")).alias("places")
    )
    start, end = F.col("start"), F.col("end")
    enclosing_spans = F.filter(
        "places", lambda span: (span.first <= start) & (end <= span.first + span.length)
    )
    return (
        items_df.join(item_spans_df, "item", "left")
        .select(
            "item", F.size("words").alias("item_words"), "places", F.inline("seeds")
        )
        .withColumn("place", F.array_min(enclosing_spans))
        .select(
            "item",
            "item_words",
            "seed",
            start.alias("item_start"),
            F.col("around").alias("near"),
            F.coalesce("place.passage", F.lit(NO_PASSAGE)).alias("passage"),
            coalesce_zero(start - F.col("place.first")).alias("passage_start"),
        )
    )
