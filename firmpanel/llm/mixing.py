"""Mix sources to target weights by upsampling and downsampling their documents."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmpanel.functions.numbers import coalesce_zero, sum_where
from firmpanel.llm.tables import (
    doc_id,
    row_struct,
    text_or_empty,
    with_exclusive_prefix_sum,
    word_count,
)
from firmpanel.operators.joins import join_lookup, join_null_safe
from firmpanel.sources.scratch import materialize


@dataclass(frozen=True)
class Recipe:
    """Source mixing settings. The target size is ``total_share`` times the corpus word count,
    and each source is capped at ``max_repeats`` times its own word count.

    ``seed`` controls which documents are sampled for the fractional part of a rate. The sampling
    probability is independent of document size, so a source meets its target in expectation. For
    ``n`` similarly sized documents, the standard deviation is at most ``0.5 / sqrt(n)`` of the
    source size.
    """

    total_share: float = 1.0
    max_repeats: float = 3.0
    seed: int = 0


def assign_round_robin_weights(docs: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""
    sources = docs.select("source").distinct()
    ranked = with_exclusive_prefix_sum(
        sources, "rank", F.lit(1), [F.asc_nulls_last("source")]
    )
    weight = F.get(
        F.lit(list(map(float, cycle))), (F.col("rank") % len(cycle)).cast("int")
    )
    return ranked.select("source", weight.alias("weight"))


def compute_sampling_rates(
    sizes: DataFrame, weights: DataFrame, config: Recipe = Recipe()
) -> DataFrame:
    """Return the ``source_size``, ``target`` size and sampling ``rate`` of each ``source``.

    The total is allocated in proportion to ``weight``. Any allocation above a source's repeat cap
    is redistributed among the other sources. A source without a weight gets a target of 0, and
    multiple weights for the same source are summed.
    """
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        join_null_safe(source_sizes, source_weights, ["source"], "left")
    )
    size = F.col("source_size")
    weight = F.greatest("weight", F.lit(0.0))
    max_size = size * float(config.max_repeats)
    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * size_per_weight > max_size
        n_capped, total_size, capped_size, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            coalesce_zero(F.sum(size)),
            sum_where(is_capped, max_size),
            sum_where(~is_capped, weight),
        ).first()
        if n_capped <= prev_n_capped or uncapped_weight == 0:
            break
        size_per_weight = (
            config.total_share * total_size - capped_size
        ) / uncapped_weight
        prev_n_capped = n_capped
    target = F.least(weight * size_per_weight, max_size)
    rate = F.least(coalesce_zero(F.try_divide(target, size)), F.lit(config.max_repeats))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: Recipe = Recipe()
) -> DataFrame:
    """Return the number of ``copies`` that :func:`mix_sources` emits for each input row.

    Also returns ``doc_id``, the ``size`` in words, and the columns of :func:`compute_sampling_rates`.
    """
    sizes = materialize(_sizes(docs))
    return _with_copy_counts(
        sizes, compute_sampling_rates(sizes, weights, config), config.seed
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: Recipe = Recipe()
) -> DataFrame:
    """Emit each row ``floor(rate)`` times, plus once more with probability ``rate - floor(rate)``.

    Sampling uses a hash of the seed, id and text, so it is deterministic regardless of partitioning
    and duplicate rows get the same outcome. A null source is treated as a regular source. Null or
    empty texts have size 0, and a source with only such texts emits no rows. Empty input yields
    empty output. All columns are passed through unchanged.
    """
    rates = compute_sampling_rates(_sizes(docs), weights, config)
    planned = _with_copy_counts(
        docs.select(row_struct(), "source", _document_hash()), rates, config.seed
    )
    return planned.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        "row.*"
    )


def _document_hash() -> Column:
    return F.xxhash64(doc_id(), text_or_empty()).alias("identity")


def _sizes(docs: DataFrame) -> DataFrame:
    return docs.select(doc_id(), "source", word_count().alias("size"), _document_hash())


def _with_copy_counts(df: DataFrame, rates: DataFrame, seed: int) -> DataFrame:
    uniform = F.shiftrightunsigned(
        F.xxhash64("identity", F.lit(seed).cast("long")), 11
    ) / (1 << 53)
    base_copies = F.floor("rate").cast("int")
    copies = base_copies + (uniform < F.col("rate") - base_copies).cast("int")
    return (
        join_lookup(df, rates, ["source"]).withColumn("copies", copies).drop("identity")
    )
