"""Split oversized buckets using an exact prefix filter on rare shingles.

Pages built from one template often share a bucket without being near duplicates, and comparing
all pairs would take quadratic time. Instead, their shingles are ordered from rare to common. Take
the first shingle two texts share, and let ``a`` and ``b`` be the fractions of their weights from
that shingle onward. Their probability Jaccard index is at most ``1 / (1/a + 1/b - 1)``. Similar
texts therefore share a shingle in both prefixes, while template shingles sort last and only match
pages with almost no other content. The filter has no false negatives.

Shingles with a similar document frequency and the same minimum node hash are merged into one
*token*. This reduces a shared paragraph, or the text common to a cluster of duplicates, to a few
tokens, and can only loosen the bound.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from firmpanel.functions.numbers import coalesce_zero
from firmpanel.llm.arrays import lengths_to_offsets, offsets_to_parent_indices, mix64
from firmpanel.llm.probminhash import build_weighted_shingles
from firmpanel.llm.tables import repartition_round_robin, stored
from firmpanel.operators.joins import join_lookup
from firmpanel.sources.scratch import materialize

# Bytes of text per block. Shingle counts are pre-aggregated per block before being shuffled.
_BLOCK_BYTES = 2 << 20
# Low bits of a token that store the minimum node hash. The high bits store log2 document frequency.
_HOLDER_BITS = 56


def build_prefix_groups(
    nodes: DataFrame, texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Build candidate groups that pair all similar texts with different labels as probe and member.

    ``nodes`` has one row per ``node`` with its ``label``; ``texts`` has its ``text``. Returns
    rows of ``nodes`` with added ``group``, ``is_probe`` and ``is_member`` columns.
    """
    prefixes = _compute_prefixes(
        texts.join(nodes, "node", "left_semi"), shingle_words, threshold
    )
    prefixes = stored(prefixes.join(nodes, "node"))
    # The upper bound reaches the threshold only if the two texts' slacks sum to at most this.
    max_slack = 1 / threshold - 1
    slack = F.col("slack")
    is_outside = F.col("label") != F.col("main")
    is_tight = slack <= max_slack / 2

    def build_group(group_index: int, is_probe: Column, is_member: Column) -> Column:
        group_id = F.xxhash64("token", F.lit(group_index)).alias("group")
        return F.struct(
            group_id, is_probe.alias("is_probe"), is_member.alias("is_member")
        )

    def can_match(min_slack_col: str) -> Column:
        return F.coalesce(slack + F.col(min_slack_col) <= max_slack, F.lit(False))

    # A similar pair has a tight text (slack <= max_slack / 2) and one outside the token's main label.
    # Either one text is both, or a loose outside text pairs with a tight text of the main label.
    is_loose_probe = is_outside & ~is_tight & can_match("tight_inside")
    groups = F.array(
        build_group(
            0, is_probe=is_outside & is_tight, is_member=can_match("tight_outside")
        ),
        build_group(
            1,
            is_probe=is_loose_probe,
            is_member=~is_outside & can_match("loose_outside"),
        ),
    )
    return (
        join_lookup(
            prefixes,
            _find_multi_label_tokens(prefixes, is_tight),
            ["token"],
            counted_in="size",
        )
        .select(*nodes.columns, F.inline(groups))
        .filter(F.col("is_probe") | F.col("is_member"))
    )


def _compute_prefixes(
    texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return each ``node``'s shared tokens whose suffix has at least ``threshold`` of its weight.

    The suffix includes the token itself. ``slack`` is the preceding weight over the suffix weight.
    """
    texts = materialize(texts)
    n_blocks = (
        texts.agg(coalesce_zero(F.sum(F.octet_length("text")))).first()[0]
        // _BLOCK_BYTES
        + 1
    )

    def group_by_block(df: DataFrame) -> GroupedData:
        return repartition_round_robin(df, "block").groupBy("block")

    def count_shingles(block: pa.Table) -> pa.Table:
        shingles = _explode_shingles(block, shingle_words)
        node_hashes = (
            mix64(shingles["node"].to_numpy().view(np.uint64)) >> 64 - _HOLDER_BITS
        )
        shingles = shingles.append_column(
            "holder", pa.array(node_hashes.view(np.int64))
        )
        return shingles.group_by(["block", "shingle"]).aggregate(
            [("holder", "min"), ([], "count_all")]
        )

    def extract_prefixes(block: pa.Table, shared_tokens: pa.Table) -> pa.Table:
        return _truncate_prefixes(
            _explode_shingles(block, shingle_words), shared_tokens, threshold
        )

    blocked_texts = texts.withColumn(
        "block", F.pmod(F.xxhash64("node"), F.lit(n_blocks)).cast("int")
    )
    counts_schema = "block int, shingle long, holder_min long, count_all long"
    block_counts = stored(
        group_by_block(blocked_texts).applyInArrow(count_shingles, counts_schema)
    )
    log_doc_freq = F.floor(F.log2(F.sum("count_all")))
    tokens = block_counts.groupBy("shingle").agg(
        (F.shiftleft(log_doc_freq, _HOLDER_BITS) + F.min("holder_min")).alias("token"),
        F.count("*").alias("n_blocks"),
    )
    shared_tokens = tokens.filter(F.shiftright("token", _HOLDER_BITS) > 0)
    shared_tokens = join_lookup(
        block_counts, shared_tokens, ["shingle"], counted_in="n_blocks"
    )
    cogrouped = group_by_block(blocked_texts).cogroup(
        group_by_block(shared_tokens.select("block", "shingle", "token"))
    )
    return cogrouped.applyInArrow(
        extract_prefixes, "node long, token long, slack double"
    )


def _explode_shingles(block: pa.Table, shingle_words: int) -> pa.Table:
    """Return one row per text and ``shingle``, with its ``weight`` and the text's ``total`` weight."""
    sets = build_weighted_shingles(block["text"], shingle_words)
    text_indices = offsets_to_parent_indices(sets.bounds)
    totals = np.diff(lengths_to_offsets(sets.weights)[sets.bounds])
    return (
        block.drop_columns("text")
        .take(text_indices)
        .append_column("shingle", pa.array(sets.elements.view(np.int64)))
        .append_column("weight", pa.array(sets.weights))
        .append_column("total", pa.array(totals[text_indices]))
    )


def _truncate_prefixes(
    shingles: pa.Table, shared_tokens: pa.Table, threshold: float
) -> pa.Table:
    tokens = shared_tokens["token"].take(
        pc.index_in(shingles["shingle"], shared_tokens["shingle"].combine_chunks())
    )
    sorted_tokens = (
        shingles.append_column("token", tokens)
        .drop_null()
        .group_by(["node", "total", "token"])
        .aggregate([("weight", "sum")])
        .sort_by([("node", "ascending"), ("token", "descending")])
    )
    nodes, totals = (sorted_tokens[name].to_numpy() for name in ("node", "total"))
    cumulative_weights = lengths_to_offsets(sorted_tokens["weight_sum"].to_numpy())
    suffix_fraction = (
        cumulative_weights[1:] - cumulative_weights[np.searchsorted(nodes, nodes)]
    ) / totals
    prefixes = sorted_tokens.select(["node", "token"]).append_column(
        "slack", [1 / suffix_fraction - 1]
    )
    return prefixes.filter(suffix_fraction >= threshold)


def _find_multi_label_tokens(prefixes: DataFrame, is_tight: Column) -> DataFrame:
    """Return multi-label tokens with their most frequent (``main``) label and minimum slack by category."""
    label_stats = stored(
        prefixes.groupBy("token", "label").agg(
            F.count("*").alias("size"),
            F.min(F.when(is_tight, F.col("slack"))).alias("tight"),
            F.min(F.when(~is_tight, F.col("slack"))).alias("loose"),
        )
    )
    main_label = F.max(F.struct("size", "label"))["label"].alias("main")
    token_stats = label_stats.groupBy("token").agg(
        main_label, F.count("*").alias("n_labels")
    )
    is_outside = F.col("label") != F.col("main")
    return (
        join_lookup(
            label_stats,
            token_stats.filter(F.col("n_labels") > 1),
            ["token"],
            counted_in="n_labels",
        )
        .groupBy("token", "main")
        .agg(
            F.sum("size").alias("size"),
            F.min(F.when(~is_outside, F.col("tight"))).alias("tight_inside"),
            F.min(F.when(is_outside, F.col("tight"))).alias("tight_outside"),
            F.min(F.when(is_outside, F.col("loose"))).alias("loose_outside"),
        )
    )
