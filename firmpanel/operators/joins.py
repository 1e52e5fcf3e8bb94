"""Skew-aware joins for data in which a hot key holds a large share of the rows."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampType,
)

from firmpanel.functions.numbers import coalesce_zero
from firmpanel.sources.scratch import materialize

# Session config key that overrides the default maximum broadcast size.
BROADCAST_SETTING = "firmpanel.broadcast.maxBytes"
_DEFAULT_BROADCAST_BYTES = 64 << 20

_BYTES_PER_VALUE = 16
_FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampType)

# Target and maximum keys per 64-bit Bloom filter word. Above the maximum, the filter is saturated.
_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 4, 32


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if it fits the broadcast budget."""
    df = materialize(df)
    return F.broadcast(df) if fits_broadcast(df) else df


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size of ``df`` is within :func:`get_broadcast_budget`."""
    n_rows, max_rows = df.agg(F.count("*"), _max_broadcast_rows(df)).first()
    return n_rows <= max_rows


def get_broadcast_budget(spark: SparkSession) -> int:
    """Return the maximum size of a single broadcast, in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counted_in: str | None = None,
    *,
    selective: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, avoiding skew from hot keys.

    A lookup table that fits the broadcast budget is broadcast in full. Otherwise the rows of ``df``
    are counted per key: hot keys use a broadcast join and are never shuffled, while the rest use a
    shuffle join. If a column of ``lookup_df`` already holds the row count of every duplicate key,
    pass its name as ``counted_in`` to skip the counting pass.

    Set ``selective`` if most rows are expected to have no match. A Bloom filter then drops nearly
    all of them before the shuffle, except in a left join. The result is the same.

    The join is null-safe. ``how`` is ``inner``, ``left`` or ``left_semi``.
    """
    lookup_df = materialize(lookup_df)
    n_keys, max_rows = lookup_df.agg(
        F.count("*"), _max_broadcast_rows(lookup_df)
    ).first()
    if n_keys <= max_rows:
        return join_null_safe(df, F.broadcast(lookup_df), keys, how)
    if selective and how != "left":
        df = _prefilter_by_keys(df, lookup_df.select(*keys), n_keys)
    if counted_in:
        key_counts = lookup_df.select(*keys, F.col(counted_in).alias("count"))
    else:
        key_counts = materialize(df.groupBy(*keys).count())
    hot_keys = _find_hot_keys(key_counts, max_rows)
    if hot_keys is None:
        return join_null_safe(df, lookup_df, keys, how)
    hot_lookup_df = F.broadcast(join_null_safe(lookup_df, hot_keys, keys, "left_semi"))
    non_skewed_df = join_null_safe(df, hot_keys, keys, "left_anti")
    skewed_df = join_null_safe(df, hot_keys, keys, "left_semi") if how == "left" else df
    return join_null_safe(skewed_df, hot_lookup_df, keys, how).unionByName(
        join_null_safe(non_skewed_df, lookup_df, keys, how)
    )


def drop_unmatched(
    df: DataFrame,
    lookup_df: DataFrame,
    unmatched_keys: DataFrame,
    n_unmatched: int,
    counted_in: str,
) -> DataFrame:
    """Run a ``left_semi`` :func:`join_lookup` optimized for a lookup that has most keys of ``df``.

    ``unmatched_keys`` must contain every key of ``df`` that is missing from ``lookup_df``. A row
    that is not in a Bloom filter of those keys is guaranteed to match and is never shuffled. The
    exact join then needs only the few keys of ``lookup_df`` that are false positives.
    """
    keys = unmatched_keys.columns
    if (bloom := _build_bloom_filter(df, unmatched_keys, max(n_unmatched, 1))) is None:
        return join_lookup(df, lookup_df, keys, "left_semi", counted_in)
    bloom_df, might_contain = bloom
    bloom_df, lookup_df = F.broadcast(
        materialize(bloom_df)
    ), lookup_df.withColumnRenamed(counted_in, "_count")
    false_positives = materialize(
        lookup_df.join(bloom_df, might_contain, "left_semi").select(*keys, "_count")
    )
    if fits_broadcast(false_positives):
        joined_df = join_lookup(
            df.join(bloom_df, might_contain, "left"), false_positives, keys, "left"
        )
        is_match = F.isnull("_word") | F.isnotnull("_count")
        return joined_df.filter(is_match).drop("_word", "_bits", "_count")
    matched_df, candidate_df = (
        df.join(bloom_df, might_contain, how) for how in ("left_anti", "left_semi")
    )
    return matched_df.unionByName(
        join_lookup(candidate_df, false_positives, keys, "left_semi", "_count")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a null-safe equi-join, keeping the key columns from ``left``."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _prefilter_by_keys(df: DataFrame, keys_df: DataFrame, n_keys: int) -> DataFrame:
    """Filter ``df`` with a broadcast Bloom filter of the ``n_keys`` keys in ``keys_df``.

    All matching rows are kept, along with a few false positives. If no useful filter fits the
    broadcast budget, ``df`` is returned unchanged.
    """
    if (bloom := _build_bloom_filter(df, keys_df, n_keys)) is None:
        return df
    bloom_df, might_contain = bloom
    return df.join(F.broadcast(bloom_df), might_contain, "left_semi")


def _build_bloom_filter(
    df: DataFrame, keys_df: DataFrame, n_keys: int
) -> tuple[DataFrame, Column] | None:
    """Return a Bloom filter of ``keys_df`` and the join condition that probes it from ``df``.

    The filter is a DataFrame of 64-bit words, and each key sets four bits in one word. Return None
    if no useful filter fits the broadcast budget.
    """
    n_words = min(
        math.ceil(n_keys / _KEYS_PER_WORD),
        get_broadcast_budget(df.sparkSession) // (2 * _BYTES_PER_VALUE),
    )
    field_pairs = zip(keys_df.schema, df.select(*keys_df.columns).schema)
    hash_cols = [
        key.name
        for key, probe in field_pairs
        if _is_hash_compatible(key.dataType, probe.dataType)
    ]
    if not hash_cols or n_keys > _MOST_KEYS_PER_WORD * n_words:
        return None
    # The low 24 bits of the hash give four 6-bit positions; the remaining bits select the word.
    key_hash = F.xxhash64(*hash_cols)
    one = F.lit(1).cast("long")
    positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12, 18)
    )
    mask = reduce(
        Column.bitwiseOR, (F.call_function("shiftleft", one, pos) for pos in positions)
    )
    word_index = F.pmod(F.shiftright(key_hash, 24), n_words)
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (F.col("_word") == word_index) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return bloom_df, might_contain


def _is_hash_compatible(left: DataType, right: DataType) -> bool:
    """Check that equal values always hash equally; mixed types and collated strings may not."""
    return left == right and (isinstance(left, _FIXED_WIDTH) or left == StringType())


def _find_hot_keys(key_counts: DataFrame, max_keys: int) -> DataFrame | None:
    """Return the keys with the highest ``count``, hinted for broadcast, or None if none is hot."""
    total, max_count, max_rows = key_counts.agg(
        coalesce_zero(F.sum("count")),
        coalesce_zero(F.max("count")),
        _max_broadcast_rows(key_counts),
    ).first()
    # At most n keys can each account for more than 1 / (n + 1) of the total.
    threshold = total // (min(max_keys, max_rows) + 1)
    if max_count <= threshold:
        return None
    return F.broadcast(key_counts.filter(F.col("count") > threshold).drop("count"))


def _max_broadcast_rows(df: DataFrame) -> Column:
    """Return an aggregate for how many rows fit the broadcast budget, based on the largest row."""
    budget = get_broadcast_budget(df.sparkSession)
    variable_width_cols = [
        F.col(field.name).cast("string")
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH)
    ]
    max_variable_bytes = coalesce_zero(
        F.max(F.octet_length(F.concat_ws("", *variable_width_cols)))
    )
    return F.floor(budget / (max_variable_bytes + _BYTES_PER_VALUE * len(df.columns)))
