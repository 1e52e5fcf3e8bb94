"""Find, count and remove rows with duplicate keys."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmpanel.operators.joins import (
    broadcast_if_small,
    drop_unmatched,
    join_lookup,
    join_null_safe,
)
from firmpanel.operators.parts import SALT_COLUMN, split_groups
from firmpanel.schemas import FIRM_MONTH_KEY, PARSED_ATTRIBUTES
from firmpanel.session import get_core_count
from firmpanel.sources.scratch import materialize

# Approximate maximum number of rows that one task sorts when deduplicating a large table.
TASK_ROWS = 500_000

# Rows sampled per task to size the partitions. The sample never affects which rows are kept.
_SAMPLE_ROWS_PER_TASK = 500

# Hash partitions are uneven, so target only this fraction of their capacity.
_TARGET_FILL_RATIO = 0.8

# A key is hot if its rows would fill at least this fraction of a task.
_SKEW_THRESHOLD = 0.04


def _copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias("n_copies"))


def find_duplicate_rows(
    df: DataFrame, keys: Sequence[str] = FIRM_MONTH_KEY, *, common: bool = False
) -> DataFrame:
    """Return every row with a duplicate key, including the first. Null keys compare equal.

    Only the key columns are aggregated, so full rows are not shuffled when duplicates are rare,
    and a hot key's rows are never sent to a single task.

    Set ``common`` if duplicates may be frequent. All key counts are then materialized, so the
    unique keys can be filtered out instead if there are fewer of them. The result is the same.
    """
    key_counts = materialize(_copies(df, keys)) if common else None
    return filter_by_duplicate_keys(
        df, find_duplicate_keys(df, keys, key_counts), key_counts
    )


def find_duplicate_keys(
    df: DataFrame,
    keys: Sequence[str] = FIRM_MONTH_KEY,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Return the keys that occur more than once, with their row count as ``n_copies``.

    Pass ``key_counts`` to reuse precomputed ``n_copies`` for all keys.
    """
    return (_copies(df, keys) if key_counts is None else key_counts).filter(
        F.col("n_copies") > 1
    )


def filter_by_duplicate_keys(
    df: DataFrame, duplicate_keys: DataFrame, key_counts: DataFrame | None = None
) -> DataFrame:
    """Return the rows of ``df`` that match ``duplicate_keys``, from :func:`find_duplicate_keys`.

    Given materialized ``key_counts`` for all keys, filter out the unique keys instead if there are
    fewer of them.
    """
    keys = duplicate_keys.drop("n_copies").columns
    if key_counts is not None:
        is_unique = F.col("n_copies") == 1
        n_unique, n_duplicate = key_counts.agg(
            F.count_if(is_unique), F.count_if(~is_unique)
        ).first()
        if n_unique < n_duplicate:
            unique_keys = key_counts.filter(is_unique).select(*keys)
            return drop_unmatched(
                df, duplicate_keys, unique_keys, n_unique, counted_in="n_copies"
            )
    return join_lookup(
        df, duplicate_keys, keys, "left_semi", counted_in="n_copies", selective=True
    )


def summarize_duplicates(firm_months: DataFrame) -> DataFrame:
    """Count duplicate firm-month rows and affected firms per year, with zeros if there are none."""
    return summarize_key_counts(_copies(firm_months, FIRM_MONTH_KEY))


def summarize_key_counts(key_counts: DataFrame) -> DataFrame:
    """Compute :func:`summarize_duplicates` from firm-month keys and their ``n_copies``."""
    n_duplicate_rows = F.when(F.col("n_copies") > 1, F.col("n_copies")).otherwise(0)
    # Wrap inn in a struct so that a null inn also counts as a firm.
    affected_firm = F.when(F.col("n_copies") > 1, F.struct("inn"))
    return key_counts.groupBy("year").agg(
        F.sum(n_duplicate_rows).alias("n_rows"),
        F.count_distinct(affected_firm).alias("n_firms"),
    )


def count_by_year(df: DataFrame, years: Iterable[int]) -> DataFrame:
    """Return ``n_rows`` and ``n_firms`` for each of ``years``, with zeros for empty years."""
    years = sorted(set(years))
    year_spine = df.sparkSession.range(1).select(F.explode(F.lit(years)).alias("year"))
    return (
        df.filter(F.col("year").isin(years))
        .select("year", F.struct("inn").alias("firm"))
        .unionByName(year_spine, allowMissingColumns=True)
        .groupBy("year")
        .agg(F.count("firm").alias("n_rows"), F.count_distinct("firm").alias("n_firms"))
    )


def deduplicate(
    df: DataFrame,
    keys: Sequence[str] = FIRM_MONTH_KEY,
    prefer: Sequence[Column] = (),
    *,
    large: bool = False,
    together: Sequence[str] = (),
) -> DataFrame:
    """Keep one row per key, without merging values from different rows.

    Rows are ordered by ``prefer``, then by the remaining columns in schema order (ascending, nulls
    last), and the first is kept. This is deterministic across reruns and task retries. Spark also
    applies the ``row_number() = 1`` limit before the shuffle, so each task emits one row per key.

    That limit makes each task sort all its rows, which exceeds memory when scanning a ``large``
    table. With ``large`` set, the input is sampled eagerly and shuffled unsorted into partitions
    of bounded size; only hot keys are deduplicated before the shuffle. The result is the same.

    ``together`` lists low-cardinality key columns, such as year and month. The result is clustered
    by them, so it can be written partitioned by those columns without another shuffle.
    """
    if not set(together) <= set(keys):
        raise ValueError("rows can be kept together only by key columns")
    if (
        large
        and (partitioned_df := _partition_for_dedup(df, keys, prefer, together))
        is not None
    ):
        return _keep_first_per_key(partitioned_df, [*keys, SALT_COLUMN], prefer).drop(
            SALT_COLUMN
        )
    deduped_df = _keep_first_per_key(df, keys, prefer)
    return deduped_df.hint("rebalance", *together) if together else deduped_df


def _partition_for_dedup(
    df: DataFrame,
    keys: Sequence[str],
    prefer: Sequence[Column],
    together: Sequence[str],
) -> DataFrame | None:
    """Co-locate each key's candidate rows in one partition; return None if one task can sort ``df``."""
    fraction = _SAMPLE_ROWS_PER_TASK / TASK_ROWS
    sample_counts = materialize(
        _copies(df.select(*keys).sample(fraction, seed=0), keys)
    )
    group_sizes = sample_counts.groupBy(*together).agg(F.sum("n_copies")).collect()
    n_sampled = sum(size or 0 for *_, size in group_sizes)
    if n_sampled <= _SAMPLE_ROWS_PER_TASK:
        return None
    hot_keys = sample_counts.filter(
        F.col("n_copies") >= _SKEW_THRESHOLD * _SAMPLE_ROWS_PER_TASK
    )
    if not hot_keys.isEmpty():
        hot_keys = broadcast_if_small(hot_keys.drop("n_copies"))
        deduped_df = _keep_first_per_key(
            join_null_safe(df, hot_keys, keys, "left_semi"), keys, prefer
        )
        df = join_null_safe(df, hot_keys, keys, "left_anti").unionByName(deduped_df)
    samples_per_core = math.ceil(n_sampled / get_core_count(df.sparkSession))
    samples_per_partition = min(
        _TARGET_FILL_RATIO * _SAMPLE_ROWS_PER_TASK, samples_per_core
    )
    partition_plan = [
        (*group, math.ceil(size / samples_per_partition))
        for *group, size in group_sizes
    ]
    return split_groups(df, together, partition_plan, F.xxhash64(*keys))


def _keep_first_per_key(
    df: DataFrame, keys: Sequence[str], prefer: Sequence[Column]
) -> DataFrame:
    tiebreakers = [
        F.col(name).asc_nulls_last() for name in df.columns if name not in keys
    ]
    if not tiebreakers:
        return df.distinct()
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*prefer, *tiebreakers)
    )
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def deduplicate_firm_months(firm_months: DataFrame) -> DataFrame:
    """Keep the most recently loaded row for each firm and month."""
    tiebreakers = [F.col(name).asc_nulls_last() for name in PARSED_ATTRIBUTES]
    return deduplicate(
        firm_months, prefer=[F.col("loaded_at").desc(), *tiebreakers], large=True
    )
