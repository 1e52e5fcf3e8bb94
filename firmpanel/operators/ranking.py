"""Exact ranks and percentiles within groups that are too large for one task.

A window partitioned by industry or region sorts each group on a single core. This module instead
buckets values into *ranges* with similar row counts. Windows run within one range of one group,
and the offset from the lower ranges is joined in from a small table of counts. Range boundaries
are approximate and only balance the load: they do not affect the results.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmpanel.operators.joins import join_lookup
from firmpanel.session import get_shuffle_partitions


def estimate_range_count(df: DataFrame) -> int:
    """Return a range count that keeps each range smaller than an average shuffle partition."""
    return 4 * get_shuffle_partitions(df.sparkSession)


def with_value_ranges(df: DataFrame, value_col: str, identity: str) -> DataFrame:
    """Add ``value_range``, a bucket ID increasing with non-null numeric ``value_col``, and ``shard``.

    Each boundary value gets its own even-numbered range, and a very frequent value is always a
    boundary. Rows on a boundary are tied and need no sorting, so ``shard`` salts them by a hash of
    ``identity``; it is null in other ranges. ``df`` is scanned once to compute the boundaries.
    """
    n_ranges = estimate_range_count(df)
    # Adding zero normalizes -0.0 to 0.0, which Bucketizer would otherwise treat as distinct.
    df = df.withColumn("_position", F.col(value_col) + 0.0)
    probabilities = [i / n_ranges for i in range(1, n_ranges)]
    quantiles = df.approxQuantile("_position", probabilities, 0.25 / n_ranges)
    boundaries = sorted({0.0, *filter(math.isfinite, quantiles)})
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol="_position",
        outputCol="_cut",
    )
    is_boundary = F.col("_position").isin(boundaries)
    return (
        bucketizer.transform(df)
        .withColumn(
            "value_range", F.col("_cut").cast("int") * 2 + (~is_boundary).cast("int")
        )
        .withColumn(
            "shard", F.when(is_boundary, F.pmod(F.xxhash64(identity), F.lit(n_ranges)))
        )
        .drop("_position", "_cut")
    )


def with_range_counts(
    bucketed_df: DataFrame, group_cols: Sequence[str], weight: Column
) -> DataFrame:
    """Add the total weight below each row's ``value_range``, within it, and across its group.

    The new columns are ``range_start``, ``range_size`` and ``n_total``, respectively.
    """
    keys = [*group_cols, "value_range"]
    range_counts = bucketed_df.groupBy(*keys).agg(F.sum(weight).alias("range_size"))
    group_window = Window.partitionBy(*group_cols)
    running_total = F.sum("range_size").over(group_window.orderBy("value_range"))
    range_counts = range_counts.withColumns(
        {
            "range_start": running_total - F.col("range_size"),
            "n_total": F.sum("range_size").over(group_window),
        }
    )
    return join_lookup(bucketed_df, range_counts, keys)


def with_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    identity: str | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Rank each row within its group by the non-null numeric column ``value_col``.

    ``n_below`` counts rows with a strictly lower value, ``n_through`` also includes ties, and
    ``n_total`` counts the whole group. ``weight`` names an optional frequency weight column. If a
    group can have many ties, pass an ``identity`` column that varies among them to use as a salt.
    ``df`` is scanned three times, so it should be materialized.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    bucketed_df = with_range_counts(
        with_value_ranges(df, value_col, identity or value_col), group_cols, row_weight
    )
    running_window = Window.partitionBy(*group_cols, "value_range", "shard").orderBy(
        value_col
    )
    ties_window = running_window.rangeBetween(Window.currentRow, Window.currentRow)
    is_boundary = F.col("shard").isNotNull()
    n_ties = F.when(is_boundary, F.col("range_size")).otherwise(
        F.sum(row_weight).over(ties_window)
    )
    n_cumulative = F.when(is_boundary, F.col("range_size")).otherwise(
        F.sum(row_weight).over(running_window)
    )
    return bucketed_df.select(
        *df.columns,
        (F.col("range_start") + n_cumulative - n_ties).alias("n_below"),
        (F.col("range_start") + n_cumulative).alias("n_through"),
        "n_total",
    )


def exact_percentile(value_col: str, probability: float) -> Column:
    """Return an aggregate for a group's linearly interpolated percentile from :func:`with_ranks`."""
    position = probability * (F.col("n_total") - 1)

    def get_value_at(index: Column) -> Column:
        contains_index = (F.col("n_below") <= index) & (index < F.col("n_through"))
        return F.max(F.when(contains_index, F.col(value_col)))

    lower = get_value_at(F.floor(position))
    upper = get_value_at(F.ceil(position))
    fraction = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(lower + fraction * (upper - lower))
