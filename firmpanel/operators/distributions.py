"""Exact distribution statistics for groups that are too large to sort in one task.

Rows are pre-aggregated by value, so no value becomes a hot key. The distinct values are then
ranked within value ranges; see :mod:`firmpanel.operators.ranking`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmpanel.functions.numbers import ratio, sum_where
from firmpanel.operators.joins import join_lookup
from firmpanel.operators.ranking import with_ranks
from firmpanel.sources.scratch import materialize


def ks_distance(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    in_first_sample: Column,
    weight: Column,
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between two weighted samples in each group.

    The result, ``max_share_gap``, is the maximum absolute difference between the samples' weighted
    empirical CDFs. Null values are excluded, as are groups where either sample has no weight.
    """
    samples = {"first": in_first_sample, "second": ~in_first_sample}
    weights_df = materialize(
        df.filter(value.isNotNull())
        .groupBy(*group_cols, value.alias("_value"))
        .agg(
            *(
                sum_where(in_sample, weight).alias(f"_{name}")
                for name, in_sample in samples.items()
            )
        )
    )
    totals_df = (
        weights_df.groupBy(*group_cols)
        .agg(*(F.sum(f"_{name}").alias(f"_{name}_total") for name in samples))
        .filter(F.least("_first_total", "_second_total") > 0)
    )
    first_pmf, second_pmf = (
        ratio(F.col(f"_{name}"), F.col(f"_{name}_total")) for name in samples
    )
    steps_df = join_lookup(weights_df, totals_df, group_cols).withColumn(
        "_step", first_pmf - second_pmf
    )
    # With _step as the weight, the cumulative weight at a value is the difference between the CDFs.
    max_gap = F.least(F.max(F.abs("n_through")), F.lit(1.0)).alias("max_share_gap")
    return (
        with_ranks(steps_df, group_cols, "_value", weight="_step")
        .groupBy(*group_cols)
        .agg(max_gap)
    )


def gini_coefficients(
    df: DataFrame, group_cols: Sequence[str], value: Column, weight: Column
) -> DataFrame:
    """Compute each group's ``gini`` of a non-negative value, using ``weight`` as a frequency weight.

    The coefficient is the mean absolute difference over all ordered pairs divided by twice the
    mean, or null if the mean is zero. To avoid a self-join, each value is multiplied by the number
    of lower values minus the number of higher values. Null values are excluded.
    """
    weights_df = materialize(
        df.filter(value.isNotNull())
        .groupBy(*group_cols, value.cast("double").alias("_value"))
        .agg(F.sum(weight).alias("_holders"))
    )
    weighted = F.col("_value") * F.col("_holders")
    n_above = F.col("n_total") - F.col("n_through")
    gini = ratio(
        F.sum(weighted * (F.col("n_below") - n_above)),
        F.sum(weighted * F.col("n_total")),
    )
    ranked_df = with_ranks(weights_df, group_cols, "_value", weight="_holders")
    return ranked_df.groupBy(*group_cols).agg(gini.alias("gini"))
