"""Pre-treatment covariate balance diagnostics for treated firms and matched controls."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmpanel.functions.numbers import ratio
from firmpanel.operators.distributions import ks_distance
from firmpanel.schemas import FIRM_YEAR_KEY
from firmpanel.sources.scratch import materialize
from firmpanel.support.differences import pair_treated_and_control
from firmpanel.support.matching import (
    build_matching_cases,
    nearest_controls,
    strata_weights,
)

_PANEL_COLUMNS = (
    "okved_section age equity_ratio line_1300 line_1600 line_2110 line_2400".split()
)


def covariate_balance(panel: DataFrame, grants: DataFrame) -> DataFrame:
    """Run :func:`build_balance_table` on size, age and financial covariates, pooling all years.

    The designs are ``unmatched`` (unit weights), ``strata`` (coarsened exact matching weights) and
    ``nearest`` (each case weighted by the number of matched pairs it appears in).
    """
    panel = materialize(panel.select(*FIRM_YEAR_KEY, *_PANEL_COLUMNS))
    covariates = {
        "log_assets": F.log("line_1600"),
        "equity_ratio": F.col("equity_ratio"),
        "revenue": F.col("line_2110"),
        "net_profit": F.col("line_2400"),
        "age": F.col("age"),
    }
    designs = {
        "strata": strata_weights(panel, grants),
        "nearest": count_matched_firm_years(nearest_controls(panel, grants)),
    }
    return build_balance_table(build_matching_cases(panel, grants), designs, covariates)


def count_matched_firm_years(pairs: DataFrame) -> DataFrame:
    """Count the nearest-neighbour pairs that each matched firm-year appears in, as ``weight``."""
    return (
        pairs.dropna(subset=["control_inn"])
        .select(F.explode(F.array("inn", "control_inn")).alias("inn"), "support_year")
        .groupBy("inn", (F.col("support_year") - 1).alias("year"))
        .agg(F.count("*").alias("weight"))
    )


def build_balance_table(
    cases: DataFrame, designs: Mapping[str, DataFrame], covariates: Mapping[str, Column]
) -> DataFrame:
    """Compare covariates of ``treated`` and control cases, ``unmatched`` and under each design.

    A design assigns a ``weight`` to a subset of the cases, keyed by ``inn`` and ``year``. The
    result has one row per design and covariate with both treated and control cases. A null value
    excludes a case for that covariate only.

    ``std_difference`` is the difference in weighted means divided by the pooled standard deviation
    of the unmatched cases, so it is comparable across designs. It is null if both groups have zero
    variance. ``max_share_gap``, the Kolmogorov-Smirnov distance, also detects distributions that
    have similar means but different shapes.
    """
    keys = ["design", "covariate"]
    value = F.col("value")
    weight = F.col("weight")
    long_df = _unpivot_covariates(cases, designs, covariates)
    group_stats = materialize(
        long_df.groupBy(*keys, "treated").agg(
            F.count("*").alias("n"),
            ratio(F.sum(weight * value), F.sum(weight)).alias("mean"),
            F.when(F.min(value) < F.max(value), F.var_pop(value))
            .otherwise(0.0)
            .alias("variance"),
        )
    )
    pooled_stddevs = (
        group_stats.filter(F.col("design") == "unmatched")
        .groupBy("covariate")
        .agg(F.sqrt(F.avg("variance")).alias("spread"))
    )
    mean_difference = F.col("treated.mean") - F.col("control.mean")
    return (
        pair_treated_and_control(group_stats, *keys)
        .join(pooled_stddevs, "covariate")
        .join(ks_distance(long_df, keys, value, F.col("treated"), weight), keys)
        .select(
            *keys,
            F.col("treated.n").alias("n_treated"),
            F.col("control.n").alias("n_control"),
            F.col("treated.mean").alias("treated_mean"),
            F.col("control.mean").alias("control_mean"),
            ratio(mean_difference, F.col("spread")).alias("std_difference"),
            "max_share_gap",
        )
    )


def _unpivot_covariates(
    cases: DataFrame, designs: Mapping[str, DataFrame], covariates: Mapping[str, Column]
) -> DataFrame:
    """Unpivot to one row per case, design and covariate, materializing only the wide table."""

    def to_map(columns: Mapping[str, Column]) -> Column:
        values = F.array(*(column.cast("double") for column in columns.values()))
        return F.map_from_arrays(F.lit(list(columns)), values)

    def with_weight(df: DataFrame, design: str) -> DataFrame:
        weights = designs[design].select(
            *FIRM_YEAR_KEY, F.col("weight").alias(f"in_{design}")
        )
        return df.join(weights, list(FIRM_YEAR_KEY), "left")

    covariate_cols = [
        covariate.alias(f"of_{name}") for name, covariate in covariates.items()
    ]
    unweighted = cases.select(*FIRM_YEAR_KEY, "treated", *covariate_cols)
    wide_df = materialize(reduce(with_weight, designs, unweighted))
    weights = to_map(
        {"unmatched": F.lit(1), **{name: F.col(f"in_{name}") for name in designs}}
    )
    values = to_map({name: F.col(f"of_{name}") for name in covariates})
    return (
        wide_df.select("*", F.explode(weights).alias("design", "weight"))
        .select(
            "treated", "design", "weight", F.explode(values).alias("covariate", "value")
        )
        .dropna(subset=["weight", "value"])
    )
