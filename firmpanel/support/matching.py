"""Match treated firms to never-treated controls on covariates from the year before support."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmpanel.operators.joins import join_lookup
from firmpanel.operators.ranking import with_value_ranges
from firmpanel.sources.scratch import materialize
from firmpanel.support.treatment import with_support_year

# Inclusive lower bounds of the size bands above the smallest, in total assets (thousands).
SIZE_BAND_LIMITS = (1_000, 10_000, 100_000)

_EXACT_MATCH_KEYS = ["year", "okved_section"]


def build_matching_cases(panel: DataFrame, grants: DataFrame) -> DataFrame:
    """Select ``treated`` firms in the year before their support and control firms in all years."""
    support_year = F.col("support_year")
    return (
        with_support_year(panel, grants)
        .filter(support_year.isNull() | (support_year == F.col("year") + 1))
        .withColumn("treated", support_year.isNotNull())
    )


def strata_weights(panel: DataFrame, grants: DataFrame) -> DataFrame:
    """Compute coarsened exact matching weights by year, industry section, size band and solvency.

    Strata that lack either treated or control firms are dropped. Control weights sum to the number
    of treated firms in the stratum.
    """
    stratum_cols = [*_EXACT_MATCH_KEYS, "size_band", "solvent"]
    is_treated = F.col("treated")
    size_band = sum(
        (F.col("line_1600") >= limit).cast("int") for limit in SIZE_BAND_LIMITS
    )
    cases = materialize(
        build_matching_cases(panel, grants)
        .withColumns({"size_band": size_band, "solvent": F.col("line_1300") >= 0})
        .select("inn", *stratum_cols, is_treated)
    )
    n_cases = F.col("n_cases")
    n_treated = F.col("n_treated")
    matched_strata = (
        cases.groupBy(*stratum_cols)
        .agg(F.count("*").alias("n_cases"), F.count_if(is_treated).alias("n_treated"))
        .filter(n_treated.between(1, n_cases - 1))
    )
    weight = F.when(is_treated, 1.0).otherwise(n_treated / (n_cases - n_treated))
    return join_lookup(cases, matched_strata, stratum_cols).select(
        *cases.columns, weight.alias("weight")
    )


def nearest_controls(panel: DataFrame, grants: DataFrame) -> DataFrame:
    """Match each treated firm to the control with the closest assets in the same section and year.

    Matching is with replacement, and ties go to the lowest taxpayer number (``inn``). No pairwise
    join is needed: when sorted by assets, the nearest control is the preceding or following one.
    Windows are partitioned by asset range to avoid skew from a dominant section.
    """
    is_treated = F.col("treated")
    cases = materialize(
        build_matching_cases(panel, grants)
        .filter(is_treated | F.col("okved_section").isNotNull())
        .select(
            "inn",
            *_EXACT_MATCH_KEYS,
            F.col("line_1600").alias("assets"),
            "equity_ratio",
            is_treated,
        )
    )
    bucketed_df = with_value_ranges(cases, "assets", identity="inn").withColumn(
        "control", F.when(~is_treated, F.struct("assets", "inn", "equity_ratio"))
    )
    range_window = Window.partitionBy(*_EXACT_MATCH_KEYS, "value_range", "shard")

    def last_control(sort_order: Column) -> Column:
        """Forward-fill the control; on equal assets, controls sort first, lowest inn last."""
        window = range_window.orderBy(sort_order, is_treated, F.desc("inn"))
        return F.last("control", ignorenulls=True).over(window)

    candidate_cols = ("below", "above", "below_range", "above_range")
    return (
        join_lookup(
            bucketed_df,
            _find_boundary_controls(bucketed_df),
            [*_EXACT_MATCH_KEYS, "value_range"],
        )
        .withColumn("below", last_control(F.asc("assets")))
        .withColumn("above", last_control(F.desc("assets")))
        .filter(is_treated)
        .withColumn("match", F.least(*map(_build_candidate_struct, candidate_cols)))
        .select(
            "inn",
            (F.col("year") + 1).alias("support_year"),
            "equity_ratio",
            "match.control_inn",
            "match.asset_gap",
            "match.control_equity_ratio",
        )
    )


def _build_candidate_struct(name: str) -> Column:
    """Convert a control column to a struct that sorts by absolute asset difference, then inn."""
    control = F.col(name)
    candidate = F.struct(
        F.abs(control["assets"] - F.col("assets")).alias("asset_gap"),
        control["inn"].alias("control_inn"),
        control["equity_ratio"].alias("control_equity_ratio"),
    )
    return F.when(control.isNotNull(), candidate)


def _find_boundary_controls(bucketed_df: DataFrame) -> DataFrame:
    """Find the nearest controls outside the window partition, per year, section and asset range."""
    control = F.col("control")
    descending_key = F.when(control.isNotNull(), F.struct(-control["assets"], control))
    range_bounds = bucketed_df.groupBy(*_EXACT_MATCH_KEYS, "value_range").agg(
        F.min(control).alias("lowest"),
        F.min(descending_key)["control"].alias("highest"),
        F.bool_or(F.col("shard").isNotNull()).alias("is_sharded"),
    )

    def last_preceding_control(boundary_col: str, sort_order: Column) -> Column:
        preceding_window = Window.partitionBy(*_EXACT_MATCH_KEYS).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return F.last(boundary_col, ignorenulls=True).over(
            preceding_window.orderBy(sort_order)
        )

    # A sharded range holds a single asset value, and its best control may be in another shard.
    exact_match = F.when(F.col("is_sharded"), F.col("lowest"))
    return range_bounds.select(
        *_EXACT_MATCH_KEYS,
        "value_range",
        F.coalesce(
            exact_match, last_preceding_control("highest", F.asc("value_range"))
        ).alias("below_range"),
        last_preceding_control("lowest", F.desc("value_range")).alias("above_range"),
    )
