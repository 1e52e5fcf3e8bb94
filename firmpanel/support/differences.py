"""Difference-in-differences estimates of the effect of support on the equity ratio, by cohort.

Following Callaway and Sant'Anna (2021), each cohort is compared with never-treated firms, using
the year before its support as the base year.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmpanel.operators.periods import get_distinct_years
from firmpanel.sources.scratch import materialize
from firmpanel.support.treatment import collect_map_by_year, with_cohorts

_MOMENTS_TYPE = "array<struct<year: int, n: bigint, mean: double, variance: double>>"


def build_equity_histories(panel: DataFrame) -> DataFrame:
    """Return one row per firm with a ``history`` map from year to equity ratio."""
    return panel.groupBy("inn").agg(
        collect_map_by_year(F.col("equity_ratio")).alias("history")
    )


def change_from_base_year(year: Column) -> Column:
    """Return the equity ratio change from the base year to ``year``; null if either is missing."""
    return F.try_element_at("history", year) - F.try_element_at("history", "base_year")


def pair_treated_and_control(df: DataFrame, *keys: str) -> DataFrame:
    """Pivot to ``treated`` and ``control`` structs per key, dropping keys that lack either."""
    is_treated = F.col("treated")
    values = F.struct(*df.drop("treated", *keys).columns)
    return (
        df.groupBy(*keys)
        .agg(
            F.max(F.when(is_treated, values)).alias("treated"),
            F.max(F.when(~is_treated, values)).alias("control"),
        )
        .dropna(subset=["treated", "control"])
    )


def event_study(panel: DataFrame, grants: DataFrame) -> DataFrame:
    """Estimate the effect and its standard error for each cohort and year before and after support.

    Pre-treatment effects should be near zero under parallel trends. All years are computed in one
    wide aggregation, which avoids self-joining each firm's years.
    """
    histories = materialize(build_equity_histories(panel))
    years = get_distinct_years(
        histories.select(F.explode(F.map_keys("history")).alias("year"))
    )

    def aggregate_moments(year: int) -> Column:
        change = change_from_base_year(F.lit(year))
        return F.struct(
            F.lit(year).alias("year"),
            F.count(change).alias("n"),
            F.avg(change).alias("mean"),
            F.try_divide(F.var_samp(change), F.count(change)).alias("variance"),
        )

    year = F.col("year")
    support_year = F.col("support_year")
    group_stats = (
        with_cohorts(histories, grants)
        .groupBy(support_year, "treated")
        .agg(F.array(*map(aggregate_moments, years)).cast(_MOMENTS_TYPE).alias("years"))
        .select(support_year, "treated", F.inline("years"))
        .filter((F.col("n") > 0) & (year != support_year - 1))
    )
    return pair_treated_and_control(group_stats, "support_year", "year").select(
        support_year,
        year,
        (year - support_year).alias("event_time"),
        F.col("treated.n").alias("n_treated"),
        F.col("control.n").alias("n_control"),
        (F.col("treated.mean") - F.col("control.mean")).alias("effect"),
        F.sqrt(F.col("treated.variance") + F.col("control.variance")).alias(
            "std_error"
        ),
    )
