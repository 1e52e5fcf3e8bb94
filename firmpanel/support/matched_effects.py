"""Matched difference-in-differences estimates of the effect of support on each stability ratio.

The input is linked firm-years with each firm's ``support_year``; rows with a null equity ratio are
excluded. A *base row* is a treated firm's row for the year before its support, or any row of a
control (never-treated) firm. Base rows are matched by null-safe equality on all *stratum* columns.
A base row's *changes* are the firm's ratios in its other years minus those in the base row.

Treated firms are compared with their stratum's control mean, which avoids a pairwise join. Partial
aggregation reduces a stratum of any size to one row of sums per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmpanel.finance.ratios import STABILITY_RATIOS
from firmpanel.functions.numbers import coalesce_zero, sum_where
from firmpanel.operators.joins import join_lookup
from firmpanel.support.treatment import get_first_support_years

# Exact-match columns, in addition to the base year.
MATCHING_COLUMNS = ("okved_section", "prefer_category", "stability_type")


def matched_effects(
    firm_years: DataFrame,
    measures: Sequence[str] = STABILITY_RATIOS,
    match_cols: Sequence[str] = MATCHING_COLUMNS,
) -> DataFrame:
    """Estimate the ``effect`` on each ``measure`` at each ``event_time`` (0 in the support year).

    Only strata with both treated and control changes are used; ``n_treated`` and ``n_control``
    count those changes. A *gap* is a change minus its stratum's control mean, and the effect is
    the mean gap of the treated firms. Pre-treatment effects should be near zero.

    ``std_error`` is clustered by firm because a control is reused across base years: its gaps are
    weighted by the treated-to-control ratio and summed before squaring. It is null when there is
    only one treated firm.
    """
    is_treated = F.col("treated")
    keys = ["year", *match_cols, "event_time"]
    changes = _compute_changes_from_base(firm_years, measures, match_cols)
    stratum_stats = (
        changes.groupBy(*keys)
        .agg(
            (F.max(is_treated) & ~F.min(is_treated)).alias("is_mixed"),
            *map(_cell, measures),
        )
        .filter("is_mixed")
    )
    firm_gaps = (
        join_lookup(changes, stratum_stats, keys)
        .groupBy("inn", is_treated, "event_time")
        .agg(F.array(*map(_aggregate_firm_gaps, measures)).alias("totals"))
        .select(is_treated, "event_time", F.inline("totals"))
        .filter(F.col("n") > 0)
    )
    gap = F.col("gap")
    n_treated = sum_where(is_treated, "n")
    sum_of_squares = F.var_pop(F.when(is_treated, gap)) * n_treated + sum_where(
        ~is_treated, gap * gap
    )
    return firm_gaps.groupBy("measure", "event_time").agg(
        n_treated.alias("n_treated"),
        sum_where(~is_treated, "n").alias("n_control"),
        F.avg(F.when(is_treated, gap)).alias("effect"),
        F.when(n_treated > 1, F.sqrt(sum_of_squares) / n_treated).alias("std_error"),
    )


def matching_report(
    firm_years: DataFrame,
    grants: DataFrame,
    match_cols: Sequence[str] = MATCHING_COLUMNS,
) -> DataFrame:
    """Break down the ``n_supported`` firms of each ``support_year`` by matching outcome.

    Each firm is counted in exactly one of ``n_without_base_row``, ``n_without_control`` (no control
    in its stratum) and ``n_matched``. Effects are estimated on matched firms only, so they may not
    generalize to the rest.
    """
    is_treated = F.col("treated")
    has_control = F.col("has_control")
    match_counts = (
        _get_base_year_rows(_drop_null_equity_ratios(firm_years))
        .groupBy("year", *match_cols)
        .agg(
            F.count_if(is_treated).alias("n"),
            F.bool_or(~is_treated).alias("has_control"),
        )
        .groupBy((F.col("year") + 1).alias("support_year"))
        .agg(
            F.sum("n").alias("n_placed"), sum_where(has_control, "n").alias("n_matched")
        )
    )
    cohort_sizes = (
        get_first_support_years(grants)
        .groupBy("support_year")
        .agg(F.count("*").alias("n_supported"))
    )
    n_with_base_row = coalesce_zero("n_placed")
    n_matched = coalesce_zero("n_matched")
    return cohort_sizes.join(match_counts, "support_year", "left").select(
        "support_year",
        "n_supported",
        (F.col("n_supported") - n_with_base_row).alias("n_without_base_row"),
        (n_with_base_row - n_matched).alias("n_without_control"),
        n_matched.alias("n_matched"),
    )


def _drop_null_equity_ratios(firm_years: DataFrame) -> DataFrame:
    return firm_years.filter(F.col("equity_ratio").isNotNull())


def _get_base_year_rows(firm_years: DataFrame) -> DataFrame:
    support_year = F.col("support_year")
    is_base = support_year.isNull() | (support_year == F.col("year") + 1)
    return firm_years.filter(is_base).withColumn("treated", support_year.isNotNull())


def _compute_changes_from_base(
    firm_years: DataFrame, measures: Sequence[str], match_cols: Sequence[str]
) -> DataFrame:
    """Compute each measure's change from every base row to each of the firm's other years."""
    year, other = F.col("year"), F.col("other")
    history = F.collect_list(F.struct(year, *measures)).over(Window.partitionBy("inn"))
    return (
        _get_base_year_rows(
            _drop_null_equity_ratios(firm_years).withColumn("history", history)
        )
        .withColumn("other", F.explode("history"))
        .filter(other["year"] != year)
        .select(
            "inn",
            "treated",
            year,
            *match_cols,
            (other["year"] - year - 1).alias("event_time"),
            *(
                (other[measure] - F.col(measure)).alias(f"{measure}_change")
                for measure in measures
            ),
        )
    )


def _cell(measure: str) -> Column:
    """Aggregate control mean and weight per stratum and event time; null if a group is empty."""
    is_treated = F.col("treated")
    change = F.col(f"{measure}_change")
    n_treated = F.count(F.when(is_treated, change))
    n_control = F.count(F.when(~is_treated, change))
    summary = F.struct(
        F.avg(F.when(~is_treated, change)).alias("control_mean"),
        F.try_divide(n_treated, n_control).alias("control_weight"),
    )
    return F.when((n_treated > 0) & (n_control > 0), summary).alias(f"{measure}_cell")


def _aggregate_firm_gaps(measure: str) -> Column:
    """Aggregate the count and weighted sum of gaps per firm and event time."""
    cell = F.col(f"{measure}_cell")
    gap = F.col(f"{measure}_change") - cell["control_mean"]
    weight = F.when(F.col("treated"), 1.0).otherwise(cell["control_weight"])
    return F.struct(
        F.lit(measure).alias("measure"),
        F.count(gap).alias("n"),
        F.sum(weight * gap).alias("gap"),
    )
