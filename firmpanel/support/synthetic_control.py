"""Synthetic controls: weighted averages of untreated firms fitted to pre-treatment outcomes.

A *group* is the firms in one industry section that were first supported in the same year; null
counts as its own section. Its donor pool is the never-treated firms in that section. A firm
*qualifies* for the comparison if it has a statement in every year of the matching window and was
listed in the register in the last of those years.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmpanel.models.features import share_of_assets
from firmpanel.operators.joins import join_lookup
from firmpanel.schemas import FIRM_YEAR_KEY
from firmpanel.sources.scratch import materialize
from firmpanel.support.balancing import balance, donor_weight
from firmpanel.support.treatment import collect_map_by_year, with_support_year

_GROUP_KEYS = ["okved_section", "support_year"]


def synthetic_controls(
    panel: DataFrame,
    grants: DataFrame,
    firm_months: DataFrame,
    past_years: int = 3,
    max_past_gap: float = 0.05,
    min_donors: float = 2.0,
) -> DataFrame:
    """Return the mean equity ratio of each group and of its synthetic control, and the ``gap``
    between them, for every year in which the group has statements.

    Ratios are clipped to [-1, 1]. The matching window is the ``past_years`` before treatment, and
    ``past_gap`` is the largest absolute gap within it. Earlier gaps validate the fit out of sample,
    and later gaps estimate the treatment effect. ``effective_donors`` is the effective sample size
    of the weighted donors. Of a group's ``n_supported`` firms, only qualifying ones are averaged,
    unless none qualifies. ``status`` is the first of these that applies:

    * ``no_past``: no treated firm qualifies, so there is no synthetic control;
    * ``no_donors``: no donor qualifies, so there is no synthetic control;
    * ``not_converged``, ``poor_fit`` (above ``max_past_gap``) or ``few_donors`` (fewer than
      ``min_donors`` effective donors): the gap should not be interpreted as a treatment effect;
    * ``reliable``.
    """
    treated = F.col("treated")
    weight = F.col("weight")
    ratio = F.col("ratio")
    group_window = Window.partitionBy(*_GROUP_KEYS)
    is_matched_year = F.col("event_time").between(-past_years, -1)
    past_donors = F.min(F.when(is_matched_year, F.col("effective_donors"))).over(
        group_window
    )
    status = (
        F.when(~F.col("has_past"), "no_past")
        .when(F.col("converged").isNull(), "no_donors")
        .when(~F.col("converged"), "not_converged")
        .when(F.col("past_gap") > max_past_gap, "poor_fit")
        .when(past_donors < min_donors, "few_donors")
        .otherwise("reliable")
    )
    return (
        compute_member_weights(panel, grants, firm_months, past_years)
        .select("*", F.explode("history").alias("year", "ratio"))
        .groupBy(
            *_GROUP_KEYS,
            "year",
            (F.col("year") - F.col("support_year")).alias("event_time"),
        )
        .agg(
            F.count_if(treated).alias("n_treated"),
            F.count_if(~treated).alias("n_donors"),
            F.try_divide(F.sum(weight) ** 2, F.sum(weight**2)).alias(
                "effective_donors"
            ),
            F.avg(F.when(treated, ratio)).alias("treated_ratio"),
            F.try_divide(F.sum(weight * ratio), F.sum(weight)).alias("synthetic_ratio"),
            *(
                F.max(name).alias(name)
                for name in ("n_supported", "has_past", "converged")
            ),
        )
        .filter(F.col("n_treated") > 0)
        .withColumn("gap", F.col("treated_ratio") - F.col("synthetic_ratio"))
        .withColumn(
            "past_gap", F.max(F.when(is_matched_year, F.abs("gap"))).over(group_window)
        )
        .withColumn("status", status)
        .drop("has_past")
    )


def compute_member_weights(
    panel: DataFrame, grants: DataFrame, firm_months: DataFrame, past_years: int = 3
) -> DataFrame:
    """Return the treated firms and donors used for each group, with each donor's ``weight``."""
    members = materialize(_build_cohort_members(panel, grants, firm_months, past_years))
    treated = F.col("treated")
    qualifies = F.col("qualifies")
    past_means = (
        F.avg(F.when(qualifies, F.col("past")[lag])) for lag in range(past_years)
    )
    targets = materialize(
        members.filter(treated)
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.count("*").alias("n_supported"),
            F.bool_or(qualifies).alias("has_past"),
            F.array(*past_means).alias("target"),
        )
    )
    group_fits = balance(
        members.filter(~treated), targets.filter("has_past"), _GROUP_KEYS, past_years
    )
    group_fits = group_fits.unionByName(
        targets.filter(~F.col("has_past")), allowMissingColumns=True
    )
    return (
        join_lookup(members, group_fits, _GROUP_KEYS)
        .filter(F.when(F.col("has_past"), qualifies).otherwise(treated))
        .withColumn("weight", F.when(~treated, donor_weight(past_years)))
        .drop("target", "tilt", "shift")
    )


def _build_cohort_members(
    panel: DataFrame, grants: DataFrame, firm_months: DataFrame, past_years: int
) -> DataFrame:
    """Assign treated firms to their own cohort and controls to every cohort they qualify for."""
    listed_firm_years = (
        firm_months.select(*FIRM_YEAR_KEY).distinct().withColumn("listed", F.lit(True))
    )
    firms = (
        panel.join(listed_firm_years, list(FIRM_YEAR_KEY), "left")
        .groupBy("inn")
        .agg(
            collect_map_by_year(share_of_assets(1300)).alias("history"),
            collect_map_by_year(F.struct("okved_section", "listed")).alias("standing"),
        )
    )
    years = F.map_keys("history")
    treated = F.col("treated")
    base_year = F.col("base_year")
    base_years = F.when(treated, F.array(F.col("support_year") - 1)).otherwise(years)
    # Take the section from the latest statement as of the base year, falling back to the earliest.
    latest_year = F.array_max(F.filter(years, lambda year: year <= base_year))
    base_attributes = F.try_element_at(
        "standing", F.coalesce(latest_year, F.array_min(years))
    )
    past_ratios = F.array(
        *(F.try_element_at("history", base_year - lag) for lag in range(past_years))
    )
    return (
        with_support_year(firms, grants)
        .withColumn("treated", F.col("support_year").isNotNull())
        .withColumn("base_year", F.explode(base_years))
        .select(
            "inn",
            base_attributes["okved_section"].alias("okved_section"),
            (base_year + 1).alias("support_year"),
            treated,
            "history",
            past_ratios.alias("past"),
            (
                F.forall(past_ratios, F.isnotnull)
                & base_attributes["listed"].isNotNull()
            ).alias("qualifies"),
        )
        .filter(treated | F.col("qualifies"))
    )
