"""Effect of support on a firm's monthly hazard of permanently exiting the registry.

Effects on financial ratios are estimated on surviving firms only. This model covers firm exits.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmpanel.functions.months import date_period, row_period
from firmpanel.functions.numbers import clip
from firmpanel.schemas import DOUBLE, LONG, STRING, build_schema
from firmpanel.sources.scratch import materialize
from firmpanel.sources.tables import create_local_df
from firmpanel.support.proportional_hazards import fit_cox_model

TERMS = ("supported", "log_assets", "equity_ratio")

_ESTIMATES_SCHEMA = build_schema(
    term=STRING, n_firms=LONG, n_exits=LONG, coefficient=DOUBLE, std_error=DOUBLE
)


def exit_hazard(
    firm_months: DataFrame, panel: DataFrame, grants: DataFrame
) -> DataFrame:
    """Fit a Cox model on calendar months, stratified by industry section, with a row per ``term``.

    A negative ``coefficient`` means a lower hazard. ``coefficient`` and ``std_error`` are null for
    all terms if no finite estimate exists, e.g. when no treated firm has exited. ``n_firms`` counts
    firms ever at risk and ``n_exits`` those that exited. Duplicate registry rows and grants do not
    affect the result.
    """
    episodes = materialize(build_risk_episodes(firm_months, panel, grants))
    counts = episodes.agg(F.count_if("is_last"), F.count_if("exits")).first()
    fit = fit_cox_model(episodes, TERMS, stratum="okved_section")
    estimates = zip(*fit) if fit else [(None, None)] * len(TERMS)
    rows = [(term, *counts, *estimate) for term, estimate in zip(TERMS, estimates)]
    return create_local_df(panel.sparkSession, rows, _ESTIMATES_SCHEMA)


def build_risk_episodes(
    firm_months: DataFrame, panel: DataFrame, grants: DataFrame
) -> DataFrame:
    """Split each firm's months at risk into pre- and post-support episodes, dropping empty ones.

    Covariates come from the firm's earliest statement in ``panel``. A firm is at risk from its
    first to its last month in the registry, including gaps, but only after that statement's year
    and before the registry's latest month, in which exits cannot be observed. It counts as
    ``supported`` from the month after its first grant.
    """
    registry_spans = materialize(
        firm_months.groupBy("inn").agg(
            F.min(row_period()).alias("entered"), F.max(row_period()).alias("last_seen")
        )
    )
    latest_period = F.lit(registry_spans.agg(F.max("last_seen")).first()[0]).cast("int")
    covariates = F.struct("year", "okved_section", "line_1600", "equity_ratio")
    first_statements = (
        panel.groupBy("inn")
        .agg(F.min(covariates).alias("traits"))
        .select("inn", "traits.*")
    )
    first_grants = grants.groupBy("inn").agg(
        F.min(date_period(F.col("decided_on"))).alias("granted")
    )

    start = F.greatest("entered", (F.col("year") + 1) * 12)
    end = F.least("last_seen", latest_period - 1)
    pre_support_end = F.least("granted", end)

    def build_episode(
        supported: float, first_period: Column, last_period: Column
    ) -> Column:
        bounds = first_period.alias("first"), last_period.alias("last")
        return F.struct(F.lit(supported).alias("supported"), *bounds)

    pre_support = build_episode(0.0, start, pre_support_end)
    post_support = build_episode(1.0, F.greatest(start, pre_support_end + 1), end)
    return (
        registry_spans.join(first_statements, "inn")
        .join(first_grants, "inn", "left")
        .select("*", F.inline(F.array(pre_support, post_support)))
        .filter(F.col("first") <= F.col("last"))
        .select(
            "inn",
            "okved_section",
            "first",
            "last",
            (F.col("last") == end).alias("is_last"),
            (F.col("last") == F.col("last_seen")).alias("exits"),
            "supported",
            F.log("line_1600").alias("log_assets"),
            clip(F.col("equity_ratio"), -1.0, 1.0).alias("equity_ratio"),
        )
    )
