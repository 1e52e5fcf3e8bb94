"""Financial stability ratios per statement and year-over-year metrics per firm."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmpanel.functions.numbers import account, clip, ratio
from firmpanel.operators.joins import join_lookup
from firmpanel.operators.ranking import exact_percentile, with_ranks
from firmpanel.operators.statements import drop_ambiguous_statements
from firmpanel.schemas import FIRM_YEAR_KEY
from firmpanel.sources.scratch import materialize

STABILITY_RATIOS = (
    "equity_ratio",
    "debt_ratio",
    "current_ratio",
    "own_funds_ratio",
    "return_on_assets",
    "interest_cover",
)


def stability_measures() -> dict[str, Column]:
    """Return expressions for the standard financial ratios and the stability type.

    A ratio is null where its denominator is not positive. ``stability_type`` classifies the funding
    needed to cover inventories: own working capital (``absolute``), plus long-term debt
    (``normal``), plus short-term loans (``unstable``), or more than all of these (``crisis``).
    """
    assets, inventories = account(1600), account(1210)
    own_working_capital = account(1300) - account(1100)
    long_term_funding = own_working_capital + account(1400)
    return {
        "equity_ratio": ratio(account(1300), assets),
        "debt_ratio": ratio(account(1400) + account(1500), assets),
        "current_ratio": ratio(account(1200), account(1500)),
        "own_funds_ratio": ratio(own_working_capital, account(1200)),
        "return_on_assets": ratio(account(2400), assets),
        "interest_cover": ratio(account(2200), F.abs(account(2330))),
        "stability_type": F.when(own_working_capital >= inventories, "absolute")
        .when(long_term_funding >= inventories, "normal")
        .when(long_term_funding + account(1510) >= inventories, "unstable")
        .otherwise("crisis"),
    }


def financial_ratios(cohort_df: DataFrame) -> DataFrame:
    """Compute :func:`stability_measures` for every statement with positive total assets."""
    measures = [measure.alias(name) for name, measure in stability_measures().items()]
    return cohort_df.filter(F.col("line_1600") > 0).select(*FIRM_YEAR_KEY, *measures)


def winsorized_ratios(panel_df: DataFrame, tail_fraction: float = 0.01) -> DataFrame:
    """Winsorize equity ratios at exact percentiles within each year and industry section.

    ``tail_fraction`` is the fraction clipped at each end. ``peer_rank`` is the fraction of the
    group with a strictly lower ratio.
    """
    group_cols = ["year", "okved_section"]
    ratios_df = materialize(panel_df.select("inn", *group_cols, "equity_ratio"))
    ranked_df = materialize(
        with_ranks(ratios_df, group_cols, "equity_ratio", identity="inn")
    )
    bounds_df = ranked_df.groupBy(*group_cols).agg(
        exact_percentile("equity_ratio", tail_fraction).alias("low"),
        exact_percentile("equity_ratio", 1 - tail_fraction).alias("high"),
    )
    return join_lookup(ranked_df, bounds_df, group_cols).select(
        *ratios_df.columns,
        clip(F.col("equity_ratio"), F.col("low"), F.col("high")).alias("clipped_ratio"),
        (F.col("n_below") / F.col("n_total")).alias("peer_rank"),
    )


def statement_growth(cohort_df: DataFrame) -> DataFrame:
    """Compute revenue and asset growth, the current loss streak, and whether equity turned negative.

    Only consecutive years are compared; firm-years with multiple statements are dropped.
    """
    year = F.col("year")
    firm_window = Window.partitionBy("inn").orderBy(year)

    def prior_year_value(col_name: str) -> Column:
        return F.when(
            F.lag(year).over(firm_window) == year - 1, F.lag(col_name).over(firm_window)
        )

    def yoy_growth(col_name: str) -> Column:
        return ratio(
            F.col(col_name) - prior_year_value(col_name), prior_year_value(col_name)
        )

    had_prior_loss = F.coalesce(prior_year_value("line_2400") < 0, F.lit(False))
    equity_lost = (F.col("line_1300") < 0) & (prior_year_value("line_1300") >= 0)
    streak_length = year - F.max("run_start").over(firm_window) + 1
    return (
        drop_ambiguous_statements(cohort_df)
        .withColumns(
            {
                "revenue_growth": yoy_growth("line_2110"),
                "asset_growth": yoy_growth("line_1600"),
                "run_start": F.when(~had_prior_loss, year),
                "equity_lost": F.coalesce(equity_lost, F.lit(False)),
            }
        )
        .withColumn(
            "loss_years", F.when(F.col("line_2400") < 0, streak_length).otherwise(0)
        )
        .select(
            *FIRM_YEAR_KEY,
            "revenue_growth",
            "asset_growth",
            "loss_years",
            "equity_lost",
        )
    )
