"""Heterogeneous treatment effects of support at the firm level.

Implements the treated arm of the X-learner (Künzel et al., 2019). A first regression, trained on
never-treated firms, predicts the counterfactual change in the equity ratio. A treated firm's
observed change minus that prediction is a noisy imputed effect, which a second regression models
from the firm's pre-treatment size, age, industry and financials.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmpanel.functions.numbers import coalesce_zero, valid_headcount
from firmpanel.models.features import (
    age_features,
    feature_vector,
    financial_features,
    one_hot_encode,
    section_features,
    share_of_assets,
)
from firmpanel.models.fitting import with_prediction
from firmpanel.operators.conform import union_by_name
from firmpanel.operators.periods import filter_years, get_distinct_years
from firmpanel.schemas import FIRM_YEAR_KEY
from firmpanel.sources.scratch import materialize
from firmpanel.support.matching import build_matching_cases
from firmpanel.support.treatment import get_first_support_years

# Individual effects are noisy, so the second regression is shrunk towards the average effect.
_PRIOR_FIRMS = 200


def effects_by_firm(
    panel: DataFrame, grants: DataFrame, firm_months: DataFrame, n_folds: int = 3
) -> DataFrame:
    """Estimate the effect for each treated firm with statements the year before and after support.

    ``observed_change`` is the change in the equity ratio (clipped to [-1, 1]) between those two
    years, and ``expected_change`` is the counterfactual change without support. ``effect`` is an
    out-of-fold prediction whose deviation from the mean is rescaled by the calibration slope, so
    without real heterogeneity every firm gets approximately the ``mean_effect``.

    ``calibration`` is the slope of imputed effects on predicted effects; a negative slope is
    treated as 0 when rescaling. Differences between firms are only meaningful if it is well above
    its standard error, ``calibration_error``.
    """
    cases = materialize(_build_training_cases(panel, grants, firm_months))
    is_treated = F.col("treated")
    observed_change = F.col("observed_change")
    treated_df = materialize(
        with_prediction(
            cases.filter(is_treated),
            cases.filter(~is_treated),
            observed_change,
            "expected_change",
        )
    )
    imputed_effect = observed_change - F.col("expected_change")
    fold = F.pmod(F.xxhash64("inn"), F.lit(n_folds))
    predictions = union_by_name(
        with_prediction(
            treated_df.filter(fold == k),
            treated_df.filter(fold != k),
            imputed_effect,
            "effect",
            _PRIOR_FIRMS,
        )
        for k in range(n_folds)
    ).drop("treated", "features")
    slope = F.regr_slope(imputed_effect, "effect")
    residual_variance = F.greatest(
        F.var_pop(imputed_effect) - slope**2 * F.var_pop("effect"), F.lit(0.0)
    )
    fit_stats = predictions.agg(
        F.avg(imputed_effect).alias("mean_effect"),
        F.try_divide(F.stddev(imputed_effect), F.sqrt(F.count("*"))).alias(
            "mean_effect_error"
        ),
        slope.alias("calibration"),
        F.sqrt(
            F.try_divide(residual_variance, (F.count("*") - 2) * F.var_pop("effect"))
        ).alias("calibration_error"),
        F.avg("effect").alias("mean_prediction"),
    ).first()
    diagnostics = {
        name: F.lit(value).cast("double") for name, value in fit_stats.asDict().items()
    }
    scaled_deviation = (F.col("effect") - F.col("mean_prediction")) * F.greatest(
        "calibration", F.lit(0.0)
    )
    return (
        predictions.withColumns(diagnostics)
        .withColumn("effect", F.col("mean_effect") + scaled_deviation)
        .drop("mean_prediction")
    )


def _build_training_cases(
    panel: DataFrame, grants: DataFrame, firm_months: DataFrame
) -> DataFrame:
    """Build features and outcomes for treated and control firms in each cohort's base year."""
    base_years = get_distinct_years(
        get_first_support_years(grants).select(
            (F.col("support_year") - 1).alias("year")
        )
    )
    two_year_lead_window = Window.partitionBy("inn").orderBy("year").rangeBetween(2, 2)
    equity_share = share_of_assets(1300)
    changes = panel.withColumn(
        "observed_change", F.max(equity_share).over(two_year_lead_window) - equity_share
    ).dropna(subset="observed_change")
    headcounts = firm_months.groupBy(*FIRM_YEAR_KEY).agg(
        F.max(valid_headcount()).alias("headcount")
    )
    features = [
        *financial_features(),
        *age_features(),
        *section_features(),
        *one_hot_encode("year", base_years),
        F.log1p(coalesce_zero("headcount")),
        F.col("headcount").isNull(),
    ]
    return (
        build_matching_cases(filter_years(changes, base_years), grants)
        .join(headcounts, list(FIRM_YEAR_KEY), "left")
        .select(
            "inn",
            "support_year",
            "okved_section",
            "age",
            "headcount",
            F.col("line_1600").alias("assets"),
            "equity_ratio",
            "observed_change",
            "treated",
            feature_vector(features),
        )
    )
