"""Impute missing firm-year headcounts from financial statements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmpanel.functions.numbers import account, clip, valid_headcount
from firmpanel.models.features import (
    feature_vector,
    financial_features,
    section_features,
)
from firmpanel.models.fitting import with_prediction
from firmpanel.schemas import FIRM_YEAR_KEY
from firmpanel.sources.scratch import materialize

# Firms whose taxpayer number ends in one of these digits form the holdout set for evaluation.
HOLDOUT_DIGITS = ("0", "1")

# Upper bound on log headcount, above that of any real firm; it keeps predictions finite.
_MAX_LOG_HEADCOUNT = 20.0


def impute_headcount(panel_df: DataFrame, firm_months_df: DataFrame) -> DataFrame:
    """Return the mean reported ``headcount`` and a ``predicted`` one for panel rows in the register.

    The model is linear on the log scale, so errors are relative and large firms do not dominate.
    """
    join_keys = list(FIRM_YEAR_KEY)
    reported_df = firm_months_df.groupBy(*join_keys).agg(
        F.avg(valid_headcount()).alias("headcount")
    )
    # Cap revenue and costs relative to assets, as the income statement may be in the wrong unit.
    amount_cap = 30 * account(1600)
    activity_features = [
        feature
        for amount in (F.abs(account(code)) for code in (2110, 2120, 2220))
        for feature in (
            F.log1p(F.least(amount, amount_cap)),
            amount == 0,
            amount > amount_cap,
        )
    ]
    features_df = materialize(
        panel_df.join(reported_df, join_keys).select(
            *join_keys,
            "headcount",
            F.right("inn", F.lit(1)).isin(*HOLDOUT_DIGITS).alias("held_out"),
            feature_vector(
                financial_features() + activity_features + section_features()
            ),
        )
    )
    train_df = features_df.filter(F.col("headcount").isNotNull() & ~F.col("held_out"))
    return (
        with_prediction(features_df, train_df, F.log1p("headcount"), "predicted")
        .withColumn(
            "predicted", F.expm1(clip(F.col("predicted"), 0.0, _MAX_LOG_HEADCOUNT))
        )
        .drop("features")
    )
