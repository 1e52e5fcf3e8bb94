"""Estimate the probability that a firm first receives support in the following year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmpanel.models.features import (
    age_features,
    feature_vector,
    financial_features,
    one_hot_encode,
    section_features,
)
from firmpanel.models.fitting import with_probability
from firmpanel.operators.periods import filter_years
from firmpanel.schemas import FIRM_YEAR_KEY
from firmpanel.sources.scratch import materialize
from firmpanel.support.treatment import with_support_year


def support_propensity(
    panel_df: DataFrame, grants_df: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Return a ``propensity`` score for each row in ``years`` whose firm is not yet treated.

    Fits a logistic regression on the row's year, section, age and financials. Scores used for
    matching and weighting should balance this same sample, so the model is trained on all rows.
    """
    support_year = F.col("support_year")
    year = F.col("year")
    features = financial_features() + age_features() + section_features()
    features_df = materialize(
        with_support_year(filter_years(panel_df, years), grants_df)
        .filter(support_year.isNull() | (support_year > year))
        .select(
            *FIRM_YEAR_KEY,
            support_year.eqNullSafe(year + 1).alias("treated"),
            feature_vector(features + one_hot_encode("year", years)),
        )
    )
    return with_probability(
        features_df, features_df, F.col("treated"), "propensity"
    ).drop("features")
