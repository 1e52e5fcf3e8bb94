"""Predict the risk that a firm exits the register within a year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmpanel.functions.numbers import coalesce_zero, valid_headcount
from firmpanel.models.features import age_features, feature_vector, financial_features
from firmpanel.models.fitting import with_probability
from firmpanel.operators.periods import filter_years
from firmpanel.schemas import FIRM_YEAR_KEY
from firmpanel.sources.scratch import materialize


def predict_exit_risk(
    panel_df: DataFrame, firm_months_df: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Return the ``risk`` and the ``exited`` label for firms in the December register of ``years``.

    A logistic regression is trained on the years before the earliest of ``years``. Features come
    from the firm-year's statement and December headcount, and nothing later; the dissolution date
    would leak the label. The register must cover the December after the last year.
    """
    join_keys = list(FIRM_YEAR_KEY)
    december_df = (
        firm_months_df.filter(F.col("month") == 12)
        .groupBy(*join_keys)
        .agg(F.max(valid_headcount()).alias("headcount"))
    )
    survivors_df = december_df.select("inn", F.col("year") - 1, F.lit(True)).toDF(
        *join_keys, "stayed"
    )
    headcount_features = [
        F.log1p(coalesce_zero("headcount")),
        F.col("headcount").isNull(),
    ]
    features_df = materialize(
        panel_df.filter(F.col("year") <= max(years))
        .join(december_df, join_keys)
        .join(survivors_df, join_keys, "left")
        .select(
            *join_keys,
            F.col("stayed").isNull().alias("exited"),
            feature_vector(financial_features() + age_features() + headcount_features),
        )
    )
    train_df = features_df.filter(F.col("year") < min(years))
    scored_df = with_probability(
        filter_years(features_df, years), train_df, F.col("exited"), "risk"
    )
    return scored_df.drop("features")
