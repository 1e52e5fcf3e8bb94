"""Predict the publisher's outlier flag for implausible statements in later years."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmpanel.functions.numbers import account
from firmpanel.models.features import feature_vector, share_of_assets
from firmpanel.models.fitting import with_probability
from firmpanel.schemas import FIRM_YEAR_KEY
from firmpanel.sources.scratch import materialize


def _plausibility_features() -> list[Column]:
    """Return features for income statement lines relative to assets and balance sheet imbalance."""

    def log_magnitude(amount: Column) -> Column:
        return F.log1p(F.abs(amount))

    log_assets = log_magnitude(account(1600))
    log_ratios = [
        log_magnitude(account(code)) - log_assets for code in (2110, 2120, 2200, 2400)
    ]
    return [
        log_assets,
        log_magnitude(account(1600) - account(1700)),
        share_of_assets(1300),
        *(
            F.greatest(log_ratio - knot, F.lit(0.0))
            for log_ratio in log_ratios
            for knot in (0, 2, 4)
        ),
    ]


def score_outliers(panel_df: DataFrame, from_year: int) -> DataFrame:
    """Return a ``score`` from 0 to 1 for each row from ``from_year`` on, trained on earlier labels."""
    features_df = materialize(
        panel_df.select(
            *FIRM_YEAR_KEY, "outlier", feature_vector(_plausibility_features())
        )
    )
    label = F.col("outlier").cast("int")
    is_scored_year = F.col("year") >= from_year
    train_df = features_df.filter(~is_scored_year & label.isin(0, 1))
    return with_probability(
        features_df.filter(is_scored_year), train_df, label, "score"
    ).drop("features")
