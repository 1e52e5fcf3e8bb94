"""Numeric features for panel rows. Features are never null, so models do not drop any rows."""

from collections.abc import Iterable
from string import ascii_uppercase

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F

from firmpanel.functions.numbers import account, clip, coalesce_zero, signed_log


def feature_vector(features: Iterable[Column]) -> Column:
    """Assemble the ``features`` vector column that MLlib expects."""
    values = F.array(*(feature.cast("double") for feature in features))
    return array_to_vector(values).alias("features")


def share_of_assets(code: int) -> Column:
    """Divide an account line by total assets, clipped so that reporting errors cannot dominate."""
    return clip(account(code) / F.col("line_1600"), -1.0, 1.0)


def one_hot_encode(col_name: str, categories: Iterable) -> list[Column]:
    """Return one indicator per category; nulls and other values form the reference level."""
    return [F.col(col_name).eqNullSafe(category) for category in categories]


def section_features() -> list[Column]:
    """One-hot encode the industry section."""
    return one_hot_encode("okved_section", ascii_uppercase)


def age_features() -> list[Column]:
    """Return log firm age, a young-firm indicator and a missing-age indicator."""
    age = F.col("age")
    return [F.log1p(F.greatest(age, F.lit(0))), coalesce_zero(age) <= 3, age.isNull()]


def financial_features() -> list[Column]:
    """Return features for size, solvency, profitability and balance sheet structure."""
    log_assets = signed_log(account(1600))
    return [
        log_assets,
        log_assets * log_assets,
        signed_log(account(2110)),
        account(1300) < 0,
        account(2400) < 0,
        *map(share_of_assets, (1100, 1250, 1300, 1400, 1510, 2400)),
    ]
