"""K-means clustering of firm-years by balance sheet structure and profitability."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmpanel.models.features import feature_vector, share_of_assets
from firmpanel.schemas import FIRM_YEAR_KEY
from firmpanel.sources.scratch import materialize

# Feature name -> account line to express as a share of total assets.
SEGMENT_FEATURES = {
    "equity_share": 1300,
    "fixed_share": 1100,
    "long_debt_share": 1400,
    "profit_share": 2400,
}


def firm_segments(
    panel_df: DataFrame, n_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Return each panel row's four asset shares and the index of its nearest cluster centroid."""
    share_cols = [
        share_of_assets(code).alias(name) for name, code in SEGMENT_FEATURES.items()
    ]
    shares_df = materialize(panel_df.select(*FIRM_YEAR_KEY, *share_cols))
    if shares_df.isEmpty():
        return shares_df.withColumn("segment", F.lit(0))
    features_df = shares_df.select("*", feature_vector(map(F.col, SEGMENT_FEATURES)))
    # Every iteration lowers the k-means cost, so the tolerance is the only stopping criterion needed.
    estimator = KMeans(
        k=n_segments, seed=seed, maxIter=2**31 - 1, tol=1e-3, predictionCol="segment"
    )
    return estimator.fit(features_df).transform(features_df).drop("features")
