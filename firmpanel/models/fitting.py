"""Fit a model on one DataFrame and score another, with fallbacks for degenerate training data.

Both DataFrames need a ``features`` vector column. The training data is scanned many times and
should be materialized first.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmpanel.functions.numbers import clip

_MIN_PROBABILITY = 1e-6


def with_probability(
    df: DataFrame,
    train_df: DataFrame,
    label: Column,
    output_col: str,
    reg_param: float = 1e-4,
) -> DataFrame:
    """Add the probability that ``label`` is true, strictly between 0 and 1, as ``output_col``.

    If the training data has only one class, every row gets the Laplace-smoothed positive rate.
    """
    labeled_df = train_df.select("features", label.cast("double").alias("label"))
    n_examples, n_positive = labeled_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if n_positive in (0, n_examples):
        return df.withColumn(output_col, F.lit((n_positive + 1) / (n_examples + 2)))
    # The 1 / n_examples term is a fixed prior, which only matters for small training sets.
    estimator = LogisticRegression(regParam=reg_param + 1 / n_examples, tol=1e-5)
    probability = vector_to_array(F.col("probability"))[1]
    clipped_probability = clip(probability, _MIN_PROBABILITY, 1 - _MIN_PROBABILITY)
    return (
        estimator.fit(labeled_df)
        .transform(df)
        .select(*df.columns, clipped_probability.alias(output_col))
    )


def with_prediction(
    df: DataFrame,
    train_df: DataFrame,
    label: Column,
    output_col: str,
    prior_weight: float = 1.0,
) -> DataFrame:
    """Add a ridge regression prediction of ``label`` as ``output_col``.

    Shrinkage towards the mean has about the weight of ``prior_weight`` training rows. Every row
    gets the mean if the label is constant, or zero if the training data is empty.
    """
    labeled_df = train_df.select("features", label.alias("label"))
    n_examples, mean, stddev = labeled_df.agg(
        F.count("*"), F.avg("label"), F.stddev_pop("label")
    ).first()
    if not stddev:
        return df.withColumn(output_col, F.lit(mean or 0.0))
    # MLlib divides regParam by the label's standard deviation.
    estimator = LinearRegression(
        regParam=stddev * prior_weight / n_examples,
        solver="normal",
        predictionCol=output_col,
    )
    return estimator.fit(labeled_df).transform(df)
