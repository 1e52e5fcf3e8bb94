"""Stratified Cox proportional hazards model with Breslow ties, fitted by Newton-Raphson.

Each iteration is one aggregation query. Episodes are pre-aggregated by stratum, first period and
last period, and only those sums are exploded into periods. This avoids building firm-month rows or
collecting risk sets, and returns a single row of totals to the driver.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmpanel.functions.numbers import sum_where

# Convergence threshold on the expected log-likelihood gain of a step, per exit.
_TOLERANCE = 1e-17
# Minimum eigenvalue of the information matrix per exit, with standardized covariates. Below this
# the matrix is treated as singular: covariates are collinear, or a coefficient diverges.
_SINGULARITY_TOLERANCE = 1e-11
# Relative decreases in log likelihood below this are treated as round-off error.
_ROUNDOFF_TOLERANCE = 1e-12
# Larger exponents would overflow when the exponentials are summed.
_MAX_EXPONENT = 600.0


class HazardFit(NamedTuple):
    """Estimated coefficient and standard error for each covariate."""

    coefficients: list[float]
    std_errors: list[float]


class _PartialLikelihood(NamedTuple):
    log: float
    gradient: np.ndarray
    information: np.ndarray


def fit_cox_model(
    episodes: DataFrame, covariates: Sequence[str], stratum: str
) -> HazardFit | None:
    """Maximize the partial likelihood, or return None if it has no unique finite maximum.

    An episode is at risk from period ``first`` to ``last``, has constant ``covariates``, and may
    end in an exit (``exits``). Null ``stratum`` values form their own stratum. ``episodes`` is
    scanned once per iteration, so it should be materialized.
    """
    n_exits, means, stddevs, ranges = episodes.agg(
        F.count_if("exits"),
        F.array(*map(F.avg, covariates)),
        F.array(*map(F.stddev_pop, covariates)),
        F.array(*(F.max(name) - F.min(name) for name in covariates)),
    ).first()
    if not n_exits or not all(ranges):
        return None
    scaled = [
        (F.col(name) - mean) / stddev
        for name, mean, stddev in zip(covariates, means, stddevs)
    ]
    scaled_ranges = np.divide(ranges, stddevs)
    estimate = np.zeros(len(covariates))
    likelihood = _compute_partial_likelihood(episodes, scaled, estimate, stratum)
    while (
        np.linalg.eigvalsh(likelihood.information)[0] > _SINGULARITY_TOLERANCE * n_exits
    ):
        covariance = np.linalg.inv(likelihood.information)
        step = covariance @ likelihood.gradient
        if step @ likelihood.gradient < _TOLERANCE * n_exits:
            unscaled = (
                np.array([estimate + step, np.sqrt(covariance.diagonal())]) / stddevs
            )
            return HazardFit(*unscaled.tolist())
        # Cap the step size: far from the maximum, a full Newton step can overshoot arbitrarily.
        step *= min(
            1,
            (20 + np.abs(estimate) @ scaled_ranges / 2)
            / (np.abs(step) @ scaled_ranges),
        )
        if np.abs(estimate + step) @ scaled_ranges > _MAX_EXPONENT:
            break
        min_loglik = likelihood.log - _ROUNDOFF_TOLERANCE * (
            abs(likelihood.log) + n_exits
        )
        while (
            likelihood := _compute_partial_likelihood(
                episodes, scaled, estimate + step, stratum
            )
        ).log < min_loglik:
            step /= 2
        estimate += step
    return None


def _compute_partial_likelihood(
    episodes: DataFrame,
    covariates: list[Column],
    coefficients: np.ndarray,
    stratum: str,
) -> _PartialLikelihood:
    exits = F.col("exits")
    indices = range(len(covariates))
    pairs = list(combinations_with_replacement(indices, 2))
    linear_predictor = sum(
        x * beta for x, beta in zip(covariates, coefficients.tolist())
    )
    risk = F.exp(linear_predictor)
    risk_exprs = {
        "risk": risk,
        **{f"risk_{i}": risk * covariates[i] for i in indices},
        **{f"risk_{i}_{j}": risk * covariates[i] * covariates[j] for i, j in pairs},
    }
    exit_exprs = {
        "n": F.lit(1),
        "exponent": linear_predictor,
        **{f"term_{i}": covariates[i] for i in indices},
    }
    interval_sums = episodes.groupBy(stratum, "first", "last").agg(
        *(F.sum(value).alias(name) for name, value in risk_exprs.items()),
        *(sum_where(exits, value).alias(name) for name, value in exit_exprs.items()),
    )
    risk_sets = (
        interval_sums.withColumn("period", F.explode(F.sequence("first", "last")))
        .groupBy(stratum, "period")
        .agg(
            *(F.sum(name).alias(name) for name in risk_exprs),
            *(
                sum_where(F.col("period") == F.col("last"), name).alias(name)
                for name in exit_exprs
            ),
        )
        .filter(F.col("n") > 0)
    )
    n = F.col("n")
    means = [F.col(f"risk_{i}") / F.col("risk") for i in indices]
    covariances = [
        F.col(f"risk_{i}_{j}") / F.col("risk") - means[i] * means[j] for i, j in pairs
    ]
    loglik, gradient, upper_triangle = risk_sets.agg(
        F.sum(F.col("exponent") - n * F.log("risk")),
        F.array(*(F.sum(F.col(f"term_{i}") - n * means[i]) for i in indices)),
        F.array(*(F.sum(n * covariance) for covariance in covariances)),
    ).first()
    information = np.zeros((len(covariates), len(covariates)))
    for (i, j), value in zip(pairs, upper_triangle):
        information[i, j] = information[j, i] = value
    return _PartialLikelihood(loglik, np.array(gradient), information)
