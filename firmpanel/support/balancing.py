"""Entropy balancing (Hainmueller, 2012) for many groups in parallel.

Donor weights are positive, sum to one, and are as uniform as possible subject to matching the
group's ``target``. They have the form ``exp(tilt . deviations - shift)``, where the deviations are
a donor's ``past`` minus the target, so only the tilt needs to be solved for. Each Newton iteration
runs one aggregation over the donors of all groups, then a small per-group update on the executors.
"""

from collections.abc import Iterator, Sequence
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmpanel.operators.conform import union_by_name
from firmpanel.operators.joins import join_lookup
from firmpanel.sources.scratch import materialize

# An L2 penalty keeps the tilt finite when no weighting of donors can match the target. It is
# relative to the donors' mean squared deviation, so it is equally weak at low and high variance.
_PENALTY = 1e-3
_TOLERANCE = 1e-4
# If a step this small does not improve the objective, floating-point precision is exhausted.
_MIN_STEP_SIZE = 1e-9


def balance(
    donors: DataFrame, targets: DataFrame, keys: Sequence[str], n_lags: int
) -> DataFrame:
    """Return ``targets`` with each group's fitted ``tilt`` and ``shift`` and a ``converged`` flag.

    Each group iterates until it meets the tolerance or stops improving. ``converged`` is null for
    groups without donors. ``donors`` is scanned on every iteration, so it should be materialized.
    """
    zeros = F.lit([0.0] * n_lags)
    initial_state = {
        **dict.fromkeys(["tilt", "trial_tilt", "mean"], zeros),
        **dict.fromkeys(["shift", "trial_shift", "penalty", "radius"], F.lit(0.0)),
        "covariance": F.array_repeat(zeros, n_lags),
        "lowest": F.lit(float("inf")),
        "searching": F.lit(True),
        "converged": F.lit(None).cast("boolean"),
    }
    groups = materialize(targets.withColumns(initial_state))
    trial_cols = [
        F.col("trial_tilt").alias("tilt"),
        F.col("trial_shift").alias("shift"),
    ]
    moments = _weighted_moments(n_lags).alias("moments")
    while not (active_groups := groups.filter("searching")).isEmpty():
        trial_donors = join_lookup(
            donors, active_groups.select(*keys, "target", *trial_cols), keys
        )
        # Union and aggregate: a join would square Spark's size estimate on every iteration.
        unioned = union_by_name([groups, trial_donors.groupBy(*keys).agg(moments)])
        merge_exprs = (
            F.first(name, True).alias(name)
            for name in unioned.columns
            if name not in keys
        )
        merged = unioned.groupBy(*keys).agg(*merge_exprs)
        groups = materialize(
            merged.mapInArrow(_apply_newton_steps, merged.drop("moments").schema)
        )
    return groups.select(*targets.columns, "tilt", "shift", "converged")


def donor_weight(n_lags: int) -> Column:
    """Return the weight expression for donors joined to the output of :func:`balance`."""
    terms = [
        F.col("tilt")[lag] * deviation
        for lag, deviation in enumerate(_lag_deviations(n_lags))
    ]
    return F.exp(sum(terms) - F.col("shift"))


def _lag_deviations(n_lags: int) -> list[Column]:
    return [F.col("past")[lag] - F.col("target")[lag] for lag in range(n_lags)]


def _weighted_moments(n_lags: int) -> Column:
    """Aggregate the total weight and the weighted sums of deviations and their cross products."""
    weight = donor_weight(n_lags)
    deviations = _lag_deviations(n_lags)

    def weighted_sums(factor: Column) -> Column:
        return F.array(*(F.sum(factor * deviation) for deviation in deviations))

    return F.struct(
        F.sum(weight).alias("total"),
        weighted_sums(weight).alias("first"),
        F.array(*(weighted_sums(weight * deviation) for deviation in deviations)).alias(
            "second"
        ),
    )


def _apply_newton_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = [SimpleNamespace(**row) for row in batch.to_pylist()]
        for group in groups:
            group.searching = bool(group.moments) and _take_newton_step(
                group, **group.moments
            )
        schema = batch.drop_columns("moments").schema
        yield pa.RecordBatch.from_pylist([vars(group) for group in groups], schema)


def _take_newton_step(
    group: SimpleNamespace, total: float, first: list, second: list
) -> bool:
    """Apply one trust-region Newton step to ``group`` in place and return whether to continue."""
    trial_tilt, first, second = map(np.array, (group.trial_tilt, first, second))
    if group.lowest == np.inf:
        mean_square = max(np.trace(second) / total / len(trial_tilt), _TOLERANCE**2)
        group.penalty, group.radius = _PENALTY * mean_square, 4 / np.sqrt(mean_square)
    log_total = group.trial_shift + np.log(total)
    objective = log_total + group.penalty / 2 * trial_tilt @ trial_tilt
    if objective < group.lowest:
        group.tilt, group.shift, group.lowest = group.trial_tilt, log_total, objective
        group.mean = (first / total).tolist()
        group.covariance = (second / total - np.outer(group.mean, group.mean)).tolist()
        group.radius *= 2
    else:
        group.radius = np.linalg.norm(trial_tilt - group.tilt) / 4

    gradient = group.penalty * np.array(group.tilt) + group.mean
    step = -np.linalg.solve(
        group.penalty * np.eye(len(trial_tilt)) + group.covariance, gradient
    )
    step *= group.radius / max(np.linalg.norm(step), group.radius)
    group.trial_tilt = (step + group.tilt).tolist()
    group.trial_shift = group.shift + step @ group.mean
    group.converged = bool(np.abs(gradient).max() <= _TOLERANCE)
    return not group.converged and bool(group.radius > _MIN_STEP_SIZE)
