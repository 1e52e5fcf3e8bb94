"""Effect of support on the equity ratio, with firm and industry-year fixed effects.

Firm effects are absorbed by demeaning within each firm. This leaves a linear system with one
unknown per cell (year and industry section), which is solved by the conjugate gradient method for
both the treatment and the outcome. The solver is matrix-free and stores its vectors in DataFrames,
so only a few scalars are collected to the driver regardless of the number of cells.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmpanel.functions.numbers import coalesce_zero
from firmpanel.operators.joins import join_lookup
from firmpanel.sources.scratch import materialize
from firmpanel.support.treatment import with_support_year

# The effect is not identified if the residual variation in the treatment is below this threshold.
_MIN_VARIATION = 1e-6
# The solver converges once the squared residual falls to this fraction of the within-firm
# variation, or to the round-off error of the raw values.
_TOLERANCE = 1e-21
_ROUNDOFF_TOLERANCE = 1e-28

_VARIABLES = ("treatment", "outcome")


def _demean_by_firm(value: Column) -> Column:
    return value - F.avg(value).over(Window.partitionBy("inn"))


def fixed_effects_estimate(panel: DataFrame, grants: DataFrame) -> DataFrame:
    """Return one row with the panel size, the effect and its firm-clustered standard error."""
    treatment_indicator = F.coalesce(
        F.col("year") >= F.col("support_year"), F.lit(False)
    ).cast("double")
    raw_values = dict(zip(_VARIABLES, (treatment_indicator, F.col("equity_ratio"))))
    demeaned_df = materialize(
        with_support_year(panel, grants).select(
            "inn",
            F.concat_ws(":", "year", "okved_section").alias("cell"),
            *(_demean_by_firm(value).alias(name) for name, value in raw_values.items()),
            *(value.alias(f"raw_{name}") for name, value in raw_values.items()),
        )
    )
    residuals = (
        _demean_by_firm(F.col(name) - F.col(f"{name}_x")).alias(name)
        for name in _VARIABLES
    )
    treatment, outcome = map(F.col, _VARIABLES)
    firm_stats = materialize(
        join_lookup(demeaned_df, _solve_cell_intercepts(demeaned_df), ["cell"])
        .select("inn", *residuals)
        .groupBy("inn")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(treatment * treatment).alias("variation"),
            F.sum(treatment * outcome).alias("covariation"),
        )
    )
    variation = F.when(F.sum("variation") >= _MIN_VARIATION, F.sum("variation"))
    effect = F.lit(firm_stats.agg(F.sum("covariation") / variation).first()[0]).cast(
        "double"
    )
    score = F.col("covariation") - effect * F.col("variation")
    return firm_stats.agg(
        coalesce_zero(F.sum("n_rows")).alias("n_rows"),
        F.count("*").alias("n_firms"),
        effect.alias("effect"),
        (F.sqrt(F.sum(score**2)) / variation).alias("std_error"),
    )


@dataclass
class _ConjugateGradientState:
    """Scalar state of a conjugate gradient solve, in the Chronopoulos and Gear (1989) variant.

    This variant needs only one reduction per iteration. The vectors are columns of the cell table:
    the solution ``x``, the residual ``r``, the search direction ``p``, and the products of the
    system matrix with ``p`` (``s``) and with the residual divided by cell size (``w``).
    """

    name: str
    limit: float
    norm: float = float("inf")
    step: float = 1.0

    def vector(self, symbol: str) -> Column:
        return F.col(f"{self.name}_{symbol}")

    def sums(self) -> Column:
        preconditioned = self.vector("r") / F.col("n_rows")
        return F.array(
            *(
                coalesce_zero(F.sum(preconditioned * self.vector(symbol)))
                for symbol in "rw"
            )
        )

    def advance(self, norm: float, energy: float) -> dict[str, Column]:
        """Run one iteration and return the updated vector columns, or an empty dict if converged."""
        beta = norm / self.norm
        curvature = energy - beta * norm / self.step
        if not (norm > self.limit and curvature > 0):
            return {}
        self.norm, self.step = norm, norm / curvature
        x, r, p, s, w = map(self.vector, "xrpsw")
        p = r / F.col("n_rows") + beta * p
        s = w + beta * s
        updated = {"x": x + self.step * p, "r": r - self.step * s, "p": p, "s": s}
        return {f"{self.name}_{symbol}": vector for symbol, vector in updated.items()}


def _solve_cell_intercepts(demeaned_df: DataFrame) -> DataFrame:
    """Solve for the ``treatment_x`` and ``outcome_x`` intercepts of each ``cell``."""
    thresholds = (
        coalesce_zero(
            F.sum(
                _TOLERANCE * F.col(name) ** 2
                + _ROUNDOFF_TOLERANCE * F.col(f"raw_{name}") ** 2
            )
        )
        for name in _VARIABLES
    )
    solvers = list(
        map(_ConjugateGradientState, _VARIABLES, demeaned_df.agg(*thresholds).first())
    )
    paths = materialize(_aggregate_firm_paths(demeaned_df))
    cells = demeaned_df.groupBy("cell").agg(
        F.count("*").alias("n_rows"),
        *(F.sum(name).alias(f"{name}_r") for name in _VARIABLES),
    )
    vectors = {
        f"{name}_{symbol}": F.lit(0.0) for name in _VARIABLES for symbol in "xps"
    }
    while vectors:
        cells = materialize(_with_matvec_product(cells.withColumns(vectors), paths))
        inner_products = cells.agg(*(solver.sums() for solver in solvers)).first()
        vectors = solvers[0].advance(*inner_products[0]) | solvers[1].advance(
            *inner_products[1]
        )
    return cells.select("cell", *(f"{name}_x" for name in _VARIABLES))


def _aggregate_firm_paths(demeaned_df: DataFrame) -> DataFrame:
    """Group firms by ``path``, their sorted array of cells, and explode to one row per ``cell``.

    A path has one cell per year. Its ``weight`` is its firm count divided by its number of years.
    """
    return (
        demeaned_df.groupBy("inn")
        .agg(F.sort_array(F.collect_list("cell")).alias("path"))
        .groupBy("path")
        .agg((F.count("*") / F.size("path")).alias("weight"))
        .withColumn("cell", F.explode("path"))
    )


def _with_matvec_product(cells: DataFrame, paths: DataFrame) -> DataFrame:
    """Compute ``w``: split each cell's residual across its rows, demean by firm and sum by cell."""
    residuals = {f"{name}_w": F.col(f"{name}_r") for name in _VARIABLES}
    coefficient = -F.col("weight") / F.col("n_rows")
    firm_means = (
        paths.join(cells, "cell")
        .groupBy("path")
        .agg(
            *(
                F.sum(coefficient * residual).alias(name)
                for name, residual in residuals.items()
            )
        )
        .select(F.explode("path").alias("cell"), *residuals)
    )
    terms = cells.withColumns(residuals).unionByName(
        firm_means, allowMissingColumns=True
    )
    sums = (F.sum(name).alias(name) for name in terms.columns if name != "cell")
    return terms.groupBy("cell").agg(*sums)
