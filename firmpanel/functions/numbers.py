"""Numeric column expressions that handle null and invalid values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INFINITY = float("inf")


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above every number."""
    return F.abs(value) < _INFINITY


def valid_headcount() -> Column:
    """Return the ``headcount`` column where it is finite and non-negative, otherwise null."""
    headcount = F.col("headcount")
    return F.when((headcount >= 0) & is_finite(headcount), headcount)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows that match ``condition``, returning zero if none match."""
    return coalesce_zero(
        F.sum(F.when(condition, F.col(value) if isinstance(value, str) else value))
    )


def account(code: int) -> Column:
    """Return a statement line item, treating null as zero because firms leave zero lines blank."""
    return coalesce_zero(f"line_{code}")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient where the denominator is positive, otherwise null."""
    return numerator / F.when(denominator > 0, denominator)


def clip(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clip the value to ``[lower, upper]``, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def signed_log(value: Column) -> Column:
    """Return ``sign(value) * ln(1 + |value|)``, a log scale for amounts of any sign or size."""
    return F.signum(value) * F.log1p(F.abs(value))
