"""Encode months as consecutive integers ("periods") so runs and gaps can span year boundaries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def row_period() -> Column:
    """Return the period for a row's ``year`` and ``month`` columns."""
    return F.col("year") * 12 + F.col("month") - 1


def date_period(date: Column) -> Column:
    """Convert a date to its period."""
    return F.year(date) * 12 + F.month(date) - 1


def utc_period(timestamp: Column) -> Column:
    """Convert a timestamp to its period in UTC, regardless of the session time zone."""
    epoch_day = F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    return date_period(F.date_from_unix_date(epoch_day))


def period_year(period: Column) -> Column:
    """Return the year of a period."""
    return F.floor(period / 12).cast("int")


def period_month(period: Column) -> Column:
    """Return the month of a period, from 1 to 12."""
    return (period % 12 + 1).cast("int")


def period_start(period: Column) -> Column:
    """Return the first day of a period."""
    return F.make_date(period_year(period), period_month(period), F.lit(1))


def year_and_month(period: Column) -> list[Column]:
    """Split a period into ``year`` and ``month`` columns."""
    return [period_year(period).alias("year"), period_month(period).alias("month")]


def month_bitmask() -> Column:
    """Aggregate a group's months into a bitmask in which month ``m`` sets bit ``m``."""
    return F.bit_or(F.expr("shiftleft(1, month)"))
