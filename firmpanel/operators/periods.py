"""Year and month coverage of a table, and filters that prune ``year=/month=`` partitions.

The lists collected to the driver are bounded by the number of calendar months, not by data volume.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmpanel.functions.months import row_period


def get_distinct_years(df: DataFrame) -> list[int]:
    """Return the distinct years in ``df``, in ascending order."""
    return sorted(year for (year,) in df.select("year").distinct().collect())


def filter_years(df: DataFrame, years: Iterable[int]) -> DataFrame:
    """Keep the rows in the given years."""
    return df.filter(F.col("year").isin(sorted(set(years))))


def filter_matching_months(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Keep the rows of ``df`` whose calendar month appears in ``reference_df``."""
    periods = sorted(
        period for (period,) in reference_df.select(row_period()).distinct().collect()
    )
    pruned_df = filter_years(df, (period // 12 for period in periods))
    return pruned_df.filter(row_period().isin(periods))


def first_period(firm_months: DataFrame) -> Column:
    """Return the earliest period as a scalar subquery."""
    return firm_months.agg(F.min(row_period())).scalar()


def last_period(firm_months: DataFrame) -> Column:
    """Return the latest period as a scalar subquery."""
    return firm_months.agg(F.max(row_period())).scalar()


def build_calendar(firm_months: DataFrame) -> DataFrame:
    """Return every ``period`` from the earliest to the latest, including those with no rows."""
    periods_df = firm_months.agg(
        F.sequence(F.min(row_period()), F.max(row_period())).alias("periods")
    )
    return periods_df.select(F.explode("periods").alias("period"))
