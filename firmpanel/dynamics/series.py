"""Monthly time series per firm: SCD Type 2 attribute history and gap filling.

Duplicate rows are aggregated first, so each firm's window partition holds at most one row per
calendar month regardless of how many input rows the firm has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmpanel.functions.months import period_start, row_period, year_and_month
from firmpanel.functions.numbers import valid_headcount
from firmpanel.operators.periods import last_period

TRACKED_ATTRIBUTES = ("region", "category", "main_okved")


def attribute_history(
    firm_months: DataFrame, attributes: Sequence[str] = TRACKED_ATTRIBUTES
) -> DataFrame:
    """Return one row per firm and run of consecutive months with unchanged ``attributes``.

    A month with multiple rows uses the minimum of each attribute. ``valid_to`` is exclusive: the
    first day after the run, or null if the run includes the latest month in the table.
    """
    period = F.col("period")
    firm_window = Window.partitionBy("inn").orderBy(period)
    attribute_values = F.struct(*attributes)

    def matches_adjacent_month(offset: int) -> Column:
        is_adjacent = (
            F.lead(period, offset).over(firm_window).eqNullSafe(period + offset)
        )
        return is_adjacent & F.lead(attribute_values, offset).over(
            firm_window
        ).eqNullSafe(attribute_values)

    is_run_start = F.col("opens")
    is_run_end = F.col("closes")
    return (
        firm_months.groupBy("inn", row_period().alias("period"))
        .agg(*(F.min(name).alias(name) for name in attributes))
        .withColumns(
            {"opens": ~matches_adjacent_month(-1), "closes": ~matches_adjacent_month(1)}
        )
        .filter(is_run_start | is_run_end)
        .withColumn(
            "last",
            F.when(is_run_end, period).otherwise(F.lead(period).over(firm_window)),
        )
        .filter(is_run_start)
        .select(
            "inn",
            period_start(period).alias("valid_from"),
            period_start(F.nullif(F.col("last"), last_period(firm_months)) + 1).alias(
                "valid_to"
            ),
            *attributes,
        )
    )


def fill_month_gaps(firm_months: DataFrame) -> DataFrame:
    """Return every month from each firm's first to its last, forward-filling headcount.

    A month's observed headcount is its maximum valid value. ``months_carried`` is the number of
    months since the value was observed.
    """
    period = F.col("period")
    observed_headcount = F.col("own_headcount")
    firm_window = Window.partitionBy("inn").orderBy(period)
    return (
        firm_months.groupBy("inn", row_period().alias("period"))
        .agg(F.max(valid_headcount()).alias("own_headcount"))
        .withColumns(
            {
                "headcount": F.last(observed_headcount, ignorenulls=True).over(
                    firm_window
                ),
                "known_at": F.max(F.when(observed_headcount.isNotNull(), period)).over(
                    firm_window
                ),
                "until": F.coalesce(F.lead(period).over(firm_window) - 1, period),
            }
        )
        .withColumn("filled", F.explode(F.sequence(period, "until")))
        .select(
            "inn",
            *year_and_month(F.col("filled")),
            (F.col("filled") == period).alias("observed"),
            "headcount",
            (F.col("filled") - F.col("known_at")).alias("months_carried"),
        )
    )
