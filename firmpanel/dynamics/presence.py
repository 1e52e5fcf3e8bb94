"""Firm presence in the register: spells, monthly entries and exits, and survival."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmpanel.functions.months import (
    month_bitmask,
    period_start,
    period_year,
    row_period,
    year_and_month,
)
from firmpanel.functions.numbers import sum_where
from firmpanel.operators.periods import first_period, last_period
from firmpanel.schemas import FIRM_YEAR_KEY
from firmpanel.sources.scratch import materialize


def _compute_spells(firm_months: DataFrame) -> DataFrame:
    """Return ``inn``, ``spell_no`` and the ``first`` and ``last`` period of each continuous spell.

    Each firm-year is first aggregated into a month bitmask. Runs within a year are derived from
    the bitmask, so the window that merges them across years sees about one row per firm-year.
    """
    months_mask = F.col("months")
    month = F.col("month")
    is_run_start = (F.getbit(months_mask, month) == 1) & (
        F.getbit(months_mask, month - 1) == 0
    )
    # Count trailing ones: adding one flips them and the next higher zero bit.
    shifted_mask = F.expr("shiftright(months, month)")
    run_length = F.bit_count(shifted_mask.bitwiseXOR(shifted_mask + 1)) - 1
    firm_window = Window.partitionBy("inn").orderBy("first")
    continues_spell = F.col("first").eqNullSafe(F.lag("last").over(firm_window) + 1)
    return (
        firm_months.groupBy(*FIRM_YEAR_KEY)
        .agg(month_bitmask().alias("months"))
        .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .filter(is_run_start)
        .select(
            "inn",
            row_period().alias("first"),
            (row_period() + run_length - 1).alias("last"),
        )
        .withColumn("opens_spell", ~continues_spell)
        .withColumn("spell_no", F.count_if("opens_spell").over(firm_window).cast("int"))
        .groupBy("inn", "spell_no")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )


def registry_spells(firm_months: DataFrame) -> DataFrame:
    """Return one row per firm and spell of consecutive months, with the gap since the prior one."""
    first, last = F.col("first"), F.col("last")
    previous_last = F.lag(last).over(Window.partitionBy("inn").orderBy("spell_no"))
    return _compute_spells(firm_months).select(
        "inn",
        "spell_no",
        period_start(first).alias("start_month"),
        period_start(last).alias("end_month"),
        (last - first + 1).alias("n_months"),
        (first - previous_last - 1).alias("gap_before"),
        (last == last_period(firm_months)).alias("ongoing"),
    )


def monthly_entry_exit(firm_months: DataFrame) -> DataFrame:
    """Count the firms present, entering, re-entering and exiting in each month after the first."""
    period = F.col("period")
    first = F.col("first")
    last = F.col("last")
    is_first_spell = F.col("is_debut")
    # Pre-aggregate spells with the same dates before exploding them into months.
    spell_counts = _compute_spells(firm_months).groupBy(
        first, last, (F.col("spell_no") == 1).alias("is_debut")
    )
    spell_counts = materialize(spell_counts.count())
    calendar = spell_counts.agg(F.sequence(F.min(first), F.max(last)).alias("periods"))
    return (
        spell_counts.withColumn("period", F.explode(F.sequence(first, last + 1)))
        .unionByName(
            calendar.select(F.posexplode("periods").alias("place", "period")), True
        )
        .groupBy(period)
        .agg(
            sum_where(period <= last, "count").alias("n_firms"),
            sum_where((period == first) & is_first_spell, "count").alias("n_entered"),
            sum_where((period == first) & ~is_first_spell, "count").alias("n_returned"),
            sum_where(period > last, "count").alias("n_left"),
            F.max("place").alias("place"),
        )
        .filter(F.col("place") > 0)
        .select(*year_and_month(period), "n_firms", "n_entered", "n_returned", "n_left")
    )


def entry_cohort_survival(firm_months: DataFrame) -> DataFrame:
    """Estimate Kaplan-Meier survival in the register by entry year and months since entry.

    Firms present in the first month are excluded because their entry was not observed. Firms
    present in the last month are right-censored: they count as at risk but not as exits.
    """
    first, last = F.col("first"), F.col("last")
    cohort_window = Window.partitionBy("entry_year")
    n_ended = F.col("n_exited") + F.col("n_censored")
    n_at_risk = F.sum(n_ended).over(cohort_window.orderBy(F.desc("duration")))
    conditional_survival = (F.col("n_at_risk") - F.col("n_exited")) / F.col("n_at_risk")
    return (
        firm_months.groupBy("inn")
        .agg(F.min(row_period()).alias("first"), F.max(row_period()).alias("last"))
        .filter(first > first_period(firm_months))
        .withColumn("censored", last == last_period(firm_months))
        .groupBy(
            period_year(first).alias("entry_year"), (last - first + 1).alias("duration")
        )
        .agg(
            F.count_if(~F.col("censored")).alias("n_exited"),
            F.count_if("censored").alias("n_censored"),
        )
        .select(
            "entry_year",
            "duration",
            n_at_risk.alias("n_at_risk"),
            "n_exited",
            "n_censored",
        )
        .withColumn(
            "survival",
            F.product(conditional_survival).over(cohort_window.orderBy("duration")),
        )
    )
