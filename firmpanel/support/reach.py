"""Support coverage among registered firms: recipient counts, amounts and inequality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmpanel.functions.numbers import coalesce_zero, ratio
from firmpanel.operators.distributions import gini_coefficients
from firmpanel.operators.joins import join_null_safe
from firmpanel.schemas import FIRM_YEAR_KEY
from firmpanel.sources.scratch import materialize
from firmpanel.support.treatment import support_by_firm_year

_GROUP_KEYS = ["year", "dimension", "group_value"]
_TOTAL_COLUMNS = ["n_firms", "n_recipients", "n_first_time", "amount"]


def support_reach(firm_years: DataFrame, grants: DataFrame) -> DataFrame:
    """Aggregate yearly support by ``region``, size ``category``, 2-digit ``industry`` and ``all``.

    Each group reports its counts of firms, recipients and first-time recipients, and the exact
    ``amount``. ``amount_share`` divides that by the year's total support, including support to
    recipients outside the register. ``gini`` treats firms without support, and firms whose
    repayments exceed their grants, as receiving zero. Null values form their own group.
    """
    yearly_support = support_by_firm_year(grants)
    support_amounts = materialize(
        yearly_support.select(*FIRM_YEAR_KEY, "amount", "first_support_year")
    )
    dimensions = {
        "region": F.col("region"),
        "category": F.col("prefer_category"),
        "industry": F.substring("main_okved", 1, 2),
        "all": F.lit(None),
    }
    dimension_map = F.map_from_arrays(
        F.lit(list(dimensions)), F.array(*dimensions.values())
    )
    # Most firms receive no support, so grouping by amount collapses them into one row per group.
    by_amount = materialize(
        firm_years.join(support_amounts, list(FIRM_YEAR_KEY), "left")
        .select(
            "year",
            "amount",
            "first_support_year",
            F.explode(dimension_map).alias(*_GROUP_KEYS[1:]),
        )
        .groupBy(*_GROUP_KEYS, F.greatest("amount", F.lit(0)).alias("kept"))
        .agg(
            F.count("*").alias("n_firms"),
            F.count("first_support_year").alias("n_recipients"),
            F.count_if(F.col("first_support_year") == F.col("year")).alias(
                "n_first_time"
            ),
            coalesce_zero(F.sum("amount")).alias("amount"),
        )
    )
    group_totals = by_amount.groupBy(*_GROUP_KEYS).agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    )
    year_totals = support_amounts.groupBy("year").agg(
        F.sum("amount").cast("double").alias("year_amount")
    )
    ginis = gini_coefficients(by_amount, _GROUP_KEYS, F.col("kept"), F.col("n_firms"))
    amount_share = ratio(F.col("amount").cast("double"), F.col("year_amount"))
    return (
        join_null_safe(group_totals, ginis, _GROUP_KEYS)
        # Safe to broadcast: one row per calendar year.
        .join(F.broadcast(year_totals), "year", "left").select(
            *_GROUP_KEYS, *_TOTAL_COLUMNS, amount_share.alias("amount_share"), "gini"
        )
    )
