"""Firm counts and revenue shares by two-digit industry code."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmpanel.functions.numbers import is_finite, sum_where

_DIMENSIONS = ("region", "industry", "prefer_category")


def two_digit_industry(code_col: str) -> Column:
    """Extract the industry class from a code column, e.g. ``47`` from ``47.11.2``."""
    return F.substring(code_col, 1, 2).alias("industry")


def region_industry_cube(firm_years_df: DataFrame) -> DataFrame:
    """Count firms and employees per year by region, industry and size category, with all subtotals.

    ``rolled_up`` is the grouping ID, which distinguishes subtotals from null dimension values. It
    adds 4 if the region is rolled up, 2 for the industry and 1 for the category.
    """
    trend = F.col("category_trend")
    headcount = F.col("headcount_1h")
    measures = {
        "n_firms": F.count("*"),
        "n_grown": F.count_if(trend > 0),
        "n_shrunk": F.count_if(trend < 0),
        "n_licensed": F.count_if("has_license"),
        "employees": sum_where(is_finite(headcount), headcount),
    }
    grouping_sets = [
        ("year", *dims) for size in range(4) for dims in combinations(_DIMENSIONS, size)
    ]
    return (
        firm_years_df.withColumn("industry", two_digit_industry("main_okved"))
        # Pre-aggregate so the eight grouping sets expand aggregated rows, not every firm-year.
        .groupBy("year", *_DIMENSIONS)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .groupingSets(grouping_sets, "year", *_DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .select("year", "rolled_up", *_DIMENSIONS, *measures)
    )


def industry_concentration(cohort_df: DataFrame) -> DataFrame:
    """Compute the Herfindahl index, top-four share and market leader per year and industry."""
    market_cols = ["year", "industry"]
    sales = F.col("sales")
    firm_sales_df = (
        cohort_df.filter((F.col("line_2110") > 0) & F.col("okved").isNotNull())
        .groupBy("year", two_digit_industry("okved"), "inn")
        .agg(F.max("line_2110").alias("sales"))
    )
    totals_df = firm_sales_df.groupBy(*market_cols).agg(
        F.count("*").alias("n_firms"),
        F.sum(sales).alias("revenue"),
        F.sum(sales * sales).alias("squares"),
    )
    # Spark pushes the rank limit below the shuffle, so each task emits at most four firms per market.
    sales_rank = F.row_number().over(
        Window.partitionBy(*market_cols).orderBy(sales.desc(), "inn")
    )
    leaders_df = (
        firm_sales_df.withColumn("place", sales_rank)
        .filter(F.col("place") <= 4)
        .groupBy(*market_cols)
        .agg(
            F.sum(sales).alias("top_sales"),
            F.min_by("inn", "place").alias("leader_inn"),
        )
    )
    revenue = F.col("revenue")
    return totals_df.join(leaders_df, market_cols).select(
        *market_cols,
        "n_firms",
        "revenue",
        F.least(F.col("squares") / revenue / revenue, F.lit(1.0)).alias("hhi"),
        F.least(F.col("top_sales") / revenue, F.lit(1.0)).alias("top4_share"),
        "leader_inn",
    )
