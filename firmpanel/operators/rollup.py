"""Aggregate monthly register rows to one row per firm and year.

The rollup has two stages, each with map-side partial aggregation before its shuffle:

* *Profiles* are partial aggregates grouped by firm-year and all five coded attributes. Attributes
  rarely change, so most firm-years have one or two. Profiles from separate loads can be unioned,
  which lets a streaming job update the table incrementally.
* *Value counts* are row counts per firm-year, attribute and value. This limits skew: a placeholder
  taxpayer number with a third of all rows is reduced to one row per distinct code.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmpanel.functions.numbers import sum_where
from firmpanel.functions.parsing import parse_code
from firmpanel.schemas import FIRM_YEAR, FIRM_YEAR_KEY, NO, YES, has_column

# Monthly attribute -> the firm-year column that holds its most frequent value.
MODAL_COLUMNS = {
    "category": "prefer_category",
    "region": "region",
    "sign_new": "sign_new",
    "sign_social": "sign_social",
    "main_okved": "main_okved",
}

# Parsed XML lacks these columns, so they are filled with nulls before the rollup.
_OPTIONAL_ATTRIBUTES = ("region", "main_okved")

# These flags are NO for nearly every firm, so the NO count is derived by subtracting the other
# value counts from the total.
_RARE_FLAGS = ("sign_new", "sign_social")

# The aggregate function that merges each partial measure across groups.
_MERGE_FUNCTIONS = {
    "first_month": F.min,
    "last_month": F.max,
    "previous_start_date": F.min,
    "sum_1h": F.sum,
    "count_1h": F.sum,
    "sum_2h": F.sum,
    "count_2h": F.sum,
    "has_license": F.bool_or,
}


def firm_year_rollup(
    firm_months: DataFrame, *, nulls_compete: bool = True
) -> DataFrame:
    """Aggregate to firm-years: month range, modal attributes, size trend, headcounts and licence.

    Duplicate rows are all counted. Using the mode smooths out single-month errors; ties resolve to
    null first, then to the lowest value. With ``nulls_compete=False``, non-null values always take
    precedence over null.
    """
    return rollup_profiles(build_profiles(firm_months), nulls_compete=nulls_compete)


def build_profiles(firm_months: DataFrame) -> DataFrame:
    """Compute partial aggregates per firm-year and combination of coded attributes."""
    missing_columns = [
        name for name in _OPTIONAL_ATTRIBUTES if not has_column(firm_months, name)
    ]
    firm_months = firm_months.withColumns(
        {name: F.lit(None).cast("string") for name in missing_columns}
    )
    return _aggregate_measures(firm_months, by=list(MODAL_COLUMNS))


def rollup_profiles(profiles: DataFrame, *, nulls_compete: bool = True) -> DataFrame:
    """Merge profiles into the firm-year table. They must cover all rows of each firm-year."""
    modes = [
        _mode(name, nulls_compete).alias(output_name)
        for name, output_name in MODAL_COLUMNS.items()
    ]
    # Both use the lowest category of a duplicated month, so a single month has a trend of zero.
    first_category = parse_code(
        _top_value_count("category", F.col("first_month"))["value"]
    )
    last_category = parse_code(
        _top_value_count("category", -F.col("last_month"))["value"]
    )
    return (
        _count_attribute_values(profiles)
        .repartition(*FIRM_YEAR_KEY)
        .groupBy(*FIRM_YEAR_KEY)
        .agg(
            *_merged_measures(),
            *modes,
            (last_category - first_category).alias("category_trend")
        )
        .withColumns(_half_year_means())
        .select(*FIRM_YEAR.names)
    )


def presence_span(firm_months: DataFrame) -> DataFrame:
    """Return the first and last month of each firm-year, ignoring gaps between them."""
    return _aggregate_measures(firm_months).select(
        *FIRM_YEAR_KEY, "first_month", "last_month"
    )


def earliest_inclusion(firm_months: DataFrame) -> DataFrame:
    """Return the earliest register inclusion date for each firm-year."""
    return _aggregate_measures(firm_months).select(
        *FIRM_YEAR_KEY, "previous_start_date"
    )


def half_year_headcount(firm_months: DataFrame) -> DataFrame:
    """Return the mean headcount for months 1-6 and 7-12. Nulls are skipped and NaN propagates."""
    means = [mean.alias(name) for name, mean in _half_year_means().items()]
    return _aggregate_measures(firm_months).select(*FIRM_YEAR_KEY, *means)


def any_license(firm_months: DataFrame) -> DataFrame:
    """Flag whether each firm held a licence in any month of the year. The flag is never null."""
    return _aggregate_measures(firm_months).select(*FIRM_YEAR_KEY, "has_license")


def modal_attributes(firm_months: DataFrame) -> DataFrame:
    """Return the most frequent category, region, flags and industry of each firm-year."""
    return firm_year_rollup(firm_months).select(*FIRM_YEAR_KEY, *MODAL_COLUMNS.values())


def category_trend(firm_months: DataFrame) -> DataFrame:
    """Return the change in size category from first to last month; positive means growth."""
    first_category, last_category = (
        parse_code(F.min(F.struct(sort_key.alias("order"), "category"))["category"])
        for sort_key in (F.col("month"), -F.col("month"))
    )
    return firm_months.groupBy(*FIRM_YEAR_KEY).agg(
        (last_category - first_category).alias("category_trend")
    )


def _aggregate_measures(firm_months: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    first_half = F.when(F.col("month").between(1, 6), F.col("headcount"))
    second_half = F.when(F.col("month").between(7, 12), F.col("headcount"))
    return firm_months.groupBy(*FIRM_YEAR_KEY, *by).agg(
        F.count("*").alias("n_rows"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.min("inclusion_date").alias("previous_start_date"),
        F.sum(first_half).alias("sum_1h"),
        F.count(first_half).alias("count_1h"),
        F.sum(second_half).alias("sum_2h"),
        F.count(second_half).alias("count_2h"),
        F.bool_or(F.col("license").eqNullSafe(YES)).alias("has_license"),
    )


def _count_attribute_values(profiles: DataFrame) -> DataFrame:
    """Count rows per firm-year, attribute and value. ``category`` rows also hold the measures."""
    is_category = _is_attribute_in("category")
    return (
        profiles.select(
            "*", F.posexplode(F.array(*MODAL_COLUMNS)).alias("attribute", "value")
        )
        .filter(~(_is_attribute_in(*_RARE_FLAGS) & F.col("value").eqNullSafe(NO)))
        .withColumns(
            {name: F.when(is_category, F.col(name)) for name in _MERGE_FUNCTIONS}
        )
        .groupBy(*FIRM_YEAR_KEY, "attribute", "value")
        .agg(F.sum("n_rows").alias("n_rows"), *_merged_measures())
    )


def _merged_measures() -> list[Column]:
    return [merge(name).alias(name) for name, merge in _MERGE_FUNCTIONS.items()]


def _half_year_means() -> dict[str, Column]:
    return {
        "headcount_1h": F.try_divide("sum_1h", "count_1h"),
        "headcount_2h": F.try_divide("sum_2h", "count_2h"),
    }


def _is_attribute_in(*attributes: str) -> Column:
    return F.col("attribute").isin(
        [list(MODAL_COLUMNS).index(name) for name in attributes]
    )


def _top_value_count(attribute: str, sort_key: Column) -> Column:
    """Build an aggregate for the attribute's ``(order, value)`` with the lowest ``sort_key``.

    Ties resolve to null first, then to the lowest value.
    """
    return F.min(
        F.when(_is_attribute_in(attribute), F.struct(sort_key.alias("order"), "value"))
    )


def _mode(attribute: str, nulls_compete: bool) -> Column:
    """Build an aggregate for the attribute's most frequent value."""
    frequency = F.col("n_rows")
    if not nulls_compete:
        frequency = F.when(F.col("value").isNotNull(), frequency).otherwise(0)
    most_frequent = _top_value_count(attribute, -frequency)
    if attribute in _RARE_FLAGS:
        n_rows = sum_where(_is_attribute_in("category"), "n_rows")
        n_no = n_rows - sum_where(_is_attribute_in(attribute), "n_rows")
        most_frequent = F.least(
            most_frequent, F.struct((-n_no).alias("order"), F.lit(NO).alias("value"))
        )
    return most_frequent["value"]
