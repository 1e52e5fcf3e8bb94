"""Firm lookup and sampling. Samples are ordered by MD5 hash, so any tool can reproduce them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmpanel.functions.months import row_period
from firmpanel.operators.joins import join_lookup
from firmpanel.operators.ranking import estimate_range_count, with_range_counts
from firmpanel.operators.rollup import firm_year_rollup
from firmpanel.schemas import FIRM_YEAR_KEY
from firmpanel.sources.scratch import materialize

_MONTHLY_COLUMNS = ("month", "inclusion_date", "category", "headcount", "license")
_YEARLY_COLUMNS = (
    "first_month",
    "last_month",
    "previous_start_date",
    "prefer_category",
    "category_trend",
    "headcount_1h",
    "headcount_2h",
    "has_license",
)


def _sampling_hash(seed: int, *columns: str) -> Column:
    """Return the MD5 hash of ``seed|value|...``. Rows with the lowest hashes are sampled."""
    return F.md5(F.concat_ws("|", F.lit(str(seed)), *columns))


def lookup_firm_year(firm_months: DataFrame, inn: str, year: int) -> DataFrame:
    """Return all monthly rows for one firm and year."""
    return firm_months.filter((F.col("year") == year) & (F.col("inn") == inn))


def sample_firms(df: DataFrame, year: int, n: int, seed: int) -> DataFrame:
    """Sample ``n`` firms uniformly from one year, with the total firm count in ``population``."""
    firms = df.filter(F.col("year") == year).select(*FIRM_YEAR_KEY).distinct()
    sample = firms.orderBy(_sampling_hash(seed, *FIRM_YEAR_KEY), "inn").limit(n)
    return sample.withColumn("population", firms.agg(F.count("*")).scalar())


def rollup_spot_check(firm_months: DataFrame, year: int, seed: int) -> DataFrame:
    """Join one sampled firm's monthly rows to its rolled-up values for manual inspection."""
    join_keys = list(FIRM_YEAR_KEY)
    year_rows = firm_months.filter(F.col("year") == year)
    # Both broadcast DataFrames have at most one row.
    sampled_firm = materialize(
        sample_firms(year_rows, year, 1, seed).select(*join_keys)
    )
    firm_rows = year_rows.join(F.broadcast(sampled_firm), join_keys, "left_semi")
    rolled_up = firm_year_rollup(firm_rows).select(*join_keys, *_YEARLY_COLUMNS)
    return firm_rows.select(*join_keys, *_MONTHLY_COLUMNS).join(
        F.broadcast(rolled_up), join_keys
    )


def stratified_firm_sample(firm_months: DataFrame, one_in: int, seed: int) -> DataFrame:
    """Sample one in ``one_in`` firms per region, rounding up so every region has at least one.

    Sampling weights sum to the region's firm count. Each firm is assigned to the region of its
    latest month, and ``n_rows`` counts its monthly rows.
    """
    latest_region = F.struct(-F.col("period"), F.col("region").isNull(), "region")
    firms = (
        firm_months.groupBy("inn", "region")
        .agg(F.max(row_period()).alias("period"), F.count("*").alias("n_rows"))
        .groupBy("inn")
        .agg(
            F.min(latest_region)["region"].alias("region"),
            F.sum("n_rows").alias("n_rows"),
        )
        .withColumn("lot", _sampling_hash(seed, "inn"))
    )
    # Hashes are uniform, so bucketing by prefix splits even the largest region into equal ranges.
    hash_fraction = F.conv(F.substring("lot", 1, 8), 16, 10).cast("long") / 16**8
    value_range = F.floor(hash_fraction * estimate_range_count(firms))
    firms = materialize(firms.withColumn("value_range", value_range))
    sample_size = F.ceil(F.col("n_total") / one_in)
    range_window = Window.partitionBy("region", "value_range").orderBy("lot", "inn")
    return (
        with_range_counts(firms, ["region"], F.lit(1))
        .filter(F.col("range_start") < sample_size)
        .withColumn("place", F.col("range_start") + F.row_number().over(range_window))
        .filter(F.col("place") <= sample_size)
        .select(
            "inn",
            "region",
            F.col("n_total").alias("n_firms"),
            (F.col("n_total") / sample_size).alias("weight"),
            "n_rows",
        )
    )


def get_sampled_histories(firm_months: DataFrame, sample: DataFrame) -> DataFrame:
    """Return all monthly rows for the firms in a :func:`stratified_firm_sample`."""
    return join_lookup(firm_months, sample.select("inn"), ["inn"], "left_semi")
