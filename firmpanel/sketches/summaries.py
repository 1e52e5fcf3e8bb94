"""Approximate distinct counts, quantiles and frequent values. Shuffles sketches, not raw rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from firmpanel.operators.conform import union_by_name

HEADLINE_LINES = ("line_1600", "line_1300", "line_2110", "line_2400")
PERCENTILES = (1, 25, 50, 75, 99)

# 2**14 registers give a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Each factor is divided by the minimum share to get the number of tracked and reported items.
# These values keep the count error below a tenth of that share.
_TRACKED_ITEMS_FACTOR = 50
_TOP_ITEMS_FACTOR = 20
# The largest sketch size that Spark supports.
_MAX_TRACKED_ITEMS = 1_000_000
_MERGE_GROUPS = 256


def firm_sketches(firm_months: DataFrame) -> DataFrame:
    """Compute the exact row count and a HyperLogLog sketch of firms per year and region."""
    return firm_months.groupBy("year", "region").agg(
        F.count("*").alias("n_rows"), F.hll_sketch_agg("inn", _HLL_BITS).alias("firms")
    )


def estimate_distinct_firms(sketches: DataFrame) -> DataFrame:
    """Estimate distinct firms over the year and region cube, from :func:`firm_sketches` output.

    Merging sketches is a set union, so a firm seen in several years or regions counts once.
    """
    grains = F.lit(["year_region", "year", "region", "all"])
    return (
        sketches.cube("year", "region")
        .agg(
            F.get(grains, F.grouping_id().cast("int")).alias("grain"),
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("firms")).alias("n_firms"),
        )
        .select("grain", "year", "region", "n_rows", "n_firms")
    )


def estimate_line_quantiles(
    cohort: DataFrame,
    lines: Sequence[str] = HEADLINE_LINES,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate ``percentiles`` of account ``lines`` per year and industry section."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = [
        F.struct(
            F.lit(line).alias("line_name"),
            F.count(line).alias("n_values"),
            F.percentile_approx(line, probabilities, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        for line in lines
    ]
    return (
        cohort.groupBy("year", "okved_section")
        .agg(F.array(*summaries).alias("summaries"))
        .select("year", "okved_section", F.inline("summaries"))
        .select("*", F.posexplode("estimates").alias("position", "estimate"))
        .withColumn("pct", F.get(F.lit(list(percentiles)), "position"))
        .select("year", "okved_section", "line_name", "pct", "n_values", "estimate")
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Find values that make up at least ``min_share`` of a string or string array column.

    To avoid false negatives, values down to 90% of ``min_share`` are also reported. Per-task
    sketches are merged in groups and the groups' top-k counts are then summed, so no single task
    has to merge them all. Falls back to exact counts if ``min_share`` is too small for a sketch.
    """
    if not 0 < min_share <= 1:
        raise ValueError("the share must be above 0 and at most 1")
    n_tracked, k = (
        math.ceil(n / min_share) for n in (_TRACKED_ITEMS_FACTOR, _TOP_ITEMS_FACTOR)
    )
    top_k_items = F.expr(f"approx_top_k(item, {k}, {n_tracked})")

    def count_items(column: str) -> DataFrame:
        is_array = isinstance(df.select(column).schema[0].dataType, ArrayType)
        items = (
            df.select(F.explode(column) if is_array else column).toDF("item").dropna()
        )
        if n_tracked > _MAX_TRACKED_ITEMS:
            n_items = items.agg(F.count("*")).scalar()
            counts = items.groupBy("item").count().withColumn("n_items", n_items)
        else:
            counts = (
                items.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
                .groupBy("merge_group")
                .agg(F.count("*").alias("n_items"), top_k_items.alias("leading"))
                .withColumn("n_items", F.sum("n_items").over(Window.partitionBy()))
                .select("n_items", F.inline("leading"))
            )
        return counts.withColumn("column_name", F.lit(column))

    return (
        union_by_name(map(count_items, columns))
        .groupBy("column_name", "item", "n_items")
        .agg(F.sum("count").alias("estimate"))
        .filter(F.col("estimate") >= 0.9 * min_share * F.col("n_items"))
    )
