"""Roll up firm counts through every level of the industry hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmpanel.operators.joins import broadcast_if_small
from firmpanel.operators.periods import get_distinct_years
from firmpanel.sources.scratch import materialize


def build_code_lineages(industry_codes_df: DataFrame) -> DataFrame:
    """Return each ``code`` with its ``lineage``, the path from the code itself up to its root.

    Ancestry follows ``parent_code``, not code prefixes. Each self-join doubles the path length, so
    a tree of depth ``d`` takes about ``log2(d)`` joins.
    """
    paths_df = industry_codes_df.select(
        "code", F.array("code").alias("lineage"), F.col("parent_code").alias("next")
    )
    while not (unresolved_df := paths_df.filter(F.col("next").isNotNull())).isEmpty():
        if not unresolved_df.filter(
            F.array_contains("lineage", F.col("next"))
        ).isEmpty():
            raise ValueError("the industry classifier has a cycle")
        next_hop_df = paths_df.toDF("next", "rest", "beyond")
        paths_df = materialize(
            paths_df.join(next_hop_df, "next", "left").select(
                "code",
                F.concat("lineage", F.coalesce("rest", F.array())).alias("lineage"),
                F.col("beyond").alias("next"),
            )
        )
    return paths_df.drop("next")


def industry_tree_totals(
    industry_codes_df: DataFrame, firm_months_df: DataFrame
) -> DataFrame:
    """Count firms by main industry per code and year, both directly and including descendants.

    A firm that moves between two codes in the same branch counts once for their common ancestors.
    """
    lineages_df = broadcast_if_small(build_code_lineages(industry_codes_df))
    counts_df = (
        firm_months_df.select("inn", "year", "main_okved")
        .distinct()
        .join(lineages_df.withColumnRenamed("code", "main_okved"), "main_okved")
        .select("inn", "year", F.posexplode("lineage").alias("steps_up", "code"))
        .groupBy("code", "year", "inn")
        .agg(F.min("steps_up").alias("steps_up"))
        .groupBy("code", "year")
        .agg(
            F.count_if(F.col("steps_up") == 0).alias("n_direct"),
            F.count("*").alias("n_firms"),
        )
    )
    code_years_df = lineages_df.select(
        "code",
        F.explode(F.lit(get_distinct_years(firm_months_df)).cast("array<int>")).alias(
            "year"
        ),
        (F.size("lineage") - 1).alias("depth"),
        F.element_at("lineage", -1).alias("root_code"),
    )
    return code_years_df.join(counts_df, ["code", "year"], "left").fillna(
        0, ["n_direct", "n_firms"]
    )
