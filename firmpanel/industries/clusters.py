"""Cluster industries by how often firms list them together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmpanel.sources.scratch import materialize


def find_strongest_links(firm_months_df: DataFrame) -> DataFrame:
    """For each main industry (``code``), find the secondary industry listed by the most firms."""
    return (
        firm_months_df.select("inn", F.col("main_okved").alias("code"), "other_okved")
        # A firm's list repeats across months, so deduplicate before exploding.
        .distinct()
        .select("inn", "code", F.explode("other_okved").alias("partner"))
        .filter(F.col("code") != F.col("partner"))
        .groupBy("code", "partner")
        .agg(F.count_distinct("inn").alias("strength"))
        .groupBy("code")
        .agg(F.min(F.struct(-F.col("strength"), "partner"))["partner"].alias("partner"))
    )


def find_link_components(edges_df: DataFrame) -> DataFrame:
    """Find the connected components of a graph in which each ``code`` has a single ``partner``.

    All paths in a component lead to the same cycle. Each pointer-jumping iteration doubles the
    path length from every code and tracks the minimum code in the second half of that path. This
    ``group`` converges to the cycle's minimum code in about ``log2(longest chain)`` iterations.
    """
    edges_df = materialize(edges_df)
    sinks_df = edges_df.select(F.col("partner").alias("code")).subtract(
        edges_df.select("code")
    )
    paths_df = edges_df.unionByName(
        sinks_df.withColumn("partner", F.col("code"))
    ).select(
        "code",
        "partner",
        F.col("partner").alias("reached"),
        F.col("code").alias("lowest"),
    )
    while True:
        next_hop_df = paths_df.select("code", "reached", "lowest").toDF(
            "reached", "beyond", "group"
        )
        paths_df = materialize(
            paths_df.select("code", "partner", "reached", "lowest")
            .join(next_hop_df, "reached")
            .select(
                "code",
                "partner",
                F.col("beyond").alias("reached"),
                F.least("lowest", "group").alias("lowest"),
                "group",
            )
        )
        components_df = paths_df.select("code", "group")
        labeled_edges_df = paths_df.join(
            components_df.toDF("partner", "partner_group"), "partner"
        )
        if labeled_edges_df.filter(F.col("group") != F.col("partner_group")).isEmpty():
            return components_df


def industry_clusters(firm_months_df: DataFrame) -> DataFrame:
    """Cluster industries by their strongest links, labeling each cluster with its minimum code."""
    components_df = find_link_components(find_strongest_links(firm_months_df))
    clusters_df = components_df.groupBy("group").agg(
        F.min("code").alias("cluster_code"), F.count("*").alias("n_codes")
    )
    return components_df.join(clusters_df, "group").select(
        "code", "cluster_code", "n_codes"
    )
