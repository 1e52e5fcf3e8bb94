"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmpanel.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Assign each ``node`` in the links ``(a, b)`` a ``label``: the id of a node in its component.

    In each iteration, a node is labelled with its highest-degree neighbour, itself included, and
    nodes with the same label are contracted. A star of any size collapses in one iteration, and a
    chain shrinks by a constant factor because ties are broken with a new seed each time. Adjacency
    lists are never collected.
    """
    links = stored(_deduplicate_links(links))
    label_maps = []
    while not links.isEmpty():
        label_maps.append(stored(_select_best_neighbours(links, seed=len(label_maps))))
        for endpoint in ("a", "b"):
            joined = links.join(label_maps[-1].toDF(endpoint, "label"), endpoint)
            links = joined.drop(endpoint).withColumnRenamed("label", endpoint)
        links = stored(_deduplicate_links(links))
    labels = label_maps.pop() if label_maps else links.toDF("node", "label")
    while label_maps:
        labels = stored(relabel(label_maps.pop(), labels))
    return labels


def relabel(table: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each ``label`` that appears as a node in ``labels`` with that node's label."""
    joined = table.join(labels.toDF("label", "_next"), "label", "left")
    return joined.withColumn("label", F.coalesce("_next", "label")).select(
        *table.columns
    )


def _deduplicate_links(links: DataFrame) -> DataFrame:
    ordered = links.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _select_best_neighbours(links: DataFrame, seed: int) -> DataFrame:
    symmetric_links = links.toDF("node", "label").unionByName(
        links.toDF("label", "node")
    )
    degrees = stored(symmetric_links.groupBy("label").count())
    self_loops = degrees.withColumn("node", F.col("label"))
    candidates = symmetric_links.join(degrees, "label").unionByName(self_loops)
    priority = F.struct("count", F.xxhash64("label", F.lit(seed)), "label")
    return candidates.groupBy("node").agg(F.max(priority)["label"].alias("label"))
