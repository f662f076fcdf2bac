"""Connected components of a graph of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of `links` (a, b); a component is named by its smallest node.

    Each round points every node at its smallest neighbour and follows the pointers
    one step further, then replaces nodes by what they point at. Links within one node
    vanish, so few rounds are needed even for long chains. Each round is checkpointed.
    Links with a null end and links from a node to itself are ignored.
    """
    links = links.select("a", "b").where("a != b").distinct().checkpoint()
    labels = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("component", F.col("node")).checkpoint()
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        to = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to")).select("node", F.least("node", "to").alias("to"))
        to = to.checkpoint()
        onward = to.select(F.col("node").alias("to"), F.col("to").alias("further"))
        to = to.join(onward, "to").select("node", F.col("further").alias("to")).checkpoint()
        labels = (
            labels.join(to.withColumnRenamed("node", "component"), "component", "left")
            .select("node", F.coalesce("to", "component").alias("component")).checkpoint()
        )
        for end in ("a", "b"):
            links = links.join(to.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("to", end)
        links = links.select("a", "b").where("a != b").distinct().checkpoint()
    return labels
