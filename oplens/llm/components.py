"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oplens.llm.frames import stored


def components(links: DataFrame) -> DataFrame:
    """Return node and component, the least node of each component, for every node in (a, b) links.

    Alternating stars: every node hands its larger neighbours to its least
    neighbour, then its smaller ones, until each component is one star. Takes
    a number of rounds that grows with the logarithm of the component's size.
    Links with a null end are ignored; a link from a node to itself keeps it.
    """
    links = links.where("a IS NOT NULL AND b IS NOT NULL")
    alone = links.where("a = b").select(F.col("a").alias("node"))
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    while not edges.isEmpty():
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        outer = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = outer.groupBy("u").agg(F.min("v").alias("m"))
        inner = outer.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(inner.unionAll(least.select("u", F.col("m").alias("v"))).distinct(), "links")
        # Stars are all that is left once every node has one link at most to a lesser one, and that one has none.
        lesser = edges.groupBy("u").agg(F.count("*").alias("n"))
        if lesser.where("n > 1").isEmpty() and edges.join(lesser.select(F.col("u").alias("v")), "v", "left_semi").isEmpty():
            break
    members = edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(edges.select("v", "v"))
    return members.unionAll(alone.select("node", "node")).groupBy("node").agg(F.min("component").alias("component"))
