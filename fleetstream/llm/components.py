"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.llm.tables import LatestCopy


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    """Each node with the smallest of itself and its neighbours."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) for every node of `links` (a, b).

    Alternates two star operations: every node hands its larger neighbours, then its smaller ones,
    to the smallest node that it knows. Both keep the components and shorten all paths, so the
    links soon form one star a component. Each step is a grouped minimum and a join, so a hub's
    links are spread over tasks; the number of steps grows with the logarithm of the longest path.
    Null ends and links of a node with itself say nothing and are left out.
    """
    copy = LatestCopy("links")
    links = copy.replaced(links.select("a", "b").where("a <> b").distinct())
    last = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_lowest_neighbour(both), "a").where("b > a")
        links = larger.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        low = _lowest_neighbour(down)
        smaller = down.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = copy.replaced(smaller.unionByName(low.toDF("a", "b")).where("a <> b").distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            break
        last = state
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
