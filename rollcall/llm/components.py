"""Connected components of a graph whose links are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.session import cut_lineage


def star(links: DataFrame, larger: bool) -> DataFrame:
    """Tie each node's larger (or not larger) neighbours to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("m")).select("of", F.least("of", "m").alias("least"))
    tied = both.join(least, F.col("a") == F.col("of"))
    if larger:
        return tied.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    own = tied.select("a", F.col("least").alias("b"))
    return tied.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(own).where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link; a component is named by its smallest node.

    `links` has columns a and b. Rounds of star contraction run until every node hangs on its
    component's smallest; each round is stored, so a lost executor costs one round at most.
    """
    links = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
            links.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
        ends = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        if ends.where("up + down > 1 and up > 0").isEmpty():  # every node hangs on one root, and no root on a node
            break
        links = cut_lineage(star(star(links, True), False), "links")
    own = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(own)
