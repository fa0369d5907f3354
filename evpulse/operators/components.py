"""Connected components of a graph that is too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the smallest node that it is connected to.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its smaller ones, to its
    smallest neighbour. The number of rounds grows with the logarithm of the longest path. A node's links are never
    gathered in one task: minima are combined before the shuffle, and a hub's rows are a skewed join that can be split.
    Every round is written to the shared checkpoint folder.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    links, before = links.checkpoint(), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("hi").alias("node"), F.col("lo").alias("root")).union(links.select("lo", "lo").distinct())
        before = state
        both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(links.select("lo", "hi"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        links = both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        least = links.groupBy("hi").agg(F.min("lo").alias("m"))
        joined = links.join(least, "hi").select(F.explode(F.array(F.struct("hi", F.col("m").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))).alias("x"))
        links = joined.select("x.*").where("hi <> lo").distinct().checkpoint()
