"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node in (a, b) ``links`` of whole numbers: node, component.

    A component is named by its smallest node. Nodes are hung on the smallest of their
    neighbours, first the larger neighbours of each node and then the smaller ones, until
    nothing changes; this takes about the logarithm of the number of nodes in rounds, and a
    node with very many links costs one row for each of them.
    """
    def ordered(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()

    links, before = stored(ordered(links), "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = ordered(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(ordered(small.unionAll(least.select("a", F.col("m").alias("b")))), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
