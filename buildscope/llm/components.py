"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from buildscope.llm.corpus import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(a, b)`` with the smallest node it reaches.

    Returns (node, root) for each node that has an edge to another one; a node
    missing from the result is alone.  Two rewriting steps alternate until no
    edge changes: each node's larger neighbours are hung on its smallest
    neighbour, then its smaller ones are.  The graph turns into one star per
    component in a number of steps that grows with the logarithm of its size,
    and no step holds a node's neighbours together in one place.
    """
    def smallest(links: DataFrame) -> DataFrame:
        return links.groupBy("u").agg(F.min("v").alias("low"))

    links = stored(edges.where(F.col("a") != F.col("b"))
                   .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "links")
    before = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = smallest(both).select("u", F.least("u", "low").alias("low"))
        large = (both.join(low, "u").where(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .where(F.col("u") != F.col("v")).distinct())
        large = stored(large, "links")
        small = (large.join(smallest(large), "u")
                 .select(F.explode(F.array(F.struct("u", F.col("low").alias("v")),
                                           F.struct(F.col("v").alias("u"), F.col("low").alias("v"))))
                         .alias("e")).select("e.*")
                 .where(F.col("u") != F.col("v")).distinct())
        links = stored(small, "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now
