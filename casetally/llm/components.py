"""Connected components of a graph given as an edge table, for graphs of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.llm.batches import settled


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its component's smallest node) for each node of the columns ``a`` and ``b``.

    Each round hangs a node's larger neighbours below its smallest one, then its smaller ones, so that every
    component shrinks to a star in a number of rounds that grows with the logarithm of its size. Each step first
    takes minima per node; a node with very many edges is one row of the side it joins with. Edges may repeat,
    run both ways or join a node to itself; those with a null end are left out.
    """
    found = edges.select("a", "b").where("a is not null and b is not null").distinct()
    alone = found.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    links = settled(found.where("a <> b"))
    if links.isEmpty():
        return alone
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Every link now runs from a larger to a smaller node.
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        lower = links.join(least, "a")
        links = settled(lower.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                        .unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return (stars.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component"))).unionByName(alone)
            .groupBy("node").agg(F.min("component").alias("component")))
