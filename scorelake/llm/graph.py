"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.llm.workspace import Workspace


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """Distributed union-find over ``links`` (a, b): one row (node, component) per linked node.

    ``component`` is the smallest node that can be reached.  Alternates the
    large-star and small-star steps, each a minimum per node joined back to the
    links, until every component is a star around its smallest node; that takes
    a few rounds even for long chains.  Links are stored after each round.  A
    node with very many links is no burden to one task: minima are combined
    before the shuffle and the joins can be split.  Nulls and loops are ignored.
    """
    links = (links.where("a is not null and b is not null and a <> b")
             .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct())
    edges, mark = work.save(links), None
    while True:
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if new == mark or new[0] == 0:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                edges.select("lo", "lo").distinct())
        mark = new
        nearest = (edges.select(F.explode(F.array(F.struct(F.col("hi").alias("node"), "lo"),
                                                  F.struct(F.col("lo").alias("node"), "lo"))).alias("e"))
                   .groupBy("e.node").agg(F.min("e.lo").alias("least")))
        large = (edges.join(nearest, edges.lo == nearest.node)
                 .select("hi", F.col("least").alias("lo")).distinct())
        least = large.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("least"))
        small = (large.join(least, large.hi == least.node)
                 .select(F.explode(F.array(F.struct("hi", F.col("least").alias("lo")),
                                           F.struct(F.col("lo").alias("hi"), F.col("least").alias("lo")))).alias("e"))
                 .select("e.hi", "e.lo").where("hi <> lo").distinct())
        before, edges = edges, work.save(small)
        work.discard(before)
