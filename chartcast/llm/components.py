"""Connected components of a graph of any size, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartcast.llm.tables import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For links ``a``, ``b`` between long ids: each ``node`` with the smallest ``root`` that it reaches.

    Each step hangs the neighbours of a node below its smallest neighbour, so that chains
    shorten quickly and no node's neighbours are ever listed in one place. Every step is
    written to shared storage. Nodes without a link to another node are not returned.
    """
    edges = stored(
        links.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links"
    )
    before = None
    while (state := edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = edges.select(
            F.explode(F.array(F.struct(F.col("node").alias("u"), F.col("root").alias("v")), F.struct(F.col("root").alias("u"), F.col("node").alias("v")))).alias("e")
        ).select("e.*")
        smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.filter("v > u").join(smallest, "u").select(F.col("v").alias("node"), F.col("m").alias("root")).distinct()
        lowest = large.groupBy("node").agg(F.min("root").alias("m"))
        small = large.join(lowest, "node").select(
            F.explode(F.array(F.struct("node", "m"), F.struct(F.col("root").alias("node"), "m"))).alias("e")
        )
        edges = stored(small.select("e.node", F.col("e.m").alias("root")).filter("node <> root").distinct(), "links")
    return edges
