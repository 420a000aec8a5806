"""Connected components of a graph of links, by alternating star operations.

Each round points the neighbours of every node at their smallest one, first the
larger neighbours, then the smaller ones. Edges never multiply, and the number
of rounds grows with the logarithm of the longest path, not with a hub's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hammerprice.session import work_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``), the component named by its smallest node.

    Links may repeat, point either way or join a node to itself; those with a null end are left out.
    """
    work_root(links.sparkSession)
    ends = links.where("a is not null and b is not null").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges = ends.distinct().checkpoint()
    loops = edges.where("u = v").select(F.col("u").alias("node"), F.col("v").alias("component"))
    edges, before = edges.where("u > v"), None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = small.union(least.select("u", "m")).distinct().checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    found = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return found.union(roots).union(loops).groupBy("node").agg(F.min("component").alias("component"))
