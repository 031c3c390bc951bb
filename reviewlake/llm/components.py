"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.frames import stored


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node that it is connected with, for every node with an edge to another.

    ``edges`` has two columns.  Each round hangs neighbours on the least node
    that either side knows (large stars, then small ones), which halves paths
    at least; a hub of any size is only ever grouped by a minimum.
    """
    a, b = edges.columns
    pairs = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    pairs, k = stored(pairs, "edges"), 0
    while not _stars(pairs):
        # Large star: greater neighbours of a node go to its least neighbour (or to itself).
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Small star: a node and its lesser neighbours go to the least of them.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).where("u > v").distinct()
        pairs, k = stored(small, f"stars-{k}"), k + 1
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _stars(pairs: DataFrame) -> bool:
    """Whether every ``u`` hangs on one ``v`` only, and no ``v`` on another."""
    ends = pairs.select(F.col("u").alias("node"), F.lit(1).alias("up")).unionByName(pairs.select(F.col("v").alias("node"), F.lit(0).alias("up")))
    return ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("least")).where("ups > 1 or ups = 1 and least = 0").count() == 0
