"""Connected components of a graph held in a table.

Alternates two steps until nothing changes: every node's larger neighbours are
tied to its smallest neighbour, then its smaller ones are. Each step shuffles
edges only, and ends with every node tied straight to its component's smallest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymatch.llm.storage import stored


def _tied(edges: DataFrame) -> DataFrame:
    """Edges with the larger node first, each once, no loops."""
    return (edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of every node but the smallest ones.

    ``edges`` has long columns ``a`` and ``b``; repeated edges and loops are fine.
    """
    current = stored(_tied(edges.select("a", "b")), "edges")
    before = _state(current)
    while before[0]:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        tied = larger.distinct()
        least = tied.groupBy("a").agg(F.min("b").alias("least"))
        smaller = tied.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        current = stored(_tied(smaller.union(least.select("a", F.col("least").alias("b")))), "edges")
        after = _state(current)
        if after == before:
            break
        before = after
    return current.select(F.col("a").alias("id"), F.col("b").alias("component"))
