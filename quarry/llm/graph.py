"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored


def _hook(edges: DataFrame) -> DataFrame:
    """For each node ``a``: tie all of its neighbours ``b`` to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a")


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id it can reach, for each node of ``edges`` (``a``, ``b``: longs).

    Each round ties the larger neighbours of every node to its smallest one, and then the
    smaller neighbours likewise, until each component is a star around its root. Rounds grow
    with the logarithm of the nodes. A node with very many edges is one key of a join, whose
    partitions adaptive execution splits. Edges from a node to itself make it a component.
    """
    edges = stored(edges, "links")
    loops = edges.select(F.col("a").alias("id")).unionByName(edges.select(F.col("b").alias("id"))).distinct()
    now = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    seen = None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hook(both).filter("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        small = _hook(large)
        now = stored(small.filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                     .unionByName(small.select("a", F.col("least").alias("b"))).distinct(), "edges")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return loops.join(now.select(F.col("a").alias("id"), F.col("b").alias("root")), "id", "left").select(
        "id", F.coalesce("root", "id").alias("root"))
