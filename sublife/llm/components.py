"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sublife.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is its smallest node.

    Large-star and small-star steps take turns until the edges stop changing;
    each step only needs the smallest neighbour of a node, a combinable
    minimum.  Every round is written to the shared folder, so a lost executor
    never replays earlier rounds.  Self-loops keep lone nodes.
    """
    loops = edges.where("a = b").select("a").distinct()
    now = _fingerprinted(edges.where("a <> b").distinct())
    while True:
        both = now[0].select("a", "b").union(now[0].select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both, F.col("b") > F.col("a"))
        small = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        new = _fingerprinted(_star(small, F.lit(True)))
        if new[1] == now[1]:
            break
        now = new
    linked = now[0].select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = linked.select("component").union(loops).distinct()
    roots = roots.select(F.col("component").alias("node"), F.col("component"))
    return linked.union(roots.join(linked.select("node"), "node", "left_anti"))


def _star(edges: DataFrame, moved) -> DataFrame:
    """Connect the chosen neighbours ``b`` of each ``a``, and ``a`` itself, to the smallest of them all."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    joined = edges.where(moved).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    own = least.select("a", F.col("m").alias("b"))
    return joined.union(own).where("a <> b").distinct()


def _fingerprinted(edges: DataFrame) -> tuple[DataFrame, tuple]:
    edges = stored(edges, "components")
    marks = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return edges, tuple(marks)
