"""Connected components of a large link table by repeated joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cluster_anomaly.llm.tables import discard, written


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has long columns ``a`` and ``b``. Each round points every node's
    greater neighbours, and then its smaller ones, at the node's smallest
    neighbour, so links only turn into stars and never grow into pairs. A round
    is written to the shared folder, which bounds the plan and survives lost
    executors. Returns ``node, component`` for nodes with a link; a node not in
    the result is its own component.
    """
    edges = written(_ordered(links), "links")
    before = None
    for _ in range(max_rounds):
        old, edges = edges, written(_small_star(_large_star(edges)), "links")
        discard(old)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(now) == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = tuple(now)
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from its greater node ``a`` to its smaller node ``b``."""
    return links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's greater neighbours to the least of the node and its neighbours."""
    both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a"))).toDF("u", "v")
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return both.where("v > u").join(least, "u").select(
        F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.where("a <> b").union(least.select("a", F.col("m").alias("b"))).distinct()
