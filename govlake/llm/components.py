"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlake.llm.tables import Workspace


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Hang each node's neighbours (large: the greater ones; small: the others) on its least neighbour."""
    if large:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("least", "a"))
    joined = edges.join(least, "a")
    if large:
        hung = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        hung = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return hung.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """Columns ``a`` and ``b`` are nodes of any ordered type; returns (node, component).

    ``component`` is the component's least node. Nodes without a link to
    another node do not appear, and null nodes link nothing. The number of
    rounds grows with the logarithm of the number of nodes; each round's edges
    are written to the workspace.
    """
    edges = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = work.keep(edges, "edges")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        edges = work.keep(_star(_star(edges, large=True), large=False), "edges")
