"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.session import checkpoint_root


def _checkpoint(df: DataFrame) -> DataFrame:
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def _nearest(edges: DataFrame) -> DataFrame:
    """Each node's smallest neighbour."""
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); component is the smallest node.

    Every round ties a node's larger neighbours to its smallest one (large star),
    then its smaller neighbours (small star), until all nodes hang on the smallest
    of their component. The rounds grow with the logarithm of the longest chain.
    Edges with a null end and loops are ignored; a node with nothing else is left
    out. The edges are checkpointed every round, so a lost executor costs one round.
    """
    stars = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    stars, before = _checkpoint(stars), None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (
            both.join(_nearest(both), "a").filter("b > a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        )
        small = large.join(_nearest(large), "a")
        stars = _checkpoint(
            small.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.*").filter("a != b").distinct()
        )
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
