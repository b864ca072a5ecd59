"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radarlake.session import checkpoint_root


def _to_least(edges: DataFrame, upwards: bool) -> DataFrame:
    """Link neighbours to the least node around each node: the greater ones (upwards), or the lesser ones and itself."""
    if upwards:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = around.join(least, "a")
    linked = moved.where(F.col("b") > F.col("a")) if upwards else moved
    linked = linked.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not upwards:
        linked = linked.unionByName(least.select("a", F.col("least").alias("b")))
    return linked.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node with an edge; a component is named by its least node.

    edges: two columns of one orderable type, in any direction, repeated or not. Each pass links nodes to the least
    node they know of, first upwards and then downwards, until every node is linked to the least one of its component.
    The number of passes grows with the logarithm of the longest chain, and each is checkpointed."""
    checkpoint_root(edges.sparkSession)
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct().checkpoint()
    state = None
    while True:
        edges = _to_least(_to_least(edges, upwards=True), upwards=False).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38, 0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
