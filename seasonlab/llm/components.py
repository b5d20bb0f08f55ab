"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonlab.session import cut_lineage


def _step(edges: DataFrame) -> DataFrame:
    """Links every node and all its neighbours to the smallest of them.

    The smallest is an aggregate with a partial step, and the join can be split
    by Spark, so a node with very many links does not end up in one task.
    """
    around = edges.select(F.explode(F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")),
        F.struct("a", F.col("a").alias("b")), F.struct(F.col("b").alias("a"), "b"))).alias("e")).select("e.*")
    least = around.groupBy("a").agg(F.min("b").alias("m"))
    return around.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in ``edges`` (columns a and b, any
    ordered type, no nulls); the component is its smallest node.

    Each round links all nodes to smaller ones until the links no longer change,
    which takes a number of rounds logarithmic in the longest chain. Links of a
    node to itself are left out; such a node alone gives no row.
    """
    edges = edges.where("a <> b")
    seen = None
    while True:
        edges = cut_lineage(_step(edges))
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        seen = state
