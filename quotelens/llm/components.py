"""Connected components of a graph given as a table of edges, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.llm.tables import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node that has an edge; component is its smallest reachable node.

    ``edges`` has columns ``a`` and ``b``, any direction, repeats and loops allowed.
    Each round hangs every node's neighbours on the smallest node among them (first the
    larger neighbours, then the smaller ones), which keeps the number of edges from
    growing and ends, after a number of rounds logarithmic in the largest component,
    with one star per component. No round builds a node's list of neighbours.
    """
    edges = saved(_tidy(edges.select("a", "b")), "edges")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = _tidy(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        # From here every edge points from the larger node a to the smaller node b.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
        after = saved(_tidy(small), "edges")
        # Done when no edge changed: the edges then are stars around each smallest node.
        same = _summary(after) == _summary(edges)
        edges = after
        if same:
            break
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("node"), "component").distinct())


def _tidy(edges: DataFrame) -> DataFrame:
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
