"""Connected components of a large, sparse graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.llm.stored import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (a long, b long).

    Returns (node, component), a row for each node with at least one edge to
    another node. Alternates large-star and small-star steps: each replaces
    a node's neighbours' links by links to the smallest neighbour, so the
    graph turns into one star per component in a logarithmic number of
    rounds. Neighbours are only ever reduced by ``min`` and joined back, so a
    node with very many neighbours is never gathered in one place. Null nodes,
    loops and repeated edges change nothing.
    """
    edges = stored(edges.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.selectExpr("b AS a", "a AS b"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").selectExpr("b AS a", "low AS b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        links = small.selectExpr("a", "low AS b").union(small.where("b <> low").selectExpr("b AS a", "low AS b"))
        edges = stored(links.distinct(), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.selectExpr("a AS node", "b AS component").union(
                edges.selectExpr("b AS node", "b AS component").distinct()
            )
        before = state
