"""Connected components of a large graph, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.sources.workspace import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is its smallest node.

    Every pass links each node's larger neighbours, then its smaller ones, to the
    smallest of them.  Edges never grow in number and the graph becomes stars in
    a logarithmic number of passes.  Only minima are gathered per node, so a node
    with very many neighbours costs no more memory than another.
    """
    graph = cut_lineage(edges.where("a <> b").select("a", "b"))
    before = None
    while True:
        both = graph.union(graph.select("b", "a")).toDF("node", "other")
        graph = _to_minimum(both, both.where("other > node")).distinct()
        down = graph.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
        graph = cut_lineage(_to_minimum(down, down.union(down.select("node", "node"))).distinct())
        after = tuple(graph.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if after == before:
            return graph.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = after


def _to_minimum(neighbours: DataFrame, moved: DataFrame) -> DataFrame:
    """Edges from the moved neighbours of each node to the smallest of it and all its neighbours."""
    smallest = neighbours.groupBy("node").agg(F.min("other").alias("smallest"))
    return (
        moved.join(smallest, "node")
        .select(F.col("other").alias("a"), F.least("node", "smallest").alias("b"))
        .where("a <> b")
    )
