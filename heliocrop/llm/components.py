"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliocrop.llm.frames import stored


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Links each node's neighbours to its least one: the larger neighbours, or the smaller and itself.

    ``edges`` has pairs ``a`` > ``b``.  Least neighbours are aggregated before the
    shuffle and joined back, so a node with very many neighbours is no bottleneck.
    """
    both = edges.union(edges.select("b", "a")) if large else edges
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    if large:
        out = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
    return out.filter("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the component's least node, for all but those least nodes.

    ``edges`` has columns ``a`` and ``b`` with ``a`` > ``b``.  Each round is
    stored; rounds grow with the logarithm of the longest path.
    """
    def mark(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = stored(edges.distinct(), "edges")
    before = mark(edges)
    while True:
        edges = stored(_stars(_stars(edges, large=True), large=False), "edges")
        after = mark(edges)
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = after
