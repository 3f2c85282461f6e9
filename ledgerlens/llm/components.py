"""Connected components of a graph of links, computed with joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import written


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Tie each node's neighbours to the smallest of them, or to the node itself if that is smaller.

    The large step ties the larger neighbours, the small step the smaller ones and the node. The
    smallest neighbours are written first, so the join can split a node that has very many links.
    """
    if large:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = written(edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m")), "smallest_neighbours")
    tied = edges.join(least, "a")
    tied = (tied.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) if large else
            tied.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b"))))
    return written(tied.filter("a > b").distinct(), "stars")


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id that links reach) of every node of ``edges`` (a, b).

    Large and small star steps in turn until every component is one star. Each step writes its
    edges, so a lost executor costs at most one step; none ever leaves the executors.
    """
    edges = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(),
                    "links")

    def mark(e: DataFrame):
        return e.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()

    before = mark(edges)
    while True:
        edges = _star(_star(edges, True), False)
        after = mark(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
