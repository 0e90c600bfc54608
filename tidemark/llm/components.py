"""Connected components of a link table, without gathering links or labels in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) for every node of ``links`` (long columns a, b); component is the least node reachable.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its least neighbour, then its smaller ones. Both shrink the
    distance to the least node, so the number of steps grows with the logarithm
    of the longest chain. A self link gives a component of one node.
    """
    singles = links.where("a = b").select(F.col("a").alias("node"), F.col("b").alias("component"))
    edges = scratch.write(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    mark = _fingerprint(edges)
    while mark[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        edges = scratch.write(edges)
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        lower = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = scratch.write(lower.unionByName(least.select("a", F.col("least").alias("b"))).distinct())
        before, mark = mark, _fingerprint(edges)
        if before == mark:
            break
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return scratch.write(
        members.unionByName(roots).unionByName(singles).groupBy("node").agg(F.min("component").alias("component")), keep=True
    )


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
