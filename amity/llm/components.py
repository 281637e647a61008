"""Connected components of a graph whose edges are two long columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.llm.common import checkpointed

#: Edges for each task, so that a small graph is not spread over many tiny files.
EDGES_PER_TASK = 200_000


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Points each node's larger (or smaller) neighbours at the smallest node near it."""
    directed = (edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
                if larger else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    lowest = directed.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    joined = directed.join(lowest, "a")
    if larger:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return (joined.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(lowest.select("a", F.col("low").alias("b"))).where("a != b").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``component`` (its smallest node) for every node with an edge to another.

    Large-star and small-star steps alternate until the edges are stars.  Only
    minima are aggregated per node, so a node with very many neighbours is no
    burden, and the number of rounds grows with the logarithm of the longest chain.
    """
    current = checkpointed(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                           .where("a != b").distinct())
    seen = None
    while True:
        mark = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = mark
        tasks = 1 + mark[0] // EDGES_PER_TASK
        nearer = _stars(current.coalesce(tasks), larger=True).coalesce(tasks)
        current = checkpointed(_stars(nearer, larger=False).coalesce(tasks))
