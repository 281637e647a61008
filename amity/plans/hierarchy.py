"""Hierarchical clustering: a tree that splits the points step by step."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.functions.vectors import nearest
from amity.operators.clustering import fit, label
from amity.plans.clustering import POINTS, usable_rows
from amity.workspace import job_dir, run_dir

#: A split is refined until its centres move by this share at most, or for so many rounds.
SETTLED, ROUNDS = 3e-4, 60


@dataclass
class Node:
    """A cluster of the tree; ``children`` are the ids of its halves."""

    id: int
    parent: int | None
    center: list[float]
    n: int
    cost: float
    spread: list[float]
    step: int | None = None
    children: tuple[int, int] | None = None


def split_tree(points: DataFrame, cols: list[str], leaves: int = 8) -> list[Node]:
    """The nodes of a tree with up to ``leaves`` leaves; every row of ``points`` is one point.

    The leaf of greatest cost (squared distances to its centre; ties to the lowest id) is
    split again and again, by k-means from two starts to both sides of its centre along the
    coordinate that varies most.  Leaves whose points are all equal stay whole.
    """
    points = points.select(*[F.col(c).cast("double").alias(c) for c in cols]).persist()

    def measured(rows: DataFrame, centers: list[list[float]]) -> dict[int, tuple]:
        """Per centre: number of nearest points, their squared distances to it, and their spread."""
        near = label(rows, cols, centers, "near", "apart")
        found = near.groupBy("near").agg(F.count("*").alias("n"), F.sum(F.col("apart") * F.col("apart")).alias("cost"),
                                         *[F.stddev_pop(c).alias(c) for c in cols]).collect()
        return {r["near"]: (r["n"], r["cost"], [r[c] for c in cols]) for r in found}

    try:
        mean = points.agg(*[F.avg(c).alias(c) for c in cols]).first()
        if mean[0] is None:
            return []
        nodes = [Node(0, None, list(mean), *measured(points, [list(mean)])[0])]
        members = {0: points}
        for step in range(1, leaves):
            split = [n for n in nodes if n.children is None and max(n.spread) > 0]
            if not split:
                break
            leaf = max(split, key=lambda n: (n.cost, -n.id))
            widest = leaf.spread.index(max(leaf.spread))
            starts = [[c + side * leaf.spread[widest] * (j == widest) for j, c in enumerate(leaf.center)] for side in (-1, 1)]
            centers = fit(members[leaf.id], cols, starts, max_iter=ROUNDS, tol=SETTLED).centers
            halves = measured(members[leaf.id], centers)
            first = len(nodes)
            leaf.step, leaf.children = step, (first, first + 1)
            for side, center in enumerate(centers):
                nodes.append(Node(first + side, leaf.id, center, *halves[side]))
                members[first + side] = label(members[leaf.id], cols, centers, "_side").where(
                    F.col("_side") == side).select(*cols)
        return nodes
    finally:
        points.unpersist()


def leaf_of(nodes: list[Node], cols: list[str], at: int = 0) -> Column:
    """The leaf that a point reaches by always moving on to the child with the nearer centre."""
    children = nodes[at].children
    if children is None:
        return F.lit(nodes[at].id)
    near = nearest(cols, [nodes[c].center for c in children]).getField("cluster_id")
    return F.when(near == 0, leaf_of(nodes, cols, children[0])).otherwise(leaf_of(nodes, cols, children[1]))


def run_point_hierarchy(spark: SparkSession, base_dir: str, leaves: int = 8) -> DataFrame:
    """The tree over the points, one row per node; writes every point with its final leaf."""
    points = usable_rows(spark, base_dir, POINTS)
    cols = list(POINTS.cols)
    nodes = split_tree(points, cols, leaves)
    if nodes:
        points.withColumn("leaf", leaf_of(nodes, cols)).write.parquet(
            run_dir(job_dir(spark, "point_hierarchy", base_dir=base_dir, leaves=leaves)) + "/leaves")
    rows = [(n.id, n.parent, n.step, *map(float, n.center), n.n, float(n.cost)) for n in nodes]
    return spark.createDataFrame(rows, "node_id INT, parent_id INT, split_step INT, x DOUBLE, y DOUBLE, z DOUBLE, "
                                       "n_points BIGINT, cost DOUBLE")
