"""Seeded k-means and k-medoids: one loop of assign, update, renumber, test.

A round assigns every point to its nearest input centre (Euclidean, ties to
the lowest id), then replaces each centre by the mean of its points (k-means)
or by the exact medoid of its points (k-medoids).  A centre that wins no point
disappears, and the survivors are renumbered 0, 1, ... in id order to form the
next round's input.

The stopping test compares the renumbered output of round r with that of round
r - 1: the largest relative coordinate change, skipping zero coordinates.  It
is null in round 1 and whenever round r has fewer centres than round r - 1.
With a threshold, the fit stops after the first round whose change is at most
the threshold; otherwise it runs the full round count.

Per round, the points are read from one persisted copy and only K summary rows
come back to the driver; the centres travel inside the next round's plan as
literals, so lineage does not grow from round to round.  When a state folder is
given, every round is saved there and a restarted fit continues from the last
saved round; a finished fit is not run again.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from amity.functions.vectors import is_valid_vector, max_relative_change, nearest, nearest_rows, squared_distance
from amity.operators.medoids import assigned, least_cost_members, packed
from amity.workspace import read_parquet_if_exists

# Functions defined here run in Python workers; ship them by value so the
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEANS = "means"
MEDOIDS = "medoids"


@dataclass
class Round:
    """One finished round.

    ``ids`` are the ids (within this round's input) of the centres that won
    points, ascending; ``centers``, ``counts`` and ``costs`` follow that order.
    For k-means ``assign_cost`` / ``result_cost`` are sums of squared distances
    to the input and the new centres; for k-medoids they are sums of unsquared
    distances to the input medoids and to the new medoids.
    """
    iteration: int
    input_k: int
    ids: list[int]
    centers: list[list[float]]
    counts: list[int]
    costs: list[float]
    assign_cost: float
    result_cost: float
    change: float | None = None
    prints: list[str] | None = None


@dataclass
class Fit:
    method: str
    cols: list[str]
    rounds: list[Round] = field(default_factory=list)
    converged: bool = False

    @property
    def iterations(self) -> int:
        return len(self.rounds)

    @property
    def centers(self) -> list[list[float]]:
        """Final centres, renumbered 0.. in id order."""
        return self.rounds[-1].centers

    @property
    def final_change(self) -> float | None:
        return self.rounds[-1].change

    def history(self, spark: SparkSession) -> DataFrame:
        """(iteration, cluster_id, <cols>, n, cost, max_change) for every round and centre."""
        rows = []
        for r in self.rounds:
            for cid, c, n, cost in zip(r.ids, r.centers, r.counts, r.costs):
                rows.append((r.iteration, cid, *[float(v) for v in c], int(n), float(cost), r.change))
        schema = T.StructType(
            [T.StructField("iteration", T.IntegerType()), T.StructField("cluster_id", T.IntegerType())]
            + [T.StructField(c, T.DoubleType()) for c in self.cols]
            + [T.StructField("n", T.LongType()), T.StructField("cost", T.DoubleType()),
               T.StructField("max_change", T.DoubleType())])
        return spark.createDataFrame(rows, schema)

    def round_costs(self, spark: SparkSession) -> DataFrame:
        rows = [(r.iteration, r.input_k, len(r.ids), float(r.assign_cost), float(r.result_cost))
                for r in self.rounds]
        return spark.createDataFrame(
            rows, "iteration INT, input_k INT, output_k INT, assign_cost DOUBLE, result_cost DOUBLE")

    def report(self, spark: SparkSession) -> DataFrame:
        """(cluster_id, <cols>, n, cost, converged, iterations, final_change), dense ids."""
        last = self.rounds[-1]
        rows = [(i, *[float(v) for v in c], int(n), float(cost), self.converged, self.iterations,
                 last.change)
                for i, (c, n, cost) in enumerate(zip(last.centers, last.counts, last.costs))]
        schema = T.StructType(
            [T.StructField("cluster_id", T.IntegerType())]
            + [T.StructField(c, T.DoubleType()) for c in self.cols]
            + [T.StructField("n", T.LongType()), T.StructField("cost", T.DoubleType()),
               T.StructField("converged", T.BooleanType()), T.StructField("iterations", T.IntegerType()),
               T.StructField("final_change", T.DoubleType())])
        return spark.createDataFrame(rows, schema)


def clean_vectors(df: DataFrame, cols: list[str], key: str | None) -> DataFrame:
    """Rows whose coordinates are all usable, one per ``key`` (copies share a key)."""
    valid = df.where(is_valid_vector(cols))
    return valid.dropDuplicates([key]) if key else valid


def label(points: DataFrame, cols: list[str] | str, centers: list[list[float]],
          id_col: str = "cluster_id", dist_col: str | None = None) -> DataFrame:
    """Adds the nearest centre's id (and optionally the distance to it); no shuffle."""
    near = nearest(cols, centers)
    out = points.withColumn("_near", near).withColumn(id_col, F.col("_near.cluster_id"))
    if dist_col:
        out = out.withColumn(dist_col, F.col("_near.distance"))
    return out.drop("_near")


def _means_round(points: DataFrame, cols: list[str], centers: list[list[float]], iteration: int) -> Round:
    near = nearest(cols, centers)
    assigned = points.select(near.alias("_n"), *[F.col(c).cast("double").alias(c) for c in cols])
    sq = F.col("_n.distance") * F.col("_n.distance")
    rows = (assigned.groupBy(F.col("_n.cluster_id").alias("cid"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum(sq).alias("sse"),
                 *[F.sum(c).alias(c) for c in cols])
            .collect())
    rows = sorted(rows, key=lambda r: r["cid"])
    ids, new, counts, costs = [], [], [], []
    for r in rows:
        n = r["n"]
        mean = [r[c] / n for c in cols]
        shift = sum((m - c0) ** 2 for m, c0 in zip(mean, centers[r["cid"]]))
        ids.append(r["cid"])
        new.append(mean)
        counts.append(n)
        # Squared error around the new mean, from the error around the input
        # centre: sum |x - m|^2 = sum |x - c|^2 - n |m - c|^2.
        costs.append(max(r["sse"] - n * shift, 0.0))
    assign_cost = float(sum(r["sse"] for r in rows))
    return Round(iteration, len(centers), ids, new, counts, costs, assign_cost, float(sum(costs)))


def _vector_means_round(points: DataFrame, col: str, centers: list[list[float]], iteration: int) -> Round:
    """A k-means round over an array column; every task adds up the vectors of each cluster."""
    table = np.array(centers, dtype=float)
    k, size = table.shape

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # per cluster: number of vectors, squared distances to the centre, and the vectors' sum
        totals = np.zeros((k, size + 2))
        for batch in batches:
            if len(batch):
                rows = np.stack(batch[col].to_numpy()).astype(float)
                distances, ids = nearest_rows(rows, table)
                np.add.at(totals, ids, np.column_stack([np.ones(len(rows)), distances**2, rows]))
        cells = np.flatnonzero(np.repeat(totals[:, 0] > 0, size + 2))
        yield pd.DataFrame({"cell": cells, "total": totals.ravel()[cells]})

    cells = (points.select(col).mapInPandas(add_up, "cell long, total double")
             .groupBy("cell").agg(F.sum("total").alias("total")).toPandas())
    totals = np.zeros(k * (size + 2))
    totals[cells["cell"]] = cells["total"]
    totals = totals.reshape(k, size + 2)
    ids = np.flatnonzero(totals[:, 0])
    n, sse, means = totals[ids, 0], totals[ids, 1], totals[ids, 2:] / totals[ids, :1]
    costs = np.maximum(sse - n * ((means - table[ids]) ** 2).sum(axis=1), 0.0)
    return Round(iteration, k, ids.tolist(), means.tolist(), n.astype(int).tolist(), costs.tolist(),
                 float(sse.sum()), float(costs.sum()))


def _medoids_round(blocks: DataFrame, cols: list[str], centers: list[list[float]], iteration: int,
                   previous: Round | None = None) -> Round:
    """Assign, then find the exact medoid of every cluster whose members changed.

    ``blocks`` holds every vector once, with the number of its points, packed for the tasks.
    A cluster with exactly the members that produced centre i in the previous
    round keeps that round's medoid and cost: the medoid depends only on the
    member multiset, recognised by its count and two hash sums.
    """
    members = assigned(blocks, cols, centers).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = {r["_g"]: r for r in members.groupBy("_g").agg(
            *[F.sum(c).alias(c) for c in ("_rows", "n", "cost", "low", "high")]).collect()}
        prints = {g: f"{r['n']}:{r['low']}:{r['high']}" for g, r in stats.items()}
        found = {}
        if previous is not None and previous.prints:
            for i, p in enumerate(previous.prints):
                if prints.get(i) == p:
                    found[i] = (previous.costs[i], previous.centers[i])
        changed = {g: r["_rows"] for g, r in stats.items() if g not in found}
        if changed:
            found |= least_cost_members(members.where(F.col("_g").isin(list(changed))).select("_g", "_block"), cols, changed)
    finally:
        members.unpersist()
    ids = sorted(found)
    return Round(iteration, len(centers), ids, [list(found[i][1]) for i in ids], [stats[i]["n"] for i in ids],
                 [found[i][0] for i in ids], float(sum(stats[i]["cost"] for i in ids)),
                 float(sum(found[i][0] for i in ids)), prints=[prints[i] for i in ids])


def _save_round(spark: SparkSession, state_dir: str, r: Round, converged: bool) -> None:
    prints = r.prints or [None] * len(r.ids)
    rows = [Row(cluster_id=cid, center=[float(v) for v in c], n=int(n), cost=float(cost),
                input_k=r.input_k, assign_cost=r.assign_cost, result_cost=r.result_cost,
                change=r.change, converged=converged, members=p, iteration=r.iteration)
            for cid, c, n, cost, p in zip(r.ids, r.centers, r.counts, r.costs, prints)]
    schema = ("cluster_id INT, center ARRAY<DOUBLE>, n BIGINT, cost DOUBLE, input_k INT, "
              "assign_cost DOUBLE, result_cost DOUBLE, change DOUBLE, converged BOOLEAN, members STRING, "
              "iteration INT")
    (spark.createDataFrame(rows, schema).coalesce(1).write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("iteration").parquet(f"{state_dir}/rounds"))


def _load_rounds(spark: SparkSession, state_dir: str) -> tuple[list[Round], bool]:
    saved = read_parquet_if_exists(spark, f"{state_dir}/rounds")
    if saved is None:
        return [], False
    by_round: dict[int, list] = {}
    for row in saved.collect():
        by_round.setdefault(row["iteration"], []).append(row)
    rounds, converged = [], False
    for it in sorted(by_round):
        if it != len(rounds) + 1:
            break
        rs = sorted(by_round[it], key=lambda x: x["cluster_id"])
        first = rs[0]
        rounds.append(Round(it, first["input_k"], [x["cluster_id"] for x in rs],
                            [list(x["center"]) for x in rs], [x["n"] for x in rs],
                            [x["cost"] for x in rs], first["assign_cost"], first["result_cost"],
                            first["change"], [x["members"] for x in rs] if first["members"] else None))
        converged = bool(first["converged"])
    return rounds, converged


def fit(points: DataFrame, cols: list[str] | str, seeds: list[list[float]], method: str = MEANS,
        max_iter: int = 10, tol: float | None = None, state_dir: str | None = None) -> Fit:
    """Run the seeded fit on ``points`` (already cleaned: every row is one point).

    ``tol=None`` runs exactly ``max_iter`` rounds; otherwise the fit stops after
    the first round whose change is at most ``tol`` (inclusive).  ``cols`` names one
    column per coordinate, or one array column of vectors as long as the seeds (k-means only).
    """
    vectors = isinstance(cols, str)
    if vectors and method != MEANS:
        raise ValueError("an array column can only be clustered by means")
    if max_iter < 1:
        raise ValueError("max_iter must be at least 1")
    if not seeds:
        raise ValueError("no seeds")
    if any(len(s) != len(seeds[0] if vectors else cols) for s in seeds):
        raise ValueError("every seed needs one coordinate per feature column")
    spark = points.sparkSession
    result = Fit(method, [cols] if vectors else list(cols))
    if state_dir:
        result.rounds, result.converged = _load_rounds(spark, state_dir)
    if result.converged or result.iterations >= max_iter:
        return result
    step = _vector_means_round if vectors else _means_round if method == MEANS else _medoids_round
    if method == MEDOIDS:
        vectors = points.groupBy(*[F.col(c).cast("double").alias(c) for c in cols]).agg(F.count("*").alias("_w"))
        rows = packed(vectors, [], cols)
    else:
        rows = points.select(*result.cols)
    # rows that the caller has stored stay stored
    stored = rows.storageLevel.useMemory
    cached = rows if stored else rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        centers = result.centers if result.rounds else [list(map(float, s)) for s in seeds]
        for it in range(result.iterations + 1, max_iter + 1):
            r = (step(cached, cols, centers, it, result.rounds[-1] if result.rounds else None)
                 if method == MEDOIDS else step(cached, cols, centers, it))
            if not r.ids:
                raise ValueError("no usable points to cluster")
            if result.rounds and len(r.centers) == len(result.centers):
                r.change = max_relative_change(result.centers, r.centers)
            result.rounds.append(r)
            result.converged = tol is not None and r.change is not None and r.change <= tol
            if state_dir:
                _save_round(spark, state_dir, r, result.converged)
            if result.converged:
                break
            centers = r.centers
    finally:
        if not stored:
            cached.unpersist()
    return result


def sum_squared_error(points: DataFrame, cols: list[str], centers: list[list[float]]) -> float:
    """Sum over points of the squared distance to the nearest centre."""
    near = nearest(cols, centers)
    d = near.getField("distance")
    return float(points.select((d * d).alias("_s")).agg(F.sum("_s")).collect()[0][0] or 0.0)


__all__ = ["Fit", "Round", "MEANS", "MEDOIDS", "clean_vectors", "fit", "label",
           "squared_distance", "sum_squared_error"]
