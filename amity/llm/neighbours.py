"""Approximate nearest neighbours by collision counting.

Every vector is projected onto random lines, and each line keeps its projections
in a sorted array.  Around a query's own projection a window opens on every line
and widens step by step (virtual rehashing: no new hash tables).  A vector that
lies in enough windows at once is verified by its true distance.  The search ends
when the k-th best distance is within the radius that the windows stand for, or
when the windows cover everything.

Vectors and queries are dealt into blocks of bounded size, and every task searches
one block of vectors for one block of queries; the best k of all blocks win.
Vectors that are null, zero, or hold null or non-finite components take no part,
and only vectors of equal length are compared.  Ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from amity.workspace import read_table

LINES = 48
#: A window reaches this many radii to each side; two vectors within the radius share it 13 times in 15.
REACH = 1.5
#: A vector found in this share of the windows is verified.
COLLISIONS = 0.7
WIDEN = 1.25
VECTOR_BLOCK, QUERY_BLOCK = 20_000, 2_000
_HITS = "query_id long, vec_id long, score double"


class ProjectedBlock:
    """Sorted projections of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 11):
        self.ids, self.vectors = ids, vectors
        self.lines = np.random.default_rng(seed).standard_normal((vectors.shape[1], LINES))
        shadow = vectors @ self.lines
        self.order = np.argsort(shadow, axis=0).T.astype(np.int32)
        self.sorted = np.sort(shadow, axis=0).T

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the k nearest vectors found, the query's own row left out."""
        size, at = len(self.ids), query @ self.lines
        middle = np.array([np.searchsorted(s, a) for s, a in zip(self.sorted, at)])
        low, high = middle.copy(), middle.copy()
        hits = np.zeros(size, dtype=np.int32)
        distance = np.full(size, np.inf)
        distance[self.ids == query_id] = np.nan
        edge = np.minimum(middle + k, size - 1)
        radius = max(np.median(np.abs(self.sorted[np.arange(LINES), edge] - at)) / REACH,
                     1e-6 * np.abs(at).max(), 1e-300)
        while True:
            fresh = []
            for i, (s, a) in enumerate(zip(self.sorted, at)):
                left = np.searchsorted(s, a - REACH * radius, "left")
                right = np.searchsorted(s, a + REACH * radius, "right")
                fresh += [self.order[i, left:low[i]], self.order[i, high[i]:right]]
                low[i], high[i] = min(left, low[i]), max(right, high[i])
            hits += np.bincount(np.concatenate(fresh), minlength=size).astype(np.int32)
            new = np.flatnonzero((hits >= COLLISIONS * LINES) & np.isinf(distance))
            distance[new] = np.sqrt(((self.vectors[new] - query) ** 2).sum(axis=1))
            found = np.flatnonzero(np.isfinite(distance))
            if len(found) >= k and np.partition(distance[found], k - 1)[k - 1] <= radius or (high - low).min() == size:
                best = found[np.lexsort((self.ids[found], distance[found]))[:k]]
                return self.ids[best], distance[best]
            radius *= WIDEN


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: all components finite, not all zero."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score`` for the k nearest of every query.

    Both inputs have ``vec_id`` and ``embedding``.
    """
    def prepared(rows: DataFrame) -> DataFrame:
        return rows.where(usable(F.col("embedding"))).select(
            "vec_id", F.col("embedding").cast("array<double>").alias("v"), F.size("embedding").alias("dim"))

    rows, asked = prepared(vectors), prepared(queries)
    row_blocks = rows.count() // VECTOR_BLOCK + 1
    query_blocks = asked.count() // QUERY_BLOCK + 1
    pair = ["dim", "block", "part"]
    rows = (rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(row_blocks)))
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)).cast("array<long>"))))
    asked = (asked.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1)).cast("array<long>"))))

    def search(block: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(wanted):
            index = ProjectedBlock(block["vec_id"].to_numpy(), np.stack(block["v"].to_numpy()))
            for query_id, query in zip(wanted["vec_id"], wanted["v"]):
                ids, scores = index.search(query_id, np.asarray(query), k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    hits = rows.groupBy(*pair).cogroup(asked.groupBy(*pair)).applyInPandas(search, _HITS)
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (hits.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
