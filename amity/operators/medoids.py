"""Exact medoids by discarding candidates with the slope and the curvature of the cost.

The medoid of a group is the member whose sum of (unsquared) Euclidean distances to all
members is smallest.  Few members need that sum worked out.  Each round:

1. brings a few candidates to the driver: first those of a random sample of the group that are
   next to the place where the sample's sum is least, later the members in question whose lower bound is smallest;
2. sends them to all tasks, together with the place where the sum is about least, whether a
   member is there or not.  The tasks add up the distances to the members they hold, and the
   slopes and curvatures of these sums; a few numbers per task and place are shuffled;
3. drops every member that can no longer win.  The sum is a convex function of the place, so
   it lies nowhere below a bowl that touches it at one of these places.  The bowl at the least
   sum leaves only the members next to it.

The rounds end when nobody is left.  The first one leaves a few members around the place of
least cost, so that the number of candidates does not grow with the group.  If the members lie
on a line, the bowls are flat, and a few more rounds are needed.  No member is copied, and
a group that holds most of the rows spreads over all tasks.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from amity.functions.vectors import distance_matrix, nearest_rows

#: Candidates per group in the first round, which doubles from round to round, and for all groups at most.
FIRST_BATCH, LARGEST_BATCH = 8, 32_768
#: Members per group, and for all groups, from which the first candidates are chosen.
SAMPLE, LARGEST_SAMPLE = 20_000, 200_000
#: Members that a task packs at once.
BLOCK = 200_000
#: Rounding may move a bound or a cost by this share.
ROUNDING = 1e-9

# The functions below run in Python workers; ship them by value so the
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _reach(places: np.ndarray) -> float:
    """How far from the ``places`` their curvatures hold: as far as the candidates mostly are from the last place."""
    return float(np.median(np.linalg.norm(places[:-1] - places[-1], axis=1)))


def _curvature(shape: np.ndarray, size: int) -> np.ndarray:
    """The curvature of a cost as a matrix, from its shape at a place with ``size`` coordinates."""
    bend = np.zeros((size, size))
    bend[np.triu_indices(size)] = shape[2 + size:]
    return bend + bend.T - np.diag(bend.diagonal())


def _lowest_place(places: np.ndarray, shapes: np.ndarray) -> np.ndarray:
    """About where the cost is least, by slope and curvature at the cheapest of the ``places``."""
    size = places.shape[1]
    cheapest = shapes[:, 0].argmin()
    shape = shapes[cheapest]
    return places[cheapest] - np.linalg.pinv(_curvature(shape, size), hermitian=True) @ shape[2:2 + size]


def _shape_of_cost(places: np.ndarray, members: np.ndarray, weights: np.ndarray, reach: float) -> np.ndarray:
    """Per place, the weighted sum of its distances to the members, the weight of members at the
    place itself, the slope of the sum without these, and its least curvature within ``reach`` (upper triangle).

    Moving by d from a place at distance a changes that distance by the slope times d, and by at
    least (d^2 - (share of d towards the member)^2) / (2 a + 2 |d|) more.
    """
    apart = distance_matrix(places, members)
    found = [apart @ weights, (apart == 0) @ weights]
    # a member has no slope at its own place, where all differences are zero
    scale = 1 / np.maximum(apart, np.finfo(float).tiny * 1e16)
    towards = []
    for j in range(places.shape[1]):
        towards.append(np.subtract.outer(places[:, j], members[:, j]) * scale)
        found.append(towards[j] @ weights)
    bend = np.where(apart > 0, weights, 0.0) / np.maximum(apart + reach, np.finfo(float).tiny * 1e16)
    total = bend.sum(axis=1)
    for j, one in enumerate(towards):
        part = one * bend
        for k in range(j, len(towards)):
            found.append((total if j == k else 0.0) - np.einsum("ij,ij->i", part, towards[k]))
    return np.column_stack(found)


def packed(rows: DataFrame, group_cols: list[str], cols: list[str]) -> DataFrame:
    """(group..., _rows, n, _block): the members in blocks of one group, so that each round reads them fast.

    A block holds the coordinates and the weight of every member as doubles.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def blocks() -> pd.DataFrame:
            whole = pd.concat(held)
            parts = [(rows[group_cols].iloc[:1], rows) for _, rows in (whole.groupby(group_cols) if group_cols else [(0, whole)])]
            return pd.concat([key.assign(_rows=len(rows), n=rows["_w"].sum(),
                                         _block=rows[[*cols, "_w"]].to_numpy(dtype=float).tobytes())
                              for key, rows in parts])

        held = []
        for batch in batches:
            if len(batch):
                held.append(batch)
            if sum(map(len, held)) >= BLOCK:
                yield blocks()
                held = []
        if held:
            yield blocks()

    schema = rows.select(*group_cols).schema.add("_rows", "long").add("n", "long").add("_block", "binary")
    return rows.mapInPandas(pack, schema)


def _hashes(rows: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every row of doubles."""
    total = np.zeros(len(rows), dtype=np.uint64)
    for column in rows.T:
        total ^= np.ascontiguousarray(column + 0.0).view(np.uint64)
        total *= np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    return total ^ (total >> np.uint64(32))


def assigned(blocks: DataFrame, cols: list[str], centers: list[list[float]]) -> DataFrame:
    """(_g, _rows, n, cost, low, high, _block): the members of every block, parted by their nearest centre.

    ``cost`` sums up their distances to it; ``low`` and ``high`` are sums of hashes that tell sets of members apart.
    """
    table = np.array(centers, dtype=float)
    width = len(cols) + 1

    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch["_block"]:
                rows = np.frombuffer(block).reshape(-1, width)
                distances, ids = nearest_rows(rows[:, :-1], table)
                counts = rows[:, -1].astype(np.int64)
                hashes = _hashes(rows[:, :-1])
                low, high = (hashes & 0xFFFFFFFF).astype(np.int64), (hashes >> 32).astype(np.int64)
                found = []
                for g in np.unique(ids):
                    own = ids == g
                    n = counts[own]
                    found.append((g, len(n), n.sum(), distances[own] @ n, low[own] @ n, high[own] @ n, rows[own].tobytes()))
                yield pd.DataFrame(found, columns=["_g", "_rows", "n", "cost", "low", "high", "_block"])

    return blocks.select("_block").mapInPandas(
        part, "_g int, _rows long, n long, cost double, low long, high long, _block binary")


def _costs(members: DataFrame, cols: list[str], candidates: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """For every candidate of every group, the sum of its distances to the group's members, and its shape."""
    names = [f"s{j}" for j in range(2 + len(cols) + len(cols) * (len(cols) + 1) // 2)]
    width = len(cols) + 1

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {g: np.zeros((len(c), len(names))) for g, c in candidates.items()}
        reach = {g: _reach(c) for g, c in candidates.items()}
        for batch in batches:
            for g, block in zip(batch["_g"], batch["_block"]):
                if g in totals:
                    rows = np.frombuffer(block).reshape(-1, width)
                    for t in range(0, len(totals[g]), 64):
                        places = candidates[g][t:t + 64]
                        step = 16_384 // len(places)
                        for s in range(0, len(rows), step):
                            part = rows[s:s + step]
                            totals[g][t:t + 64] += _shape_of_cost(places, part[:, :-1], part[:, -1], reach[g])
        for g, total in totals.items():
            yield pd.DataFrame(total, columns=names).assign(_g=g, nth=np.arange(len(total)))[["_g", "nth", *names]]

    schema = "_g int, nth int, " + ", ".join(f"{n} double" for n in names)
    rows = (members.mapInPandas(add_up, schema).groupBy("_g", "nth").agg(*[F.sum(n).alias(n) for n in names])
            .toPandas().sort_values(["_g", "nth"]))
    return {g: part[names].to_numpy() for g, part in rows.groupby("_g")}


def _least_costs(x: np.ndarray, place: np.ndarray, shape: np.ndarray, reach: float) -> np.ndarray:
    """Lower bounds of the cost at the places ``x``, from its shape at one ``place``."""
    size = len(place)
    bend = _curvature(shape, size)
    way = x - place
    far = np.sqrt(np.einsum("ij,ij->i", way, way))
    # beyond the reach a convex function rises at least as fast as up to there
    holds = reach / np.maximum(far, max(reach, np.finfo(float).tiny))
    curved = np.maximum(np.einsum("ij,ij->i", way @ bend, way), 0.0)
    return shape[0] + shape[1] * far + way @ shape[2:2 + size] + holds * curved / 2


def _still_possible(blocks: DataFrame, cols: list[str], known: dict[int, tuple], first: bool) -> DataFrame:
    """The members that may still win, in blocks that hold the largest lower bound of their cost as weight.

    ``known`` holds, per group, the last places (candidates, and one that need not be a member), the
    shapes of their costs and the highest cost that can still win.  The ``first`` time, no bounds are known.
    """
    width = len(cols) + 1

    def left(g: int, block: bytes) -> bytes:
        if g not in known:
            return block
        places, shapes, limit = known[g]
        reach = _reach(places)
        rows = np.frombuffer(block).reshape(-1, width).copy()
        if first:
            rows[:, -1] = 0.0
        # the cheapest candidate rules out most
        for c in np.argsort(shapes[:, 0]):
            x = rows[:, :-1]
            rows[:, -1] = np.maximum(rows[:, -1], _least_costs(x, places[c], shapes[c], reach))
            possible = rows[:, -1] <= limit
            if c < len(places) - 1:  # a candidate itself is settled
                possible &= (x != places[c]).any(axis=1)
            rows = rows[possible]
        return rows.tobytes()

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept = batch.assign(_block=[left(*b) for b in zip(batch["_g"], batch["_block"])])
            yield kept[kept["_block"].map(len) > 0]

    return blocks.mapInPandas(keep, blocks.schema)


def _picked(blocks: DataFrame, cols: list[str], pick: Callable[[int, bytes, np.ndarray], np.ndarray]) -> DataFrame:
    """(_g, coordinates..., _w): the rows that ``pick`` takes from every block."""
    def take(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for g, block in zip(batch["_g"], batch["_block"]):
                rows = pick(g, block, np.frombuffer(block).reshape(-1, len(cols) + 1))
                yield pd.DataFrame(rows, columns=[*cols, "_w"]).assign(_g=g)

    return blocks.mapInPandas(take, "_g int, " + ", ".join(f"`{c}` double" for c in [*cols, "_w"]))


def _sample(members: DataFrame, cols: list[str], sizes: dict[int, int], most: int) -> DataFrame:
    """About ``most`` members of every group, spread over all blocks."""
    steps = {g: max(size // most, 1) for g, size in sizes.items()}
    return _picked(members, cols, lambda g, block, rows: rows[zlib.crc32(block) % steps[g]::steps[g]])


def _lowest(alive: DataFrame, cols: list[str], most: int) -> DataFrame:
    """The ``most`` members of every group with the smallest lower bounds."""
    nth = F.row_number().over(Window.partitionBy("_g").orderBy("_w", *cols))
    some = _picked(alive, cols, lambda g, block, rows: rows[np.argsort(rows[:, -1], kind="stable")[:most]])
    return some.withColumn("_nth", nth).where(F.col("_nth") <= most)


def _central_place(sample: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """About where the weighted distances to the rows of a sample sum up to least."""
    place = np.median(sample, axis=0)
    for _ in range(50):
        apart = np.linalg.norm(sample - place, axis=1)
        if not apart.any():
            break
        pull = weights / np.maximum(apart, apart.mean() * 1e-6)
        place = pull @ sample / pull.sum()
    return place


def least_cost_members(members: DataFrame, cols: list[str], sizes: dict[int, int], rel_tol: float = 1e-12,
                       first_batch: int = FIRST_BATCH) -> dict[int, tuple[float, tuple]]:
    """For every group, the cost and the vector of its exact medoid.

    ``members`` holds the groups as stored blocks (_g, _block), ``sizes`` the vectors of each group.
    Costs within ``rel_tol`` of the smallest count as tied; ties go to the smallest vector.
    """
    alive = members
    held = []
    best = {g: (np.inf, []) for g in sizes}  # lowest cost so far, and all within the tolerance
    lowest = {}  # where the cost of a group is about least
    batch = first_batch
    try:
        while True:
            most = max(min(batch, LARGEST_BATCH // len(sizes)), 1)
            first = batch == first_batch
            picked = (_sample(members, cols, sizes, max(min(SAMPLE, LARGEST_SAMPLE // len(sizes)), 1))
                      if first else _lowest(alive, cols, most)).toPandas()
            if picked.empty and not first:
                break
            candidates = {g: rows[cols].to_numpy(dtype=float) for g, rows in picked.groupby("_g")}
            if first:
                lowest = {g: _central_place(candidates[g], rows["_w"].to_numpy()) for g, rows in picked.groupby("_g")}
                candidates = {g: sample[np.argsort(np.linalg.norm(sample - lowest[g], axis=1), kind="stable")[:most]]
                              for g, sample in candidates.items()}
            places = {g: np.vstack([rows, lowest[g]]) for g, rows in candidates.items()}
            known = {}
            for g, shapes in _costs(members, cols, places).items():
                costs = shapes[:-1, 0]
                low = min(best[g][0], costs.min())
                tied = [*best[g][1], *zip(costs.tolist(), map(tuple, candidates[g].tolist()))]
                best[g] = (low, [t for t in tied if t[0] <= low + abs(low) * rel_tol])
                known[g] = (places[g], shapes, low * (1 + rel_tol + ROUNDING))
                lowest[g] = _lowest_place(places[g], shapes)
            alive = _still_possible(alive, cols, known, first).persist(StorageLevel.MEMORY_AND_DISK)
            held.append(alive)
            batch *= 2
    finally:
        for frame in held:
            frame.unpersist()
    return {g: min(tied, key=lambda t: t[1]) for g, (_, tied) in best.items()}


def exact_medoids(df: DataFrame, group_cols: list[str], cols: list[str], rel_tol: float = 1e-12,
                  first_batch: int = FIRST_BATCH, weight: str | None = None) -> DataFrame:
    """(group..., cols..., cost, n): the exact medoid of every group, computed at once.

    Every row of ``df`` is one member, or as many as its column ``weight`` says if no vector of a
    group is repeated; rows without a group take no part.  Costs within
    ``rel_tol`` (relative) of the smallest count as tied; ties go to the lexicographically
    smallest vector.  ``n`` is the number of members of the group.  The driver holds one row
    per group, one sample and one batch of candidates.
    """
    spark = df.sparkSession
    vectors = [*group_cols, *[F.col(c).cast("double").alias(c) for c in cols]]
    grouped = df.dropna(subset=group_cols)
    grouped = (grouped.select(*vectors, F.col(weight).alias("_w")) if weight
               else grouped.groupBy(*vectors).agg(F.count("*").alias("_w")))
    members = packed(grouped, group_cols, cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        groups = members.groupBy(*group_cols).agg(F.sum("n").alias("n"), F.sum("_rows").alias("_rows")).collect()
        result_schema = grouped.drop("_w").withColumns({"cost": F.lit(0.0), "n": F.lit(0).cast("long")}).schema
        if not groups:
            return spark.createDataFrame([], result_schema)
        numbers = spark.createDataFrame([(*[r[c] for c in group_cols], g) for g, r in enumerate(groups)],
                                        grouped.select(*group_cols, F.lit(0).alias("_g")).schema)
        found = least_cost_members(members.join(F.broadcast(numbers), group_cols).select("_g", "_block"), cols,
                                   {g: r["_rows"] for g, r in enumerate(groups)}, rel_tol, first_batch)
    finally:
        members.unpersist()
    rows = [(*[groups[g][c] for c in group_cols], *vector, cost, groups[g]["n"]) for g, (cost, vector) in found.items()]
    return spark.createDataFrame(rows, result_schema)
