"""Vector expressions: validity, Euclidean distance and nearest-centre assignment.

Assignment is a projection without a shuffle.  A few centres are literals in the plan,
which whole-stage codegen compiles; many centres, and vectors kept in an array column,
go to the tasks as one array for a vectorised function.  Both give the same answers: distances are
``sqrt((a0-b0)^2 + (a1-b1)^2 + ...)`` summed left to right; the nearest centre
is the smallest (distance, id) pair, so equal distances go to the lowest id.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Up to this many centres are written into the plan.
FEW_CENTERS = 32
#: Distances that the vectorised functions hold at once.
_CELLS = 200_000

# The functions below run in Python workers; ship them by value so the
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def is_valid_vector(cols: list[str]) -> Column:
    """True when every coordinate is non-null and not NaN."""
    cond = None
    for c in cols:
        ok = F.col(c).isNotNull() & ~F.isnan(F.col(c))
        cond = ok if cond is None else (cond & ok)
    return cond


def squared_distance(cols: list[str], center: list[float]) -> Column:
    total = None
    for c, v in zip(cols, center, strict=True):
        diff = F.col(c).cast("double") - F.lit(float(v))
        term = diff * diff
        total = term if total is None else total + term
    return total


def distance(cols: list[str], center: list[float]) -> Column:
    return F.sqrt(squared_distance(cols, center))


def distance_matrix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between the rows of ``a`` and of ``b``, summed per coordinate in order."""
    total = np.zeros((len(a), len(b)))
    part = np.empty_like(total)
    for j in range(a.shape[1]):
        np.subtract.outer(a[:, j], b[:, j], out=part)
        np.multiply(part, part, out=part)
        total += part
    return np.sqrt(total, out=total)


def nearest_rows(vectors: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distance to, and number of, every row's nearest centre; ties go to the lowest number."""
    distances, ids = np.empty(len(vectors)), np.empty(len(vectors), dtype=np.int32)
    rows = max(_CELLS // len(centers), 1)
    for start in range(0, len(vectors), rows):
        found = distance_matrix(vectors[start:start + rows], centers)
        ids[start:start + rows] = found.argmin(axis=1)
        distances[start:start + rows] = found.min(axis=1)
    return distances, ids


def nearest(cols: list[str] | str, centers: list[list[float]]) -> Column:
    """struct(distance, cluster_id) of the nearest centre; ties go to the lowest id.

    ``cols`` names one column per coordinate, or one array column that holds them all.
    """
    if not centers:
        raise ValueError("no centres to assign to")
    if isinstance(cols, list) and len(centers) <= FEW_CENTERS:
        options = [F.struct(distance(cols, c).alias("distance"), F.lit(i).alias("cluster_id"))
                   for i, c in enumerate(centers)]
        return options[0] if len(options) == 1 else F.least(*options)
    table = np.array(centers, dtype=float)

    def search(*parts: pd.Series) -> pd.DataFrame:
        if isinstance(cols, str):
            rows = np.stack(parts[0].to_numpy()) if len(parts[0]) else np.zeros((0, table.shape[1]))
        else:
            rows = np.column_stack([p.to_numpy() for p in parts])
        distances, ids = nearest_rows(rows.astype(float), table)
        return pd.DataFrame({"distance": distances, "cluster_id": ids})

    found = F.pandas_udf(search, "distance double, cluster_id int", F.PandasUDFType.SCALAR)
    return found(cols) if isinstance(cols, str) else found(*[F.col(c).cast("double") for c in cols])


def max_relative_change(prev: list[list[float]], cur: list[list[float]]) -> float:
    """Largest |cur - prev| / |prev| over centres and coordinates, skipping prev == 0.

    Both lists hold the same number of centres in the same (renumbered) order;
    the result is 0.0 when every previous coordinate is zero.
    """
    if len(prev) != len(cur):
        raise ValueError("centre sets differ in size")
    best = 0.0
    for p, c in zip(prev, cur):
        for a, b in zip(p, c, strict=True):
            if a != 0:
                best = max(best, abs((b - a) / a))
    return best
