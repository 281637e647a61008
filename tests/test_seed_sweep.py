"""The seed sweeps against a plain version of the fit."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

from amity.plans import clustering
from tests.conftest import data_root


def plain_fit(points: np.ndarray, centers: np.ndarray) -> tuple[int, int, bool, float]:
    """Final K, rounds, whether the fit converged, and the squared error."""
    def distances(c):
        return np.sqrt(((points[:, None] - c[None]) ** 2).sum(axis=2))

    converged, rounds = False, 0
    while rounds < 10 and not converged:
        rounds += 1
        nearest = distances(centers).argmin(axis=1)
        moved = np.array([points[nearest == i].mean(axis=0) for i in range(len(centers)) if (nearest == i).any()])
        if rounds > 1 and len(moved) == len(centers):
            change = np.abs(moved - centers)[centers != 0] / np.abs(centers[centers != 0])
            converged = bool(change.max(initial=0.0) <= 0.05)
        centers = moved
    return len(centers), rounds, converged, float((distances(centers).min(axis=1) ** 2).sum())


@pytest.mark.parametrize("run, table, key, cols", [
    (clustering.run_kmeans_seed_sweep, "points", "point_id", ["x", "y", "z"]),
    (clustering.run_college_kmeans_seed_sweep, "colleges", "college_id", ["applications", "accepted", "enrolled"])])
def test_sweep(spark, run, table, key, cols):
    base = f"{data_root()}/sf0.001"
    rows = pq.read_table(f"{base}/{table}.parquet").to_pandas().drop_duplicates(key).dropna(subset=cols)
    points = rows[cols].to_numpy(dtype=float)
    files = {}
    for name in ("seed_lines", "seed_sets"):
        for r in pq.read_table(f"{base}/{name}.parquet").to_pandas().sort_values("line_no").itertuples():
            files.setdefault(r.seed_file, []).append([float(v) for v in r.line.split(",")])
    found = run(spark, base).collect()
    assert len(found) == (4 if table == "points" else 7)
    for r in found:
        final_k, rounds, converged, sse = plain_fit(points, np.array(files[r["seed_file"]]))
        assert (r["seeds"], r["final_k"], r["iterations"], r["converged"]) == (
            len(files[r["seed_file"]]), final_k, rounds, converged)
        assert r["sse"] == pytest.approx(sse, rel=1e-9)
