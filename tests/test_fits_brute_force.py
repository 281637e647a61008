"""The seeded fits against a plain NumPy version of the same rules, on the stored tables."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest
from amity.plans import clustering
from tests.conftest import data_root


def table_points(base: str, seed_file: str):
    con = duckdb.connect()
    pts = np.array(con.execute(f"""
        SELECT DISTINCT point_id, x, y, z FROM read_parquet('{base}/points.parquet')
        WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL AND NOT isnan(x) AND NOT isnan(y) AND NOT isnan(z)
        ORDER BY point_id""").fetchall(), dtype=np.float64)[:, 1:]
    lines = con.execute(f"""SELECT line FROM read_parquet('{base}/seed_lines.parquet')
        WHERE seed_file = '{seed_file}' ORDER BY line_no""").fetchall()
    seeds = np.array([[float(v) for v in r[0].rstrip("\r").split(",")] for r in lines])
    return pts, seeds


def assign(pts, centers):
    d = np.sqrt(((pts[:, None, :] - centers[None, :, :]) ** 2).sum(-1))
    return d.argmin(axis=1)


def medoid(members):
    cost = np.sqrt(((members[:, None, :] - members[None, :, :]) ** 2).sum(-1)).sum(1)
    best = cost.min()
    tied = sorted(tuple(v) for v, c in zip(members, cost) if c <= best + abs(best) * 1e-12)
    return np.array(tied[0])


def brute_fit(pts, seeds, update, max_iter, tol):
    centers, prev, history = seeds, None, []
    for it in range(1, max_iter + 1):
        lab = assign(pts, centers)
        ids = sorted(set(lab.tolist()))
        new = np.array([update(pts[lab == i]) for i in ids])
        change = None
        if prev is not None and len(prev) == len(new):
            rel = [abs((b - a) / a) for p, c in zip(prev, new) for a, b in zip(p, c) if a != 0]
            change = max(rel) if rel else 0.0
        history.append((ids, new, change))
        if tol is not None and change is not None and change <= tol:
            return history, True
        prev = centers = new
    return history, False


def compare(fit_rows, history, cols):
    by_round = {}
    for r in fit_rows:
        by_round.setdefault(r["iteration"], {})[r["cluster_id"]] = [r[c] for c in cols]
    assert sorted(by_round) == list(range(1, len(history) + 1))
    for it, (ids, new, _) in enumerate(history, start=1):
        assert sorted(by_round[it]) == ids
        for i, c in zip(ids, new):
            assert np.allclose(by_round[it][i], c, rtol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_kmeans_until_converged(spark, folder):
    base = f"{data_root()}/{folder}"
    pts, seeds = table_points(base, "kseed_5.csv")
    history, converged = brute_fit(pts, seeds, lambda m: m.mean(axis=0), 10, 0.05)
    rows = clustering.run_kmeans_until_converged(spark, base).collect()
    compare(rows, history, ["x", "y", "z"])
    report = clustering.run_kmeans_report(spark, base).collect()
    assert all(r["converged"] == converged and r["iterations"] == len(history) for r in report)


def test_kmeans_fixed_rounds_and_costs(spark):
    base = f"{data_root()}/sf0.01"
    pts, seeds = table_points(base, "kseed_5.csv")
    history, _ = brute_fit(pts, seeds, lambda m: m.mean(axis=0), 10, None)
    compare(clustering.run_kmeans_fixed_rounds(spark, base).collect(), history, ["x", "y", "z"])
    costs = sorted(clustering.run_kmeans_round_costs(spark, base).collect(), key=lambda r: r["iteration"])
    assert [r["iteration"] for r in costs] == list(range(1, 11))
    for a, b in zip(costs, costs[1:]):
        assert b["assign_sse"] <= a["assign_sse"] * (1 + 1e-9)
    assert all(r["result_sse"] <= r["assign_sse"] * (1 + 1e-9) for r in costs)


def test_kmedoids_until_converged(spark):
    base = f"{data_root()}/sf0.001"
    pts, seeds = table_points(base, "kmedseed_5.csv")
    history, converged = brute_fit(pts, seeds, medoid, 10, 0.05)
    compare(clustering.run_kmedoids_until_converged(spark, base).collect(), history, ["x", "y", "z"])
    report = clustering.run_kmedoids_report(spark, base).collect()
    assert all(r["converged"] == converged for r in report)


def test_labels_cover_every_point(spark):
    base = f"{data_root()}/sf0.01"
    pts, _ = table_points(base, "kseed_5.csv")
    labels = clustering.run_kmeans_point_labels(spark, base)
    assert labels.count() == len(pts) == labels.select("point_id").distinct().count()


def test_exact_silhouette_matches_brute_force(spark):
    base = f"{data_root()}/sf0.001"
    pts, seeds = table_points(base, "kseed_5.csv")
    history, _ = brute_fit(pts, seeds, lambda m: m.mean(axis=0), 10, 0.05)
    lab = assign(pts, history[-1][1])
    d = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1))
    k = lab.max() + 1
    s = np.zeros(len(pts))
    for i in range(len(pts)):
        own = lab == lab[i]
        if own.sum() == 1:
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in range(k) if c != lab[i] and (lab == c).any())
        s[i] = 0.0 if max(a, b) == 0 else (b - a) / max(a, b)
    got = {r["cluster_id"]: r for r in clustering.run_silhouette_score(spark, base).collect()}
    for c in range(k):
        assert got[c]["silhouette"] == pytest.approx(s[lab == c].mean(), abs=1e-9)
        assert got[c]["overall"] == pytest.approx(s.mean(), abs=1e-9)
    approx = {r["cluster_id"]: r for r in clustering.run_approx_silhouette(spark, base).collect()}
    for c in range(k):
        assert abs(approx[c]["silhouette"] - s[lab == c].mean()) <= 0.02
        assert abs(approx[c]["overall"] - s.mean()) <= 0.02
