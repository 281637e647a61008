"""The fit loop on small hand-made point sets (a number v stands for the point (v, 0, 0))."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from amity.operators import clustering, medoids
from amity.operators.clustering import MEANS, MEDOIDS, fit, label
from amity.operators.medoids import exact_medoids

COLS = ["x", "y", "z"]


def pts(spark, values):
    return spark.createDataFrame([(float(v), 0.0, 0.0) for v in values], "x DOUBLE, y DOUBLE, z DOUBLE")


def seeds(values):
    return [[float(v), 0.0, 0.0] for v in values]


def xs(f):
    return [c[0] for c in f.centers]


def test_kmeans_converges(spark):
    f = fit(pts(spark, [1, 2, 3, 10, 11, 12]), COLS, seeds([1, 2]), MEANS, 10, 0.0)
    assert [[c[0] for c in r.centers] for r in f.rounds] == [[1, 7.6], [2, 11], [2, 11]]
    assert [r.change for r in f.rounds] == [None, 1.0, 0.0]
    assert f.converged and f.iterations == 3


def test_cap_reached(spark):
    f = fit(pts(spark, [1, 2, 3, 10, 11, 12]), COLS, seeds([1, 2]), MEANS, 2, 0.0)
    assert xs(f) == [2, 11] and not f.converged and f.final_change == 1.0


def test_inclusive_threshold(spark):
    f = fit(pts(spark, [1, 2, 3, 10, 11, 12]), COLS, seeds([1, 2]), MEANS, 10, 1.0)
    assert f.converged and f.iterations == 2


def test_seeds_already_optimal_still_take_two_rounds(spark):
    f = fit(pts(spark, [1, 3, 10, 12]), COLS, seeds([2, 11]), MEANS, 10, 0.0)
    assert f.converged and f.iterations == 2


def test_assignment_tie_goes_to_lowest_id(spark):
    f = fit(pts(spark, [1, 5, 9]), COLS, seeds([1, 9]), MEANS, 1)
    assert xs(f) == [3, 9]


def test_empty_cluster_in_round_one(spark):
    f = fit(pts(spark, [1, 2, 10, 11]), COLS, seeds([1, 100, 10]), MEANS, 2)
    assert f.rounds[0].ids == [0, 2] and [c[0] for c in f.rounds[0].centers] == [1.5, 10.5]
    assert f.rounds[1].ids == [0, 1]


def test_shrink_in_round_two_gives_null_change(spark):
    f = fit(pts(spark, [3, 4, 10, 11]), COLS, seeds([0, 7, 14]), MEANS, 10, 0.0)
    assert [[c[0] for c in r.centers] for r in f.rounds] == [[3, 7, 11], [3.5, 10.5], [3.5, 10.5]]
    assert [r.change for r in f.rounds] == [None, None, 0.0]
    assert f.converged and f.iterations == 3


def test_zero_coordinates_are_skipped(spark):
    f = fit(pts(spark, [-1, 1, 4, 20, 20, 20]), COLS, seeds([0, 6]), MEANS, 10, 0.3)
    assert [c[0] for c in f.rounds[0].centers] == [0, 16]
    assert [c[0] for c in f.rounds[1].centers] == pytest.approx([4 / 3, 20])
    assert f.rounds[1].change == pytest.approx(0.25)
    assert f.converged and f.iterations == 2


@pytest.mark.parametrize("values,want", [([1, 2, 3, 4, 100], 3), ([1, 2, 9, 9, 9], 9), ([5, 3], 3)])
def test_medoid_rules(spark, values, want):
    f = fit(pts(spark, values), COLS, seeds([1]), MEDOIDS, 1)
    assert xs(f) == [want]


def test_kmedoids_converges(spark):
    f = fit(pts(spark, [1, 2, 3, 10, 11, 12]), COLS, seeds([1, 2]), MEDOIDS, 10, 0.0)
    assert [[c[0] for c in r.centers] for r in f.rounds] == [[1, 10], [2, 11], [2, 11]]
    assert f.converged and f.iterations == 3


def brute_force_medoids(groups, data):
    """Per group: the medoid (ties to the smallest vector) and its cost."""
    found = {}
    for g in sorted(set(groups.tolist())):
        m = data[groups == g]
        cost = np.sqrt(((m[:, None, :] - m[None, :, :]) ** 2).sum(-1)).sum(1)
        tied = sorted(tuple(v) for v, c in zip(m, cost) if c <= cost.min() * (1 + 1e-12))
        found[g] = (tied[0], cost.min(), len(m))
    return found


@pytest.mark.parametrize("spread, batch", [(5.0, 4), (50.0, 64), (400.0, 512)])
def test_exact_medoids_match_brute_force_over_many_rounds(spark, spread, batch):
    rng = np.random.default_rng(11)
    centres = np.array([[0, 0, 0], [3000, 0, 0], [0, 3000, 3000]])
    groups = rng.choice(3, size=3000, p=[0.7, 0.2, 0.1])
    data = np.round(centres[groups] + rng.normal(0, spread, size=(3000, 3)), 1)
    data[::20] = rng.uniform(-5000, 8000, size=(150, 3)).round(0)
    data[5:400:7] = data[4]
    df = spark.createDataFrame([(int(g), *map(float, v)) for g, v in zip(groups, data)],
                               "g INT, x DOUBLE, y DOUBLE, z DOUBLE").repartition(5)
    got = {r["g"]: r for r in exact_medoids(df, ["g"], COLS, first_batch=batch).collect()}
    for g, (vector, cost, n) in brute_force_medoids(groups, data).items():
        assert (got[g]["x"], got[g]["y"], got[g]["z"]) == vector and got[g]["n"] == n
        assert got[g]["cost"] == pytest.approx(cost, rel=1e-12)


def test_medoids_of_ties_lone_members_and_nothing(spark):
    schema = "g STRING, x DOUBLE, y DOUBLE, z DOUBLE"
    square = [("a", float(x), float(y), 0.0) for x in (0, 1) for y in (0, 1)]
    got = exact_medoids(spark.createDataFrame([*square, ("b", 7.0, 7.0, 7.0), (None, 1.0, 1.0, 1.0)], schema), ["g"], COLS)
    assert sorted(tuple(r)[:4] + (r["n"],) for r in got.collect()) == [("a", 0, 0, 0, 4), ("b", 7, 7, 7, 1)]
    assert exact_medoids(spark.createDataFrame([], schema), ["g"], COLS).count() == 0


def test_a_thousand_centres_are_assigned_by_the_same_rule(spark):
    rng = np.random.default_rng(5)
    data = rng.integers(0, 40, size=(4000, 3)).astype(float)
    centres = rng.integers(0, 40, size=(1000, 3)).astype(float).tolist()
    df = spark.createDataFrame([(i, *v) for i, v in enumerate(data.tolist())], "id INT, x DOUBLE, y DOUBLE, z DOUBLE")
    want = np.sqrt(((data[:, None] - np.array(centres)) ** 2).sum(-1))
    got = label(df, COLS, centres, dist_col="d").orderBy("id").toPandas()
    assert (got["cluster_id"] == want.argmin(axis=1)).all() and (got["d"] == want.min(axis=1)).all()
    few = [r["cluster_id"] for r in label(df, COLS, centres[:20]).orderBy("id").collect()]
    assert few == want[:, :20].argmin(axis=1).tolist()
    f = fit(df, COLS, centres, MEANS, 2)
    assert f.iterations == 2 and sum(f.rounds[0].counts) == 4000 and f.rounds[0].ids == sorted(set(want.argmin(axis=1)))


def test_exact_medoids_work_out_few_candidates(spark, monkeypatch):
    worked_out, costs = [], medoids._costs

    def counted(members, cols, candidates):
        worked_out.extend(len(c) for c in candidates.values())
        return costs(members, cols, candidates)

    monkeypatch.setattr(medoids, "_costs", counted)
    points = np.random.default_rng(4).normal(size=(6000, 3))
    (got,) = exact_medoids(spark.createDataFrame([("a", *map(float, p)) for p in points],
                                                 "g string, x double, y double, z double"), ["g"], COLS).collect()
    sums = [np.sqrt(((points - p) ** 2).sum(axis=1)).sum() for p in points]
    assert [got[c] for c in COLS] == list(points[np.argmin(sums)])
    assert sum(worked_out) < 500


def test_exact_medoids_of_large_groups_need_no_more_candidates(spark, monkeypatch):
    worked_out, costs = [], medoids._costs

    def counted(members, cols, candidates):
        worked_out.extend(len(c) for c in candidates.values())
        return costs(members, cols, candidates)

    monkeypatch.setattr(medoids, "_costs", counted)
    points = np.random.default_rng(6).normal(size=(20_000, 3))
    # in the second group, a third of the members share one place off the middle
    groups = {"a": points, "b": np.concatenate([points[:8000], np.tile([0.1, 0.1, 0.0], (4000, 1))])}
    rows = spark.createDataFrame([(g, *p) for g, members in groups.items() for p in members.tolist()],
                                 "g string, x double, y double, z double")
    for got in exact_medoids(rows, ["g"], COLS).collect():
        members = groups[got["g"]]
        near = members[np.argsort((members**2).sum(axis=1))[:500]]
        sums = [np.sqrt(((members - p) ** 2).sum(axis=1)).sum() for p in near]
        assert [got[c] for c in COLS] == list(near[np.argmin(sums)]) and got["cost"] == pytest.approx(min(sums))
    assert sum(worked_out) < 100


def test_exact_medoids_start_next_to_the_least_cost(spark, monkeypatch):
    first, costs = [], medoids._costs

    def noted(members, cols, candidates):
        first.append(candidates)
        return costs(members, cols, candidates)

    monkeypatch.setattr(medoids, "_costs", noted)
    # the distance sum is least far from the mean, which few distant members draw away
    points = np.random.default_rng(9).normal(size=(15_000, 3))
    points[:3000] += 40.0
    exact_medoids(spark.createDataFrame(pd.DataFrame(points, columns=COLS).assign(g=1)), ["g"], COLS).collect()
    place = first[0][0][-1]
    pull = (points - place) / np.linalg.norm(points - place, axis=1)[:, None]
    assert np.linalg.norm(pull.mean(axis=0)) < 0.01


def test_kmedoids_rounds_share_the_packed_points_and_need_few_candidates(spark, monkeypatch):
    worked_out, packings, costs, packed = [], [], medoids._costs, clustering.packed

    def counted(members, cols, candidates):
        worked_out.extend(len(c) for c in candidates.values())
        return costs(members, cols, candidates)

    def packed_once(*args):
        packings.append(args)
        return packed(*args)

    monkeypatch.setattr(medoids, "_costs", counted)
    monkeypatch.setattr(clustering, "packed", packed_once)
    points = np.random.default_rng(8).normal(size=(60_000, 3))
    df = spark.createDataFrame(pd.DataFrame(points, columns=COLS))
    f = fit(df, COLS, [[-1.0, 0.0, 0.0], [1.0, 0.0, 0.0]], MEDOIDS, 2)
    near = np.linalg.norm(points[:, None] - np.array(f.rounds[0].centers), axis=2).argmin(axis=1)
    for g, centre in enumerate(f.centers):
        members = points[near == g]
        around = members[np.argsort(np.linalg.norm(members - centre, axis=1))[:200]]
        sums = [np.linalg.norm(members - p, axis=1).sum() for p in around]
        assert centre == list(around[np.argmin(sums)]) and f.rounds[-1].costs[g] == pytest.approx(min(sums))
    assert len(packings) == 1 and sum(worked_out) < 200
