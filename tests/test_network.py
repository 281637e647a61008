"""Influence and friend suggestions against plain versions of their rules."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from amity.plans.network import FRIEND_SUGGESTIONS_SQL, friend_suggestions, page_influence, run_friend_suggestions
from tests.conftest import assert_same_rows, data_root, rows_of_spark, rows_of_sql

LOGS = "access_id long, user_id long, page_id long"


def solved(rows: list[tuple]) -> dict[int, float]:
    """The exact scores, from a system of linear equations."""
    visits = {(a, u, p) for a, u, p in rows if u is not None and p is not None and u != p}
    ids = sorted({i for _, u, p in visits for i in (u, p)})
    at, n = {x: i for i, x in enumerate(ids)}, len(ids)
    passed = np.zeros((n, n))
    for _, u, p in visits:
        passed[at[p], at[u]] += 1
    made = passed.sum(axis=0)
    passed = np.where(made > 0, passed / np.where(made > 0, made, 1), 1 / max(n, 1))
    return dict(zip(ids, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / max(n, 1))))) if n else {}


def check_influence(spark, logs):
    want = solved([tuple(r) for r in logs.select("access_id", "user_id", "page_id").collect()])
    got = {r["page_id"]: r["influence"] for r in page_influence(logs).collect()}
    assert set(got) == set(want) and all(got[i] == pytest.approx(want[i], rel=1e-4) for i in want)
    assert sum(got.values()) == pytest.approx(1 if want else 0, abs=1e-6)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_influence_of_the_stored_visits(spark, folder):
    check_influence(spark, spark.read.parquet(f"{data_root()}/{folder}/access_logs.parquet"))


@pytest.mark.parametrize("rows", [
    [], [(1, 5, 5), (2, None, 3)], [(1, 1, 2)], [(i, i, i + 1) for i in range(60)],
    [(i, i % 2, 1 - i % 2) for i in range(9)] + [(i, 7, 8) for i in range(20, 25)] + [(3, 1, 0)] * 4,
], ids=["nothing", "no links", "one link", "long chain", "two islands and copies"])
def test_influence_of_odd_graphs(spark, rows):
    check_influence(spark, spark.createDataFrame(rows, LOGS))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_suggestions_of_the_stored_friends(spark, folder):
    base = f"{data_root()}/{folder}"
    assert_same_rows(rows_of_spark(run_friend_suggestions(spark, base)), rows_of_sql(base, FRIEND_SUGGESTIONS_SQL))


@pytest.mark.parametrize("popular", [0, 3, 12, 1000])
def test_suggestions_do_not_depend_on_who_counts_as_popular(spark, popular):
    rng = random.Random(6)
    friends: dict[int, set[int]] = {i: set() for i in range(60)}
    records = [(rng.choice([0, 1, 2, *range(60)]), rng.randint(0, 59)) for _ in range(300)] + [(1, None), (None, None), (4, 4)]
    for a, b in records:
        if a is not None and b is not None and a != b:
            friends[a].add(b)
            friends[b].add(a)
    owners = [i for i in range(60) if i % 9]
    want = []
    for a in owners:
        found = [(-len(friends[a] & friends[b]), b) for b in owners if b != a and b not in friends[a]]
        want += [(a, rank, b, -n) for rank, (n, b) in enumerate(sorted(f for f in found if f[0] <= -2)[:10], start=1)]
    got = friend_suggestions(spark.createDataFrame(records, "id1 long, id2 long"),
                             spark.createDataFrame([(i,) for i in owners * 2], "page_id long"), popular=popular)
    assert sorted(map(tuple, got.collect())) == want


def test_pairs_of_accounts_are_grouped_once(spark):
    known = spark.createDataFrame([(1, 3), (2, 3), (1, 4), (2, 4)], "id1 long, id2 long")
    suggested = friend_suggestions(known, spark.createDataFrame([(1,), (2,)], "page_id long"), popular=1)
    plan = suggested._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Aggregate \[a#\d+L?, other#\d+L?\]", plan)) == 1
    assert sorted(map(tuple, suggested.collect())) == [(1, 1, 2, 2), (2, 1, 1, 2)]
