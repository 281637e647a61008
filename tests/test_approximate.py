"""Approximate queries stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import pytest

from amity.plans import approximate
from tests.conftest import data_root, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return f"{data_root()}/{request.param}"


def test_distinct_pages_per_user(spark, base):
    exact = dict(duck(base).execute("""SELECT user_id, count(DISTINCT page_id) FROM access_logs
        WHERE user_id IS NOT NULL GROUP BY user_id""").fetchall())
    est = {r[0]: r[1] for r in approximate.run_approx_distinct_pages_per_user(spark, base).collect()}
    assert set(est) == set(exact)
    close = sum(abs(est[u] - e) <= max(2, 0.10 * e) for u, e in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(abs(est[u] - e) <= max(5, 0.25 * e) for u, e in exact.items())


def test_daily_visitors(spark, base):
    exact = dict(duck(base).execute("""SELECT CAST(floor(access_time / 1440) AS INTEGER), count(DISTINCT user_id)
        FROM access_logs WHERE access_time IS NOT NULL GROUP BY 1""").fetchall())
    est = {r[0]: r[1] for r in approximate.run_approx_daily_visitors(spark, base).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - e) <= max(2, 0.05 * e) for d, e in exact.items())


def test_top_pages(spark, base):
    con = duck(base)
    n = con.execute("SELECT count(DISTINCT access_id) FROM access_logs WHERE page_id IS NOT NULL").fetchone()[0]
    visits = dict(con.execute("""SELECT page_id, count(DISTINCT access_id) FROM access_logs
        WHERE page_id IS NOT NULL GROUP BY 1""").fetchall())
    est = {r[0]: r[1] for r in approximate.run_approx_top_pages(spark, base).collect()}
    assert all(p in est for p, v in visits.items() if v >= 0.01 * n)
    assert all(visits[p] >= 0.005 * n for p in est)
    assert all(abs(est[p] - visits[p]) <= 0.005 * n for p in est)


def _rank_ok(values, v, p):
    lo = values.index(v) + 1
    hi = len(values) - values[::-1].index(v)
    target = p * len(values)
    return lo - 0.01 * len(values) <= target <= hi + 0.01 * len(values)


def test_visit_time_quantiles(spark, base):
    values = sorted(r[0] for r in duck(base).execute("""SELECT DISTINCT access_id, access_time FROM access_logs
        WHERE access_time IS NOT NULL""").fetchall() for r in [r[1:]])
    for r in approximate.run_approx_visit_time_quantiles(spark, base).collect():
        assert _rank_ok(values, r["access_time"], r["p"])


def test_degree_quantiles(spark, base):
    values = sorted(r[0] for r in duck(base).execute("""
        WITH rec AS (SELECT DISTINCT assoc_id, id1, id2 FROM associates)
        SELECT count(*) FROM (SELECT id1 AS u FROM rec UNION ALL SELECT id2 FROM rec) e
        WHERE u IS NOT NULL GROUP BY u""").fetchall())
    for r in approximate.run_approx_degree_quantiles(spark, base).collect():
        assert _rank_ok(values, r["degree"], r["p"])


def test_top_pages_with_copies_and_many_rare_pages(spark):
    # page 1 draws 30 % of the visits, page 2 a little over 1 %, page 3 too few; a tenth of the rows are copies
    pages = [1] * 30_000 + [2] * 1_200 + [3] * 450 + list(range(10, 68_360))
    visits = spark.createDataFrame(list(enumerate(pages)), "access_id long, page_id long")
    logs = visits.unionByName(visits.where("access_id % 10 = 0")).repartition(6)
    got = {r["page_id"]: r["est_visits"] for r in approximate.approx_top_pages(logs).collect()}
    assert set(got) == {1, 2} and abs(got[1] - 30_000) <= 500 and abs(got[2] - 1_200) <= 500
    assert approximate.approx_top_pages(logs.limit(0)).count() == 0
