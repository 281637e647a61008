"""Plan shapes: filters reach the scan, top-k stays small, no row-at-a-time Python, no stray shuffles."""

from __future__ import annotations

import contextlib
import io

from amity.operators.clustering import label
from amity.plans import social
from amity.workspace import read_table
from tests.conftest import data_root


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def tables(spark):
    base = f"{data_root()}/sf0.01"
    return [read_table(spark, base, n) for n in ("access_logs", "profiles", "associates")]


def test_filter_and_columns_reach_the_scan(spark):
    _, profiles, _ = tables(spark)
    text = plan(social.profiles_by_education(profiles))
    assert "EqualTo(highest_edu,MS)" in text
    assert "country_code" not in text


def test_top_pages_keeps_k_rows_and_broadcasts_them(spark):
    logs, profiles, _ = tables(spark)
    text = plan(social.top_pages(logs, profiles))
    assert "TakeOrderedAndProject" in text and "BroadcastExchange" in text


def test_user_activity_has_no_join(spark):
    logs, _, _ = tables(spark)
    assert "Join" not in plan(social.user_activity(logs))


def test_social_plans_use_no_python(spark):
    logs, profiles, associates = tables(spark)
    for df in (social.user_summary(profiles, associates, logs), social.never_visited_friends(associates, logs, profiles),
               social.page_visit_counts(logs, profiles), social.orphan_references(profiles, associates, logs)):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_labelling_adds_no_shuffle(spark):
    points = read_table(spark, f"{data_root()}/sf0.01", "points")
    text = plan(label(points, ["x", "y", "z"], [[0.0, 0.0, 0.0], [5000.0, 5000.0, 5000.0]]))
    assert "Exchange" not in text and "Python" not in text
