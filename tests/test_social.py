"""Social queries against their SQL statements, on the scaled tables and the odd copy."""

from __future__ import annotations

import pytest

from amity.plans import social
from tests.conftest import assert_same_rows, rows_of_spark, rows_of_sql

CASES = [
    ("education_counts", social.run_education_counts, social.EDUCATION_COUNTS_SQL),
    ("top_pages", social.run_top_pages, social.TOP_PAGES_SQL),
    ("top_pages_as_written", social.run_top_pages_as_written, social.TOP_PAGES_AS_WRITTEN_SQL),
    ("profiles_by_education", social.run_profiles_by_education, social.PROFILES_BY_EDUCATION_SQL),
    ("user_degree", social.run_user_degree, social.USER_DEGREE_SQL),
    ("user_activity", social.run_user_activity, social.USER_ACTIVITY_SQL),
    ("above_average_degree", social.run_above_average_degree, social.ABOVE_AVERAGE_DEGREE_SQL),
    ("users_with_access_after", social.run_users_with_access_after, social.USERS_WITH_ACCESS_AFTER_SQL),
    ("inactive_users", social.run_inactive_users, social.INACTIVE_USERS_SQL),
    ("never_visited_friends", social.run_never_visited_friends, social.NEVER_VISITED_FRIENDS_SQL),
    ("never_visited_friends_as_written", social.run_never_visited_friends_as_written,
     social.NEVER_VISITED_FRIENDS_AS_WRITTEN_SQL),
    ("page_visit_counts", social.run_page_visit_counts, social.PAGE_VISIT_COUNTS_SQL),
    ("degree_by_education", social.run_degree_by_education, social.DEGREE_BY_EDUCATION_SQL),
    ("user_summary", social.run_user_summary, social.USER_SUMMARY_SQL),
    ("friend_visit_counts", social.run_friend_visit_counts, social.FRIEND_VISIT_COUNTS_SQL),
    ("self_visits", social.run_self_visits, social.SELF_VISITS_SQL),
    ("orphan_references", social.run_orphan_references, social.ORPHAN_REFERENCES_SQL),
    ("daily_visit_counts", social.run_daily_visit_counts, social.DAILY_VISIT_COUNTS_SQL),
    ("access_type_counts", social.run_access_type_counts, social.ACCESS_TYPE_COUNTS_SQL),
    ("reciprocal_friendships", social.run_reciprocal_friendships, social.RECIPROCAL_FRIENDSHIPS_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, name, run, sql, folder):
    from tests.conftest import data_root
    base = f"{data_root()}/{folder}"
    got = rows_of_spark(run(spark, base))
    want = rows_of_sql(base, sql)
    assert got, name
    assert_same_rows(got, want)


def test_daily_counts_hold_narrow_rows(spark):
    visits = [(1, 7, 8, 5), (1, 7, 8, 5), (2, 7, None, 1439), (3, None, 8, 1440), (4, 9, 8, None)]
    got = social.daily_visit_counts(spark.createDataFrame(visits, "access_id long, user_id long, page_id long, access_time int"))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, got.collect())) == [(0, 2, 1, 1), (1, 1, 0, 1)]
    # one pass over all ids at once would copy every visit for each kind of id
    assert "Expand" not in plan
