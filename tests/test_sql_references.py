"""Preparation, one-round clustering, college and streaming jobs against their SQL statements."""

from __future__ import annotations

import pytest

from amity.plans import clustering, colleges, preparation, social
from amity.streaming import visits
from tests.conftest import assert_same_rows, data_root, rows_of_spark, rows_of_sql

CASES = [
    ("latest_associates", preparation.run_latest_associates, preparation.LATEST_ASSOCIATES_SQL),
    ("load_profiles", preparation.run_load_profiles, preparation.LOAD_PROFILES_SQL),
    ("ingest_access_logs", preparation.run_ingest_access_logs, preparation.INGEST_ACCESS_LOGS_SQL),
    ("parse_point_lines", preparation.run_parse_point_lines, preparation.PARSE_POINT_LINES_SQL),
    ("parse_seed_lines", preparation.run_parse_seed_lines, preparation.PARSE_SEED_LINES_SQL),
    ("points_validation_report", preparation.run_points_validation_report,
     preparation.POINTS_VALIDATION_REPORT_SQL),
    ("incremental_degree_update", preparation.run_incremental_degree_update, social.USER_DEGREE_SQL),
    ("kmeans_one_round", clustering.run_kmeans_one_round, clustering.KMEANS_ONE_ROUND_SQL),
    ("college_kmeans_one_round", clustering.run_college_kmeans_one_round, clustering.COLLEGE_KMEANS_ONE_ROUND_SQL),
    ("label_points_with_saved_centers", clustering.run_label_points_with_saved_centers,
     clustering.LABEL_POINTS_WITH_SAVED_CENTERS_SQL),
    ("kmedoids_one_round", clustering.run_kmedoids_one_round, clustering.KMEDOIDS_ONE_ROUND_SQL),
    ("college_state_means", colleges.run_college_state_means, colleges.COLLEGE_STATE_MEANS_SQL),
    ("state_medoid_colleges", colleges.run_state_medoid_colleges, colleges.STATE_MEDOID_COLLEGES_SQL),
    ("stream_page_visit_counts", visits.run_stream_page_visit_counts, visits.STREAM_PAGE_VISIT_COUNTS_SQL),
    ("stream_hourly_page_visits", visits.run_stream_hourly_page_visits, visits.STREAM_HOURLY_PAGE_VISITS_SQL),
    ("stream_user_activity", visits.run_stream_user_activity, visits.STREAM_USER_ACTIVITY_SQL),
    ("stream_visit_dedup", visits.run_stream_visit_dedup, visits.STREAM_VISIT_DEDUP_SQL),
    ("stream_top_pages_per_day", visits.run_stream_top_pages_per_day, visits.STREAM_TOP_PAGES_PER_DAY_SQL),
    ("stream_friend_page_visits", visits.run_stream_friend_page_visits, visits.STREAM_FRIEND_PAGE_VISITS_SQL),
    ("stream_user_sessions", visits.run_stream_user_sessions, visits.STREAM_USER_SESSIONS_SQL),
    ("stream_daily_visits_watermark", visits.run_stream_daily_visits_watermark,
     visits.STREAM_DAILY_VISITS_WATERMARK_SQL),
    ("stream_point_labels", visits.run_stream_point_labels, clustering.LABEL_POINTS_WITH_SAVED_CENTERS_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, name, run, sql, folder):
    base = f"{data_root()}/{folder}"
    got = rows_of_spark(run(spark, base))
    assert got, name
    assert_same_rows(got, rows_of_sql(base, sql))
