"""Stopped and restarted work gives the same result as an uninterrupted run."""

from __future__ import annotations

import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from amity.operators.clustering import MEANS, MEDOIDS, fit
from amity.plans import preparation, social
from amity.plans.clustering import POINTS, seeds_of, usable_rows
from amity.sources.schemas import ACCESS_LOGS
from amity.streaming import visits
from tests.conftest import assert_same_rows, data_root, rows_of_spark, rows_of_sql

XYZ = ["x", "y", "z"]


def _resume_equals_uninterrupted(spark, base, seed_file, method):
    points = usable_rows(spark, base, POINTS)
    seeds = seeds_of(spark, base, seed_file)
    full = fit(points, XYZ, seeds, method, 10, 0.05)
    state = tempfile.mkdtemp(prefix="fit-state-")
    stopped = fit(points, XYZ, seeds, method, 2, 0.05, state_dir=state)
    assert stopped.iterations == 2
    resumed = fit(points, XYZ, seeds, method, 10, 0.05, state_dir=state)
    assert resumed.iterations == full.iterations and resumed.converged == full.converged
    assert resumed.centers == full.centers
    again = fit(points.limit(0), XYZ, seeds, method, 10, 0.05, state_dir=state)
    assert again.centers == full.centers, "a finished fit is read back, not run again"


def test_kmeans_resumes(spark):
    _resume_equals_uninterrupted(spark, f"{data_root()}/sf0.01", "kseed_5.csv", MEANS)


def test_kmedoids_resumes(spark):
    _resume_equals_uninterrupted(spark, f"{data_root()}/sf0.001", "kmedseed_5.csv", MEDOIDS)


def test_stream_restart_after_partial_input(spark):
    """The visit log is split into files whose arrival times are mixed; the stream first sees
    only some of them, stops, and is restarted after the rest arrive."""
    src = f"{data_root()}/sf0.01"
    table = pq.read_table(f"{src}/access_logs.parquet").sort_by([("logged_at", "descending")])
    work = tempfile.mkdtemp(prefix="stream-input-")
    folder = f"{work}/access_logs.parquet"
    chunks = 4
    step = (table.num_rows + chunks - 1) // chunks
    import os
    os.makedirs(folder)
    pq.write_table(table.slice(0, step), f"{folder}/part-0.parquet")
    out = tempfile.mkdtemp(prefix="stream-out-")
    stream = visits.stream_table(spark, work, "access_logs", ACCESS_LOGS)
    visits.run_batches(visits.page_visit_counts(stream), out, "update")
    for i in range(1, chunks):
        pq.write_table(table.slice(i * step, step), f"{folder}/part-{i}.parquet")
    stream = visits.stream_table(spark, work, "access_logs", ACCESS_LOGS)
    visits.run_batches(visits.page_visit_counts(stream), out, "update")
    got = rows_of_spark(visits.latest_per_key(spark, out, ["page_id"], ["visits"]))
    assert_same_rows(got, rows_of_sql(src, visits.STREAM_PAGE_VISIT_COUNTS_SQL))


def test_upserts_are_idempotent(spark):
    base = f"{data_root()}/odd"
    first = rows_of_spark(preparation.run_latest_associates(spark, base))
    second = rows_of_spark(preparation.run_latest_associates(spark, base))
    assert_same_rows(first, second)
    a = rows_of_spark(preparation.run_load_profiles(spark, base))
    b = rows_of_spark(preparation.run_load_profiles(spark, base))
    assert_same_rows(a, b)


def test_incremental_degrees_rerun_changes_nothing(spark):
    base = f"{data_root()}/odd"
    first = rows_of_spark(preparation.run_incremental_degree_update(spark, base))
    second = rows_of_spark(preparation.run_incremental_degree_update(spark, base))
    assert_same_rows(first, second)
    assert_same_rows(first, rows_of_sql(base, social.USER_DEGREE_SQL))


def test_ingest_rerun_adds_no_duplicates(spark):
    base = f"{data_root()}/odd"
    preparation.run_ingest_access_logs(spark, base)
    again = preparation.run_ingest_access_logs(spark, base)
    assert again.count() == again.select("access_id").distinct().count()
    assert again.where(F.col("user_id").isNull()).count() == 0


def test_stream_keeps_every_visit_of_unordered_files(spark):
    """Files arrive newest first, the last one after a restart; no visit is lost or counted twice."""
    import os

    src = f"{data_root()}/sf0.001"
    table = pq.read_table(f"{src}/access_logs.parquet").sort_by([("logged_at", "descending")])
    work, out = tempfile.mkdtemp(prefix="stream-input-"), tempfile.mkdtemp(prefix="stream-out-")
    os.makedirs(f"{work}/access_logs.parquet")
    half = table.num_rows // 2
    for name, part in (("a", table.slice(0, half)), ("b", table.slice(half))):
        pq.write_table(part, f"{work}/access_logs.parquet/{name}.parquet")
        stream = visits.stream_table(spark, work, "access_logs", ACCESS_LOGS, max_files=1)
        got = visits.run_append(visits.unique_visit_stream(stream), out)
    assert_same_rows(rows_of_spark(got), rows_of_sql(src, visits.STREAM_VISIT_DEDUP_SQL))


def test_daily_stream_keeps_visits_at_the_watermark(spark):
    """A visit at minute 0 and one exactly a day late count; one a minute later does not."""
    import datetime
    import os

    import pyarrow as pa

    work, out = tempfile.mkdtemp(prefix="stream-input-"), tempfile.mkdtemp(prefix="stream-out-")
    os.makedirs(f"{work}/access_logs.parquet")
    at = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
    # invented visits: access_id and access_time only
    for name, rows in (("a", [(1, 0), (2, 1500)]), ("b", [(3, 60), (4, 59)]), ("c", [(5, 9000)]), ("d", [(6, 9001)])):
        pq.write_table(pa.table({
            "access_id": [r[0] for r in rows], "user_id": [1] * len(rows), "page_id": [1] * len(rows),
            "access_type": ["viewed"] * len(rows), "access_time": pa.array([r[1] for r in rows], pa.int32()),
            "logged_at": pa.array([at] * len(rows), pa.timestamp("us", "UTC"))}),
            f"{work}/access_logs.parquet/{name}.parquet")
        stream = visits.stream_table(spark, work, "access_logs", ACCESS_LOGS, max_files=1)
        got = visits.run_append(visits.daily_visits_final(stream), out)
    assert {r["day"]: r["visits"] for r in got.collect()} == {0: 2, 1: 1}


def test_stored_tables_follow_a_growing_input(spark):
    """Rows added to an old batch and a changed profile show up in the next run."""
    import pyarrow as pa

    src, work = f"{data_root()}/sf0.001", tempfile.mkdtemp(prefix="tables-")
    friends, people = (pq.read_table(f"{src}/{t}.parquet") for t in ("associates", "profiles"))
    for name, part in (("associates", friends.take(list(range(0, friends.num_rows, 2)))), ("profiles", people)):
        pq.write_table(part, f"{work}/{name}.parquet")
    before = preparation.run_incremental_degree_update(spark, work)
    preparation.run_load_profiles(spark, work)
    first = rows_of_spark(before)
    pq.write_table(friends, f"{work}/associates.parquet")
    names = pa.array(["" for _ in range(people.num_rows)])
    at = people.schema.get_field_index("nickname")
    pq.write_table(people.set_column(at, people.schema.field(at), names), f"{work}/profiles.parquet")
    spark.catalog.refreshByPath(work)
    assert rows_of_spark(preparation.run_load_profiles(spark, work).select("nickname").distinct()) == [("",)]
    pq.write_table(people, f"{work}/profiles.parquet")
    spark.catalog.refreshByPath(work)
    after = rows_of_spark(preparation.run_incremental_degree_update(spark, work))
    assert after != first
    assert_same_rows(after, rows_of_sql(src, social.USER_DEGREE_SQL))


def test_a_second_run_leaves_the_first_result_readable(spark):
    base = f"{data_root()}/sf0.001"
    first = social.run_user_degree(spark, base)
    social.run_user_degree(spark, base)
    assert first.count() > 0


def test_streams_write_state_without_looking_up_keys(spark):
    visits._keep_state_on_disk(spark)
    assert spark.conf.get("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows") == "false"
