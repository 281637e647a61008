"""Structured Streaming jobs over the visit log (and one over points).

Every job is a streaming DataFrame transformation plus a checkpointed sink:

* append-mode results go to Spark's file sink, whose commit log makes each
  micro-batch land exactly once even when a batch is retried;
* update- and complete-mode results go through ``foreachBatch`` into one
  folder per batch id, overwritten if the batch is replayed after a failure;
  reading the sink keeps, per key, the row of the latest batch.

Re-sent copies of a visit are identical rows that can arrive at any time, in any
file.  Each visit counts once because every ``access_id`` is kept in the state
store; RocksDB holds it on disk, so memory stays bounded while the log grows.

The registered runners read the whole table as a stream with
``trigger(availableNow=True)``, wait for it to finish and return the sink's
content; the checkpoint and sink live in the job folder, so running again
resumes where the previous run stopped and adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from amity.functions.vectors import is_valid_vector, nearest
from amity.sources.schemas import ACCESS_LOGS, POINTS
from amity.sources.text import seeds_from_lines
from amity.workspace import job_dir, read_table, table_path

#: Files that one micro-batch takes at most.
FILES_PER_BATCH = 64
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Without a count of its keys, the store need not look up a key before it writes it.
CHEAP_WRITES = {"spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"}


def stream_table(spark: SparkSession, base_dir: str, name: str, schema,
                 max_files: int = FILES_PER_BATCH) -> DataFrame:
    """A stored table read as a file stream (a table folder or a single file)."""
    path = table_path(base_dir, name)
    # A one-character class turns the path into a glob matching exactly that
    # name, which the file source accepts for a single file as for a folder.
    pattern = path[:-1] + "[" + path[-1] + "]"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(pattern)


def unique_visit_stream(visits: DataFrame) -> DataFrame:
    """Each visit once, however late it or its copies arrive."""
    return visits.dropDuplicates(["access_id"])


def event_time(minutes: Column) -> Column:
    """Log minutes as a timestamp, so event-time windows and watermarks apply."""
    return F.timestamp_seconds(minutes.cast("long") * 60)


# ------------------------------------------------------------ sinks --

def _keep_state_on_disk(spark: SparkSession) -> None:
    """Chooses the RocksDB state store, and cheap writes to it, unless the session says otherwise."""
    chosen = dict(spark.sparkContext.getConf().getAll())
    for name, value in {STATE_STORE: ROCKSDB, **CHEAP_WRITES}.items():
        if name not in chosen:
            spark.conf.set(name, value)


def run_append(df: DataFrame, folder: str) -> DataFrame:
    """Run an append-mode stream into a file sink until the input is consumed."""
    _keep_state_on_disk(df.sparkSession)
    q = (df.writeStream.outputMode("append").format("parquet")
         .option("checkpointLocation", f"{folder}/checkpoint").option("path", f"{folder}/sink")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return df.sparkSession.read.parquet(f"{folder}/sink")


def run_batches(df: DataFrame, folder: str, mode: str) -> None:
    """Run an update/complete stream, writing each micro-batch to its own folder."""
    _keep_state_on_disk(df.sparkSession)
    sink = f"{folder}/sink"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    q = (df.writeStream.outputMode(mode).foreachBatch(write_batch)
         .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()


def latest_per_key(spark: SparkSession, folder: str, keys: list[str], values: list[str]) -> DataFrame:
    """The update-mode sink as a table: per key, the values of the latest batch."""
    rows = spark.read.parquet(f"{folder}/sink")
    best = rows.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_r"))
    return best.select(*keys, *[F.col(f"_r.{v}").alias(v) for v in values])


def last_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The complete-mode sink as a table: the rows of the latest batch."""
    rows = spark.read.parquet(f"{folder}/sink")
    last = rows.agg(F.max("batch_id")).scalar()
    return rows.where(F.col("batch_id") == last).drop("batch_id")


# ------------------------------------------------------------- transforms --

def page_visit_counts(visits: DataFrame) -> DataFrame:
    return (unique_visit_stream(visits).where(F.col("page_id").isNotNull())
            .groupBy("page_id").agg(F.count(F.lit(1)).alias("visits")))


def hourly_page_visits(visits: DataFrame) -> DataFrame:
    return (unique_visit_stream(visits)
            .where(F.col("page_id").isNotNull() & F.col("access_time").isNotNull())
            .groupBy("page_id", (F.floor(F.col("access_time") / 60) * 60).cast("int").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("visits")))


def daily_visits_final(visits: DataFrame, lateness: int = 1440) -> DataFrame:
    """Visits per day, emitted once event time has moved ``lateness`` minutes past the day's end.

    Rows later than that are dropped by the watermark.  Spark also drops times equal
    to the watermark, which starts at 0, so the log is moved on by a day and the
    watermark allows one minute more.
    """
    timed = visits.where(F.col("access_time").isNotNull()).withColumn("ts", event_time(F.col("access_time") + 1440))
    once = timed.withWatermark("ts", f"{lateness + 1} minutes").dropDuplicates(["access_id", "ts"])
    return (once.groupBy(F.window("ts", "1 day")).agg(F.count(F.lit(1)).alias("visits"))
            .select((F.unix_seconds(F.col("window.start")) / 86400 - 1).cast("int").alias("day"), "visits"))


def user_page_visits(visits: DataFrame) -> DataFrame:
    """(user_id, page_id, visits) per visitor and page (page may be null)."""
    return (unique_visit_stream(visits).where(F.col("user_id").isNotNull())
            .groupBy("user_id", "page_id").agg(F.count(F.lit(1)).alias("visits")))


def user_sessions(visits: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per visitor: a visit ``gap_minutes`` or more after the previous one starts a new one.

    Spark's session window keeps an event that lands exactly on the session's
    end inside the session, so the window gap is one microsecond short of the
    idle time; log times are whole minutes, so nothing else changes.
    """
    gap_us = gap_minutes * 60_000_000 - 1
    timed = (unique_visit_stream(visits)
             .where(F.col("user_id").isNotNull() & F.col("access_time").isNotNull())
             .withColumn("ts", event_time(F.col("access_time"))))
    return (timed.groupBy("user_id", F.session_window("ts", f"{gap_us} microseconds").alias("s"))
            .agg(F.count(F.lit(1)).alias("visits"), F.size(F.collect_set("page_id")).alias("pages"))
            .select("user_id", (F.unix_micros(F.col("s.start")) / 60_000_000).cast("int").alias("session_start"),
                    ((F.unix_micros(F.col("s.end")) + 1) / 60_000_000).cast("int").alias("session_end"),
                    F.col("visits").cast("long"), F.col("pages").cast("long")))


def day_page_visits(visits: DataFrame) -> DataFrame:
    return (unique_visit_stream(visits)
            .where(F.col("page_id").isNotNull() & F.col("access_time").isNotNull())
            .groupBy(F.floor(F.col("access_time") / 1440).cast("int").alias("day"), "page_id")
            .agg(F.count(F.lit(1)).alias("visits")))


def friend_page_visits(visits: DataFrame, associates: DataFrame) -> DataFrame:
    """Visits whose visitor lists the page owner as a friend (stream-static join)."""
    friends = (associates.where(F.col("id2").isNotNull())
               .select(F.col("id1").alias("user_id"), F.col("id2").alias("page_id")).distinct())
    return (unique_visit_stream(visits)
            .where(F.col("user_id").isNotNull() & F.col("page_id").isNotNull())
            .join(friends, ["user_id", "page_id"])
            .select("access_id", "user_id", "page_id", "access_time"))


def point_labels(points: DataFrame, centers: list[list[float]]) -> DataFrame:
    """Nearest saved centre of every usable streamed point, each point once."""
    cols = ["x", "y", "z"]
    near = nearest(cols, centers)
    return (points.where(is_valid_vector(cols)).dropDuplicates(["point_id"])
            .select("point_id", near.alias("_n"))
            .select("point_id", F.col("_n.cluster_id").alias("cluster_id"), F.col("_n.distance").alias("distance")))


# ------------------------------------------------------------------ runners --

def _folder(spark, job, base_dir):
    return job_dir(spark, job, base_dir=base_dir)


def run_stream_page_visit_counts(spark, base_dir):
    folder = _folder(spark, "stream_page_visit_counts", base_dir)
    run_batches(page_visit_counts(stream_table(spark, base_dir, "access_logs", ACCESS_LOGS)), folder, "update")
    return latest_per_key(spark, folder, ["page_id"], ["visits"])


def run_stream_hourly_page_visits(spark, base_dir):
    folder = _folder(spark, "stream_hourly_page_visits", base_dir)
    run_batches(hourly_page_visits(stream_table(spark, base_dir, "access_logs", ACCESS_LOGS)), folder, "update")
    return latest_per_key(spark, folder, ["page_id", "hour_start"], ["visits"])


def run_stream_daily_visits_watermark(spark, base_dir):
    """Final days from the stream; days still open when the input ends are closed by a
    batch count of their visits (every visit of a day never emitted is counted)."""
    folder = _folder(spark, "stream_daily_visits_watermark", base_dir)
    emitted = run_append(daily_visits_final(stream_table(spark, base_dir, "access_logs", ACCESS_LOGS)), folder)
    logs = read_table(spark, base_dir, "access_logs").where(F.col("access_time").isNotNull())
    open_days = (logs.select("access_id", F.floor(F.col("access_time") / 1440).cast("int").alias("day"))
                 .join(emitted.select("day"), "day", "left_anti")
                 .groupBy("day").agg(F.count_distinct("access_id").alias("visits")))
    return emitted.select("day", "visits").unionByName(open_days)


def run_stream_user_activity(spark, base_dir):
    folder = _folder(spark, "stream_user_activity", base_dir)
    run_batches(user_page_visits(stream_table(spark, base_dir, "access_logs", ACCESS_LOGS)), folder, "update")
    pairs = latest_per_key(spark, folder, ["user_id", "page_id"], ["visits"])
    return pairs.groupBy("user_id").agg(F.sum("visits").cast("long").alias("total_pages"),
                                        F.count("page_id").alias("distinct_pages"))


def run_stream_visit_dedup(spark, base_dir):
    folder = _folder(spark, "stream_visit_dedup", base_dir)
    return run_append(unique_visit_stream(stream_table(spark, base_dir, "access_logs", ACCESS_LOGS)), folder)


def run_stream_user_sessions(spark, base_dir):
    folder = _folder(spark, "stream_user_sessions", base_dir)
    run_batches(user_sessions(stream_table(spark, base_dir, "access_logs", ACCESS_LOGS)), folder, "complete")
    return last_batch(spark, folder)


def run_stream_top_pages_per_day(spark, base_dir, k: int = 10):
    folder = _folder(spark, "stream_top_pages_per_day", base_dir)
    run_batches(day_page_visits(stream_table(spark, base_dir, "access_logs", ACCESS_LOGS)), folder, "update")
    counts = latest_per_key(spark, folder, ["day", "page_id"], ["visits"])
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.col("visits").desc(), F.col("page_id")))
    return (counts.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("day", F.col("rank").cast("int"), "page_id", "visits"))


def run_stream_friend_page_visits(spark, base_dir):
    folder = _folder(spark, "stream_friend_page_visits", base_dir)
    visits = stream_table(spark, base_dir, "access_logs", ACCESS_LOGS)
    return run_append(friend_page_visits(visits, read_table(spark, base_dir, "associates")), folder)


def run_stream_point_labels(spark, base_dir, seed_file: str = "kseed_10.csv"):
    folder = _folder(spark, "stream_point_labels", base_dir)
    centers = seeds_from_lines(read_table(spark, base_dir, "seed_lines"), seed_file)
    run_batches(point_labels(stream_table(spark, base_dir, "points", POINTS), centers), folder, "append")
    return spark.read.parquet(f"{folder}/sink").drop("batch_id")


# ------------------------------------------------------ the same in SQL --
# What each stream's sink holds once the whole table has arrived, in plain SQL.

STREAM_PAGE_VISIT_COUNTS_SQL = """
SELECT page_id, count(DISTINCT access_id) AS visits FROM access_logs WHERE page_id IS NOT NULL GROUP BY page_id
"""

STREAM_HOURLY_PAGE_VISITS_SQL = """
SELECT page_id, CAST(floor(access_time / 60) * 60 AS INTEGER) AS hour_start, count(DISTINCT access_id) AS visits
FROM access_logs WHERE page_id IS NOT NULL AND access_time IS NOT NULL GROUP BY 1, 2
"""

STREAM_USER_ACTIVITY_SQL = """
SELECT user_id, count(DISTINCT access_id) AS total_pages, count(DISTINCT page_id) AS distinct_pages
FROM access_logs WHERE user_id IS NOT NULL GROUP BY user_id
"""

STREAM_VISIT_DEDUP_SQL = """
SELECT DISTINCT access_id, user_id, page_id, access_type, access_time, timezone('UTC', logged_at) AS logged_at
FROM access_logs
"""

STREAM_TOP_PAGES_PER_DAY_SQL = """
WITH c AS (SELECT CAST(floor(access_time / 1440) AS INTEGER) AS day, page_id, count(DISTINCT access_id) AS visits
           FROM access_logs WHERE page_id IS NOT NULL AND access_time IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY visits DESC, page_id) AS rk FROM c)
SELECT day, CAST(rk AS INTEGER) AS rank, page_id, visits FROM r WHERE rk <= 10
"""

STREAM_FRIEND_PAGE_VISITS_SQL = """
SELECT DISTINCT l.access_id, l.user_id, l.page_id, l.access_time FROM access_logs l
WHERE l.user_id IS NOT NULL AND l.page_id IS NOT NULL
  AND EXISTS (SELECT 1 FROM associates a WHERE a.id1 = l.user_id AND a.id2 = l.page_id)
"""

STREAM_USER_SESSIONS_SQL = """
WITH v AS (SELECT DISTINCT access_id, user_id, page_id, access_time FROM access_logs
           WHERE user_id IS NOT NULL AND access_time IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(access_time) OVER w IS NULL OR access_time - lag(access_time) OVER w >= 30
                     THEN 1 ELSE 0 END AS new_session
      FROM v WINDOW w AS (PARTITION BY user_id ORDER BY access_time)),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY access_time
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT user_id, min(access_time) AS session_start, max(access_time) + 30 AS session_end,
       count(*) AS visits, count(DISTINCT page_id) AS pages
FROM s GROUP BY user_id, sid
"""

STREAM_DAILY_VISITS_WATERMARK_SQL = """
SELECT CAST(floor(access_time / 1440) AS INTEGER) AS day, count(DISTINCT access_id) AS visits
FROM access_logs WHERE access_time IS NOT NULL GROUP BY 1
"""
