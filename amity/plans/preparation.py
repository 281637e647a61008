"""Loading and checking raw inputs: point files, seed files, visit logs, profiles, friendships.

These jobs turn raw rows into the clean tables the other jobs read, keep the
rows they cannot use in quarantine tables with a reason, and can be re-run
without duplicating anything they already wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.functions.vectors import is_valid_vector
from amity.operators.clustering import MEANS, fit, label
from amity.sources.sinks import write_labelled, write_report
from amity.sources.tables import INCOMING, upsert
from amity.sources.text import parse_point_lines, parse_seed_lines, read_center_file, read_vector_files, seeds_from_lines
from amity.workspace import job_dir, read_parquet_if_exists, read_table, run_dir, source_stamp, table_path

XYZ = ["x", "y", "z"]


def run_parse_point_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse every raw point line; valid points go to a clean table, the rest to quarantine."""
    out = run_dir(job_dir(spark, "parse_point_lines", base_dir=base_dir))
    parsed = parse_point_lines(read_table(spark, base_dir, "point_lines"))
    parsed.write.mode("overwrite").parquet(f"{out}/parsed")
    saved = spark.read.parquet(f"{out}/parsed")
    saved.where("valid").select("file_name", "line_offset", *XYZ).write.mode("overwrite").parquet(f"{out}/points")
    saved.where("NOT valid").select("file_name", "line_offset", "reason") \
        .write.mode("overwrite").parquet(f"{out}/quarantine")
    return saved


def run_parse_seed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every seed file as centres: one per line, the line number being the cluster id."""
    return parse_seed_lines(read_table(spark, base_dir, "seed_lines"))


def points_validation(points: DataFrame) -> DataFrame:
    """One row of counts describing how usable a points table is."""
    distinct = points.distinct()
    has_null = F.col("x").isNull() | F.col("y").isNull() | F.col("z").isNull()
    has_nan = F.isnan("x") | F.isnan("y") | F.isnan("z")
    usable = distinct.where(is_valid_vector(XYZ))
    shared = (usable.groupBy(*XYZ).agg(F.count_distinct("point_id").alias("_ids"))
              .where(F.col("_ids") > 1).agg(F.coalesce(F.sum("_ids"), F.lit(0)).cast("long")))
    total = points.agg(F.count(F.lit(1)))
    return distinct.agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("point_id").alias("distinct_ids"),
        F.count(F.when(has_null, F.lit(1))).alias("null_rows"),
        F.count(F.when(~has_null & has_nan, F.lit(1))).alias("nan_rows"),
        F.count(F.when(~has_null & ~has_nan, F.lit(1))).alias("usable"),
    ).select(total.scalar().alias("rows"), "distinct_rows", "distinct_ids", "null_rows", "nan_rows",
             "usable", shared.scalar().alias("repeated_coordinates"))


def run_points_validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of usable, incomplete, NaN and repeated rows; writes the usable rows."""
    points = read_table(spark, base_dir, "points")
    out = run_dir(job_dir(spark, "points_validation_report", base_dir=base_dir))
    points.where(is_valid_vector(XYZ)).dropDuplicates(["point_id"]) \
        .write.mode("overwrite").parquet(f"{out}/clean_points")
    return points_validation(points)


def run_kmeans_from_point_files(spark: SparkSession, base_dir: str, seed_file: str = "kseed_5.csv",
                                max_iter: int = 10, tol: float = 0.05) -> DataFrame:
    """Raw point lines and a seed file to a centre report and labelled lines.

    Invalid lines go to quarantine with file and offset; every valid line is a
    point (equal coordinates on different lines count separately).
    """
    out = job_dir(spark, "kmeans_from_point_files", base_dir=base_dir, seed_file=seed_file,
                  max_iter=max_iter, tol=tol, source=source_stamp(spark, table_path(base_dir, "point_lines")),
                  seeds=source_stamp(spark, table_path(base_dir, "seed_lines")))
    parsed = parse_point_lines(read_table(spark, base_dir, "point_lines"))
    parsed.where("NOT valid").select("file_name", "line_offset", "reason") \
        .write.mode("overwrite").parquet(f"{out}/quarantine")
    points = parsed.where("valid").select("file_name", "line_offset", *XYZ)
    seeds = seeds_from_lines(read_table(spark, base_dir, "seed_lines"), seed_file)
    f = fit(points, XYZ, seeds, MEANS, max_iter, tol, state_dir=f"{out}/fit")
    report = f.report(spark).select("cluster_id", *XYZ, "converged", "iterations")
    write_report(report, f"{out}/report", XYZ, "Centroid", f.converged, f.iterations)
    labelled = label(points, XYZ, f.centers)
    labelled.write.mode("overwrite").parquet(f"{out}/labelled_lines")
    write_labelled(labelled, f"{out}/labelled_text", XYZ)
    return report


def kmeans_from_vector_files(spark: SparkSession, points_path: str, seeds_path: str, out_dir: str,
                             max_iter: int = 10, tol: float = 0.05) -> DataFrame:
    """k-means over a folder of point files, from a seed file with any number of coordinates per line.

    Every line is one point, equal ones too.  One row per final centre and coordinate:
    ``cluster_id``, ``position``, ``value``, ``n_points``, ``converged``, ``iterations``.
    Every line is written under ``out_dir`` as text with its final cluster id before it.
    Rounds are saved there too, so a stopped run goes on from the last one.
    """
    seeds = read_center_file(spark, seeds_path)
    points = read_vector_files(spark, points_path, len(seeds[0]))
    f = fit(points, "vector", seeds, MEANS, max_iter, tol, state_dir=f"{out_dir}/fit")
    (label(points, "vector", f.centers).select(F.concat_ws("\t", F.col("cluster_id").cast("string"), "line"))
     .write.mode("overwrite").text(f"{out_dir}/labelled"))
    last = f.rounds[-1]
    rows = [(i, j, float(v), n, f.converged, f.iterations)
            for i, (center, n) in enumerate(zip(last.centers, last.counts)) for j, v in enumerate(center)]
    return spark.createDataFrame(rows, "cluster_id INT, position INT, value DOUBLE, n_points BIGINT, "
                                       "converged BOOLEAN, iterations INT")


# ------------------------------------------------------------------- visits --

def ingest_access_logs(logs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean visits with their day, unusable rows), one row per access_id each."""
    usable = (F.col("user_id").isNotNull() & F.col("page_id").isNotNull()
              & F.col("access_time").isNotNull())
    clean = logs.where(usable).dropDuplicates(["access_id"]).withColumn("day", F.floor(F.col("access_time") / 1440).cast("int"))
    return clean, logs.where(~usable).dropDuplicates(["access_id"])


def run_ingest_access_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the de-duplicated visit table partitioned by day and quarantine unusable rows.

    Every run writes a folder of its own.  Visits are brought together by day, and
    large days are split, so a day's files follow its size.
    """
    out = run_dir(job_dir(spark, "ingest_access_logs", base_dir=base_dir))
    clean, bad = ingest_access_logs(read_table(spark, base_dir, "access_logs"))
    clean.hint("rebalance", "day").write.partitionBy("day").parquet(f"{out}/visits")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/visits").select(
        "access_id", "user_id", "page_id", "access_type", "access_time", "logged_at", "day")


# --------------------------------------------------------- keyed upserts --

def run_load_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert raw profile rows into a profile table keyed by page_id; incoming rows replace stored ones."""
    folder = job_dir(spark, "profiles_table", base_dir=base_dir)
    incoming = read_table(spark, base_dir, "profiles").select(
        "page_id", "nickname", "occupation", "country_code", "highest_edu")
    return upsert(spark, folder, incoming, ["page_id"], lambda cols: F.max(F.struct(INCOMING, *cols)))


def latest_record_rule(cols: list[str]):
    """The row with the latest date wins, then the greatest description (null lowest)."""
    return F.max(F.struct("date_of_relation", "description", *[c for c in cols
                                                               if c not in ("date_of_relation", "description")]))


def run_latest_associates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert friendship records by assoc_id: the latest date wins."""
    folder = job_dir(spark, "associates_table", base_dir=base_dir)
    incoming = read_table(spark, base_dir, "associates").select(
        "assoc_id", "id1", "id2", "date_of_relation", "description")
    return upsert(spark, folder, incoming, ["assoc_id"], latest_record_rule)


# ------------------------------------------------------ incremental degrees --

def run_incremental_degree_update(spark: SparkSession, base_dir: str, batch_minutes: int = 43200) -> DataFrame:
    """Keep the degree table current by merging 30-day batches of friendship records.

    Records that no finished step has merged are found by an anti-join, whatever
    their batch, so rows that arrive late for an old batch count too.  Each batch
    with such records is one step: its endpoint counts are added to the degree
    table, its records are stored and the step is logged.  A step that was
    stopped is not in the log and is done again in the same place.
    """
    from amity.operators.relational import unique_profiles

    state = job_dir(spark, "incremental_degree_update", base_dir=base_dir, batch_minutes=batch_minutes)
    record = ["assoc_id", "id1", "id2"]
    log = read_parquet_if_exists(spark, f"{state}/merged")
    step = 0 if log is None else log.agg(F.max("step")).first()[0]
    batch = F.floor(F.col("date_of_relation") / batch_minutes).cast("int")
    fresh = read_table(spark, base_dir, "associates").groupBy(*record).agg(F.min(batch).alias("batch"))
    if step:
        seen = spark.read.parquet(f"{state}/records").where(F.col("step") <= step).select(*record).alias("seen")
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"seen.{c}")) for c in record]
        fresh = fresh.alias("new").join(seen, same, "left_anti")
    fresh = fresh.persist()
    for b in sorted(r[0] for r in fresh.select("batch").distinct().collect()):
        records = fresh.where(F.col("batch") == b).select(*record)
        merged = (records.select(F.explode(F.array("id1", "id2")).alias("user_id"))
                  .where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("degree")))
        if step:
            merged = (merged.unionByName(spark.read.parquet(f"{state}/degrees/after={step}"))
                      .groupBy("user_id").agg(F.sum("degree").alias("degree")))
        step += 1
        merged.write.mode("overwrite").parquet(f"{state}/degrees/after={step}")
        records.write.mode("overwrite").parquet(f"{state}/records/step={step}")
        spark.createDataFrame([(step, b)], "step INT, batch INT").write.mode("append").parquet(f"{state}/merged")
    fresh.unpersist()
    if not step:
        return spark.createDataFrame([], "page_id BIGINT, nickname STRING, degree BIGINT")
    degrees = spark.read.parquet(f"{state}/degrees/after={step}").where(F.col("degree") >= 1)
    return (unique_profiles(read_table(spark, base_dir, "profiles"), "nickname")
            .join(degrees.withColumnRenamed("user_id", "page_id"), "page_id")
            .select("page_id", "nickname", "degree"))


# ------------------------------------------------------ the same in SQL --
# The same results in plain SQL over the tables registered under their names.

PARSE_SEED_LINES_SQL = r"""
WITH l AS (SELECT seed_file, line_no, regexp_replace(line, '\r$', '') AS t FROM seed_lines)
SELECT seed_file, line_no AS cluster_id,
       CAST(trim(split_part(t, ',', 1)) AS DOUBLE) AS x,
       CAST(trim(split_part(t, ',', 2)) AS DOUBLE) AS y,
       CAST(trim(split_part(t, ',', 3)) AS DOUBLE) AS z,
       CAST(count(*) OVER (PARTITION BY seed_file) AS INTEGER) AS k
FROM l
"""

PARSE_POINT_LINES_SQL = r"""
WITH l AS (SELECT file_name, line_offset, regexp_replace(line, '\r$', '') AS t FROM point_lines),
f AS (SELECT *, string_split(t, ',') AS parts FROM l),
r AS (
  SELECT *, CASE
    WHEN regexp_full_match(t, ' *') THEN 'blank'
    WHEN len(parts) <> 3 THEN 'field_count'
    WHEN NOT (regexp_full_match(trim(parts[1]), '[+-]?[0-9]+(\.[0-9]+)?')
              AND regexp_full_match(trim(parts[2]), '[+-]?[0-9]+(\.[0-9]+)?')
              AND regexp_full_match(trim(parts[3]), '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'not_a_number'
  END AS reason FROM f)
SELECT file_name, line_offset,
       CASE WHEN reason IS NULL THEN CAST(trim(parts[1]) AS DOUBLE) END AS x,
       CASE WHEN reason IS NULL THEN CAST(trim(parts[2]) AS DOUBLE) END AS y,
       CASE WHEN reason IS NULL THEN CAST(trim(parts[3]) AS DOUBLE) END AS z,
       reason IS NULL AS valid, reason
FROM r
"""

POINTS_VALIDATION_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM points),
u AS (SELECT * FROM d WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL
      AND NOT isnan(x) AND NOT isnan(y) AND NOT isnan(z)),
shared AS (SELECT x, y, z, count(DISTINCT point_id) AS ids FROM u GROUP BY x, y, z
           HAVING count(DISTINCT point_id) > 1)
SELECT (SELECT count(*) FROM points) AS rows,
       (SELECT count(*) FROM d) AS distinct_rows,
       (SELECT count(DISTINCT point_id) FROM d) AS distinct_ids,
       (SELECT count(*) FROM d WHERE x IS NULL OR y IS NULL OR z IS NULL) AS null_rows,
       (SELECT count(*) FROM d WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL
          AND (isnan(x) OR isnan(y) OR isnan(z))) AS nan_rows,
       (SELECT count(*) FROM u) AS usable,
       (SELECT CAST(coalesce(sum(ids), 0) AS BIGINT) FROM shared) AS repeated_coordinates
"""

INGEST_ACCESS_LOGS_SQL = """
SELECT DISTINCT access_id, user_id, page_id, access_type, access_time, timezone('UTC', logged_at) AS logged_at,
       CAST(floor(access_time / 1440) AS INTEGER) AS day
FROM access_logs
WHERE user_id IS NOT NULL AND page_id IS NOT NULL AND access_time IS NOT NULL
"""

LOAD_PROFILES_SQL = """
SELECT DISTINCT page_id, nickname, occupation, country_code, highest_edu FROM profiles
"""

LATEST_ASSOCIATES_SQL = """
SELECT assoc_id, id1, id2, date_of_relation, description FROM (
  SELECT *, row_number() OVER (PARTITION BY assoc_id
      ORDER BY date_of_relation DESC, description DESC NULLS LAST, id1 DESC NULLS LAST, id2 DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM associates) d) r
WHERE rn = 1
"""
