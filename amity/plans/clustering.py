"""Clustering jobs over the 3-D ``points`` table and the ``colleges`` admissions figures.

The jobs share one seeded fit (``amity.operators.clustering.fit``) and differ in
what they report: one round, a fixed number of rounds, a converging run with
its history, a final report, labelled rows, per-round costs, quality measures.

Input rules common to every job:

* a row is usable when all its feature columns are non-null and not NaN;
* rows repeated in full count once (copies share the row key), while
  different keys with equal coordinates count separately;
* seeds come from ``seed_lines``: one centre per line of a seed file, the
  0-based line number being the cluster id.

A converging fit saves every round under the job folder, keyed by its inputs
and parameters; every job that needs the same fit (report, labels, statistics,
quality) reads the saved rounds instead of fitting again, and a fit stopped
part-way continues from its last saved round.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.operators.clustering import MEANS, MEDOIDS, Fit, clean_vectors, fit, label, sum_squared_error
from amity.operators.quality import exact_silhouette, sampled_silhouette
from amity.sources.sinks import write_centers, write_labelled, write_report
from amity.sources.text import seeds_from_lines
from amity.workspace import job_dir, read_table, source_stamp, table_path


@dataclass(frozen=True)
class VectorTable:
    """A table whose rows are clustered: its name, row key, features and count column."""
    table: str
    key: str
    cols: tuple[str, ...]
    count_col: str


POINTS = VectorTable("points", "point_id", ("x", "y", "z"), "n_points")
COLLEGES = VectorTable("colleges", "college_id", ("applications", "accepted", "enrolled"), "n_colleges")

KMEANS_SEEDS = "kseed_5.csv"
KMEDOIDS_SEEDS = "kmedseed_5.csv"
COLLEGE_SEEDS = "college_kseed_5.csv"
SAVED_CENTERS = "kseed_10.csv"
MAX_ITER = 10
TOL = 0.05


def usable_rows(spark: SparkSession, base_dir: str, spec: VectorTable) -> DataFrame:
    """The usable, de-duplicated rows of a vector table, all columns kept."""
    return clean_vectors(read_table(spark, base_dir, spec.table), list(spec.cols), spec.key)


def seeds_of(spark: SparkSession, base_dir: str, seed_file: str) -> list[list[float]]:
    return seeds_from_lines(read_table(spark, base_dir, "seed_lines"), seed_file)


def fit_table(spark: SparkSession, base_dir: str, spec: VectorTable, seed_file: str, method: str,
              max_iter: int = MAX_ITER, tol: float | None = TOL) -> Fit:
    """The seeded fit of a table, saved round by round under the job folder."""
    state = job_dir(spark, "fit", base_dir=base_dir, table=spec.table, seed_file=seed_file,
                    method=method, max_iter=max_iter, tol=tol,
                    source=source_stamp(spark, table_path(base_dir, spec.table)),
                    seeds=source_stamp(spark, table_path(base_dir, "seed_lines")))
    rows = usable_rows(spark, base_dir, spec)
    return fit(rows, list(spec.cols), seeds_of(spark, base_dir, seed_file), method, max_iter, tol, state)


def _out_dir(spark, job, base_dir, **params):
    return job_dir(spark, job, base_dir=base_dir, **params)


def _centres_table(f: Fit, spec: VectorTable, spark: SparkSession, with_cost: bool) -> DataFrame:
    """The rounds' output as (cluster_id, <cols>, <count>[, cost]) of the last round,
    with the ids of that round's input."""
    last = f.rounds[-1]
    rows = [(cid, *[float(v) for v in c], int(n), float(cost))
            for cid, c, n, cost in zip(last.ids, last.centers, last.counts, last.costs)]
    cols = ", ".join(f"{c} DOUBLE" for c in spec.cols)
    df = spark.createDataFrame(rows, f"cluster_id INT, {cols}, {spec.count_col} BIGINT, cost DOUBLE")
    return df if with_cost else df.drop("cost")


def _history(f: Fit, spec: VectorTable, spark: SparkSession, extra: list[str]) -> DataFrame:
    hist = f.history(spark).withColumnRenamed("n", spec.count_col)
    return hist.select("iteration", "cluster_id", *spec.cols, spec.count_col, *extra)


def _report(f: Fit, spec: VectorTable, spark: SparkSession, extra: list[str]) -> DataFrame:
    rep = f.report(spark)
    return rep.select("cluster_id", *spec.cols, "converged", "iterations", *extra)


def _round_costs(f: Fit, spark: SparkSession, assign: str, result: str) -> DataFrame:
    return f.round_costs(spark).select(
        "iteration", "input_k", "output_k", F.col("assign_cost").alias(assign), F.col("result_cost").alias(result))


# ------------------------------------------------------------------ k-means --

def run_kmeans_one_round(spark, base_dir, spec=POINTS, seed_file=KMEANS_SEEDS):
    """One k-means round from the seed file: new centres with the seed ids; writes them as text."""
    f = fit(usable_rows(spark, base_dir, spec), list(spec.cols), seeds_of(spark, base_dir, seed_file), MEANS, 1)
    out = _centres_table(f, spec, spark, with_cost=False)
    write_centers(out, _out_dir(spark, "kmeans_one_round", base_dir, table=spec.table) + "/centers",
                  list(spec.cols))
    return out


def run_kmeans_fixed_rounds(spark, base_dir, spec=POINTS, seed_file=KMEANS_SEEDS, rounds=MAX_ITER):
    """Exactly ``rounds`` k-means rounds; centres after every round (saved as they finish)."""
    f = fit_table(spark, base_dir, spec, seed_file, MEANS, rounds, None)
    return _history(f, spec, spark, [])


def run_kmeans_until_converged(spark, base_dir, spec=POINTS, seed_file=KMEANS_SEEDS):
    """Converging k-means (relative change <= 0.05, at most 10 rounds) with its history."""
    f = fit_table(spark, base_dir, spec, seed_file, MEANS)
    return _history(f, spec, spark, ["max_change"])


def run_kmeans_report(spark, base_dir, spec=POINTS, seed_file=KMEANS_SEEDS):
    """Final centres of the converging fit with its status; writes the report file."""
    f = fit_table(spark, base_dir, spec, seed_file, MEANS)
    rep = _report(f, spec, spark, ["final_change"] if spec is POINTS else [])
    write_report(rep, _out_dir(spark, "kmeans_report", base_dir, table=spec.table) + "/report",
                 list(spec.cols), "Centroid", f.converged, f.iterations)
    return rep


def run_kmeans_resume_after_stop(spark, base_dir):
    """The converging fit: every round is saved, and a restarted run continues from the last one."""
    f = fit_table(spark, base_dir, POINTS, KMEANS_SEEDS, MEANS)
    return _report(f, POINTS, spark, [])


def run_kmeans_round_costs(spark, base_dir, spec=POINTS, seed_file=KMEANS_SEEDS):
    """Cost and cluster count after each of ten fixed k-means rounds."""
    f = fit_table(spark, base_dir, spec, seed_file, MEANS, MAX_ITER, None)
    return _round_costs(f, spark, "assign_sse", "result_sse")


def final_labels(spark, base_dir, spec=POINTS, seed_file=KMEANS_SEEDS, method=MEANS,
                 dist_col: str | None = None) -> tuple[Fit, DataFrame]:
    """The converging fit and a fresh labelling pass of every usable row."""
    f = fit_table(spark, base_dir, spec, seed_file, method)
    rows = usable_rows(spark, base_dir, spec)
    return f, label(rows, list(spec.cols), f.centers, dist_col=dist_col)


def _with_center(labelled: DataFrame, f: Fit, spec: VectorTable, prefix: str) -> DataFrame:
    """Adds the coordinates of each row's centre; the K centres are a literal lookup."""
    out = labelled
    for j, c in enumerate(spec.cols):
        lookup = F.array(*[F.lit(float(center[j])) for center in f.centers])
        out = out.withColumn(f"{prefix}_{c}", F.element_at(lookup, F.col("cluster_id") + 1))
    return out


def run_kmeans_point_labels(spark, base_dir):
    """Every usable point with its final k-means cluster and centre; writes 'id<TAB>x,y,z' lines."""
    f, labelled = final_labels(spark, base_dir)
    out = _with_center(labelled.select("point_id", "x", "y", "z", "cluster_id"), f, POINTS, "center")
    write_labelled(out, _out_dir(spark, "kmeans_point_labels", base_dir) + "/labelled", ["x", "y", "z"])
    return out


def run_label_points_with_saved_centers(spark, base_dir, seed_file=SAVED_CENTERS):
    """Nearest saved centre and the distance to it for every usable point; nothing is refitted."""
    centers = seeds_of(spark, base_dir, seed_file)
    rows = usable_rows(spark, base_dir, POINTS)
    return label(rows, list(POINTS.cols), centers, dist_col="distance").select(
        "point_id", "cluster_id", "distance")


def seed_sweep(rows: DataFrame, cols: list[str], seeds_by_file: dict[str, list[list[float]]]) -> DataFrame:
    """The converging k-means from each seed set: rounds, final K and squared error.

    All fits share one stored copy of the rows.
    """
    rows = rows.select(*cols).persist()
    out = []
    for seed_file, seeds in seeds_by_file.items():
        f = fit(rows, cols, seeds, MEANS, MAX_ITER, TOL)
        out.append((seed_file, len(seeds), len(f.centers), f.iterations, f.converged,
                    sum_squared_error(rows, cols, f.centers)))
    rows.unpersist()
    return rows.sparkSession.createDataFrame(
        out, "seed_file STRING, seeds INT, final_k INT, iterations INT, converged BOOLEAN, sse DOUBLE")


def run_kmeans_seed_sweep(spark, base_dir,
                          seed_files=("kseed_3.csv", "kseed_5.csv", "kseed_10.csv", "kseed_far_3.csv")):
    """How the clustering of the points depends on the number of seeds."""
    return seed_sweep(usable_rows(spark, base_dir, POINTS), list(POINTS.cols),
                      {name: seeds_of(spark, base_dir, name) for name in seed_files})


def run_college_kmeans_seed_sweep(spark, base_dir, prefix: str = "college_sweep_"):
    """How the clustering of the colleges depends on the number of seeds."""
    lines = read_table(spark, base_dir, "seed_sets").where(F.col("seed_file").startswith(prefix))
    names = sorted(r[0] for r in lines.select("seed_file").distinct().collect())
    seeds = {COLLEGE_SEEDS: seeds_of(spark, base_dir, COLLEGE_SEEDS)}
    return seed_sweep(usable_rows(spark, base_dir, COLLEGES), list(COLLEGES.cols),
                      seeds | {name: seeds_from_lines(lines, name) for name in names})


def run_kmeans_cluster_stats(spark, base_dir):
    """Size, squared error and distance spread of every final k-means cluster."""
    f, labelled = final_labels(spark, base_dir, dist_col="d")
    stats = labelled.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n_points"), F.sum(F.col("d") * F.col("d")).alias("sse"),
        F.avg("d").alias("mean_distance"), F.max("d").alias("max_distance"))
    ids = spark.createDataFrame([(i,) for i in range(len(f.centers))], "cluster_id INT")
    return ids.join(stats, "cluster_id", "left").select(
        "cluster_id", F.coalesce("n_points", F.lit(0).cast("long")).alias("n_points"),
        F.coalesce("sse", F.lit(0.0)).alias("sse"), "mean_distance", "max_distance")


def run_point_outliers(spark, base_dir, sigmas: float = 3.0):
    """Points farther from their centre than the cluster's mean distance plus 3 standard deviations."""
    _, labelled = final_labels(spark, base_dir, dist_col="distance")
    labelled = labelled.select("point_id", "cluster_id", "distance")
    limits = labelled.groupBy("cluster_id").agg(
        (F.avg("distance") + F.lit(sigmas) * F.stddev_pop("distance")).alias("threshold"))
    # One row per cluster: at most K rows are broadcast.
    return (labelled.join(F.broadcast(limits), "cluster_id")
            .where(F.col("distance") > F.col("threshold"))
            .select("point_id", "cluster_id", "distance", "threshold"))


def run_silhouette_score(spark, base_dir):
    """Exact mean silhouette per final k-means cluster and overall."""
    _, labelled = final_labels(spark, base_dir)
    return exact_silhouette(labelled.select("x", "y", "z", "cluster_id"), ["x", "y", "z"])


def run_approx_silhouette(spark, base_dir):
    """Silhouette of the final k-means clustering from bounded samples instead of all pairs."""
    _, labelled = final_labels(spark, base_dir)
    return sampled_silhouette(labelled.select("point_id", "x", "y", "z", "cluster_id"),
                              ["x", "y", "z"], "point_id")


def run_kmeans_kmedoids_crosstab(spark, base_dir):
    """Points per pair of (final k-means cluster, final k-medoids cluster)."""
    km = fit_table(spark, base_dir, POINTS, KMEANS_SEEDS, MEANS)
    kd = fit_table(spark, base_dir, POINTS, KMEDOIDS_SEEDS, MEDOIDS)
    rows = usable_rows(spark, base_dir, POINTS)
    both = label(label(rows, list(POINTS.cols), km.centers, id_col="kmeans_cluster"),
                 list(POINTS.cols), kd.centers, id_col="kmedoids_cluster")
    return both.groupBy("kmeans_cluster", "kmedoids_cluster").agg(F.count(F.lit(1)).alias("n_points"))


# ---------------------------------------------------------------- k-medoids --

def run_kmedoids_one_round(spark, base_dir, seed_file=KMEDOIDS_SEEDS):
    """One k-medoids round: the exact medoid of each seed's cluster; writes them as text."""
    f = fit(usable_rows(spark, base_dir, POINTS), list(POINTS.cols), seeds_of(spark, base_dir, seed_file),
            MEDOIDS, 1)
    out = _centres_table(f, POINTS, spark, with_cost=True)
    write_centers(out, _out_dir(spark, "kmedoids_one_round", base_dir) + "/medoids", list(POINTS.cols))
    return out


def run_kmedoids_fixed_rounds(spark, base_dir, seed_file=KMEDOIDS_SEEDS, rounds=MAX_ITER):
    """Exactly ``rounds`` k-medoids rounds; medoids (with their cost) after every round."""
    f = fit_table(spark, base_dir, POINTS, seed_file, MEDOIDS, rounds, None)
    return _history(f, POINTS, spark, ["cost"])


def run_kmedoids_until_converged(spark, base_dir, seed_file=KMEDOIDS_SEEDS):
    """Converging k-medoids (relative change <= 0.05, at most 10 rounds) with its history."""
    f = fit_table(spark, base_dir, POINTS, seed_file, MEDOIDS)
    return _history(f, POINTS, spark, ["max_change"])


def run_kmedoids_report(spark, base_dir, seed_file=KMEDOIDS_SEEDS):
    """Final medoids with status and total cost; writes the report file."""
    f = fit_table(spark, base_dir, POINTS, seed_file, MEDOIDS)
    total = float(sum(f.rounds[-1].costs))
    rep = _report(f, POINTS, spark, []).withColumn("total_cost", F.lit(total))
    write_report(rep, _out_dir(spark, "kmedoids_report", base_dir) + "/report",
                 list(POINTS.cols), "Medoid", f.converged, f.iterations)
    return rep


def run_kmedoids_resume_after_stop(spark, base_dir):
    """The converging k-medoids fit, continuing from its last saved round after a restart."""
    f = fit_table(spark, base_dir, POINTS, KMEDOIDS_SEEDS, MEDOIDS)
    return _report(f, POINTS, spark, [])


def run_kmedoids_point_labels(spark, base_dir):
    """Every usable point with its final medoid; writes 'id<TAB>x,y,z' lines."""
    f, labelled = final_labels(spark, base_dir, seed_file=KMEDOIDS_SEEDS, method=MEDOIDS)
    out = _with_center(labelled.select("point_id", "x", "y", "z", "cluster_id"), f, POINTS, "medoid")
    write_labelled(out, _out_dir(spark, "kmedoids_point_labels", base_dir) + "/labelled", ["x", "y", "z"])
    return out


def run_kmedoids_round_costs(spark, base_dir):
    """Total cost and cluster count after each of ten fixed k-medoids rounds."""
    f = fit_table(spark, base_dir, POINTS, KMEDOIDS_SEEDS, MEDOIDS, MAX_ITER, None)
    return _round_costs(f, spark, "assign_cost", "medoid_cost")


# ----------------------------------------------------------------- colleges --

def run_college_kmeans_one_round(spark, base_dir):
    return run_kmeans_one_round(spark, base_dir, COLLEGES, COLLEGE_SEEDS)


def run_college_kmeans_fixed_rounds(spark, base_dir):
    return run_kmeans_fixed_rounds(spark, base_dir, COLLEGES, COLLEGE_SEEDS)


def run_college_kmeans_until_converged(spark, base_dir):
    return run_kmeans_until_converged(spark, base_dir, COLLEGES, COLLEGE_SEEDS)


def run_college_kmeans_report(spark, base_dir):
    return run_kmeans_report(spark, base_dir, COLLEGES, COLLEGE_SEEDS)


def run_college_kmeans_round_costs(spark, base_dir):
    return run_kmeans_round_costs(spark, base_dir, COLLEGES, COLLEGE_SEEDS)


def run_college_kmeans_labels(spark, base_dir):
    """Every college with all three figures, all its columns kept, plus its final cluster."""
    f, labelled = final_labels(spark, base_dir, COLLEGES, COLLEGE_SEEDS)
    return labelled.select("college_id", "college_name", "state_code", "is_private",
                           "applications", "accepted", "enrolled", "cluster_id")


# ------------------------------------------------------ the same in SQL --
# One-round and fixed-centre jobs in plain SQL over the tables registered under
# their names.  Seeds are parsed from seed_lines the same way as the library does.

def _nearest_sql(table_sql: str, cols: tuple[str, ...], seed_file: str) -> str:
    a, b, c = cols
    return rf"""
WITH s AS (
  SELECT line_no AS cluster_id,
         CAST(trim(split_part(regexp_replace(line, '\r$', ''), ',', 1)) AS DOUBLE) AS s1,
         CAST(trim(split_part(regexp_replace(line, '\r$', ''), ',', 2)) AS DOUBLE) AS s2,
         CAST(trim(split_part(regexp_replace(line, '\r$', ''), ',', 3)) AS DOUBLE) AS s3
  FROM seed_lines WHERE seed_file = '{seed_file}'),
p AS ({table_sql}),
d AS (SELECT p.*, s.cluster_id,
             sqrt(({a} - s1) * ({a} - s1) + ({b} - s2) * ({b} - s2) + ({c} - s3) * ({c} - s3)) AS distance
      FROM p, s),
a AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY distance, cluster_id) AS rn FROM d) t
      WHERE rn = 1)
"""


_POINTS_SQL = """SELECT DISTINCT point_id AS row_key, point_id, x, y, z FROM points
  WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL AND NOT isnan(x) AND NOT isnan(y) AND NOT isnan(z)"""

_COLLEGES_SQL = """SELECT DISTINCT college_id AS row_key, CAST(applications AS DOUBLE) AS applications,
  CAST(accepted AS DOUBLE) AS accepted, CAST(enrolled AS DOUBLE) AS enrolled FROM colleges
  WHERE applications IS NOT NULL AND accepted IS NOT NULL AND enrolled IS NOT NULL"""

KMEANS_ONE_ROUND_SQL = _nearest_sql(_POINTS_SQL, ("x", "y", "z"), KMEANS_SEEDS) + """
SELECT cluster_id, avg(x) AS x, avg(y) AS y, avg(z) AS z, count(*) AS n_points FROM a GROUP BY cluster_id
"""

COLLEGE_KMEANS_ONE_ROUND_SQL = _nearest_sql(_COLLEGES_SQL, COLLEGES.cols, COLLEGE_SEEDS) + """
SELECT cluster_id, avg(applications) AS applications, avg(accepted) AS accepted, avg(enrolled) AS enrolled,
       count(*) AS n_colleges FROM a GROUP BY cluster_id
"""

LABEL_POINTS_WITH_SAVED_CENTERS_SQL = _nearest_sql(_POINTS_SQL, ("x", "y", "z"), SAVED_CENTERS) + """
SELECT point_id, cluster_id, distance FROM a
"""

KMEDOIDS_ONE_ROUND_SQL = _nearest_sql(_POINTS_SQL, ("x", "y", "z"), KMEDOIDS_SEEDS) + """,
c AS (SELECT m.cluster_id, m.point_id, m.x, m.y, m.z,
             sum(sqrt((m.x - o.x) * (m.x - o.x) + (m.y - o.y) * (m.y - o.y) + (m.z - o.z) * (m.z - o.z))) AS cost
      FROM a m JOIN a o ON m.cluster_id = o.cluster_id
      GROUP BY m.cluster_id, m.point_id, m.x, m.y, m.z),
b AS (SELECT cluster_id, min(cost) AS best, count(*) AS n_points FROM c GROUP BY cluster_id),
r AS (SELECT c.*, b.n_points, row_number() OVER (PARTITION BY c.cluster_id ORDER BY c.x, c.y, c.z) AS rn
      FROM c JOIN b ON c.cluster_id = b.cluster_id WHERE c.cost <= b.best + abs(b.best) * 1e-12)
SELECT cluster_id, x, y, z, n_points, cost FROM r WHERE rn = 1
"""
