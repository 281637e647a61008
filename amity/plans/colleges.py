"""Per-state summaries of the colleges' admissions figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.functions.vectors import is_valid_vector
from amity.operators.medoids import exact_medoids
from amity.workspace import read_table

FIGURES = ["applications", "accepted", "enrolled"]


def college_state_means(colleges: DataFrame) -> DataFrame:
    """Mean figures and acceptance rate per (state, ownership); null ownership is a group."""
    rows = colleges.dropDuplicates(["college_id"])
    both = F.col("applications").isNotNull() & F.col("accepted").isNotNull()
    agg = rows.groupBy("state_code", "is_private").agg(
        F.count(F.lit(1)).alias("n_colleges"),
        *[F.avg(c).cast("double").alias(c) for c in FIGURES],
        F.sum(F.when(both, F.col("accepted"))).alias("_acc"),
        F.sum(F.when(both, F.col("applications"))).alias("_app"))
    rate = F.when(F.col("_app") != 0, F.col("_acc").cast("double") / F.col("_app"))
    return agg.select("state_code", "is_private", "n_colleges", *FIGURES, rate.alias("accept_rate"))


COLLEGE_STATE_MEANS_SQL = """
WITH c AS (SELECT DISTINCT * FROM colleges)
SELECT state_code, is_private, count(*) AS n_colleges,
       avg(applications) AS applications, avg(accepted) AS accepted, avg(enrolled) AS enrolled,
       CASE WHEN sum(applications) FILTER (WHERE accepted IS NOT NULL AND applications IS NOT NULL) <> 0
            THEN CAST(sum(accepted) FILTER (WHERE accepted IS NOT NULL AND applications IS NOT NULL) AS DOUBLE)
                 / sum(applications) FILTER (WHERE accepted IS NOT NULL AND applications IS NOT NULL) END
         AS accept_rate
FROM c GROUP BY state_code, is_private
"""


def state_medoid_colleges(colleges: DataFrame) -> DataFrame:
    """The representative (medoid) college of every state by its three figures.

    Near-ties in cost go to the smallest vector, then to the smallest college_id
    among colleges with that vector.
    """
    rows = colleges.where(is_valid_vector(FIGURES)).dropDuplicates(["college_id"])
    vectors = rows.select("state_code", *[F.col(c).cast("double").alias(c) for c in FIGURES])
    medoids = exact_medoids(vectors, ["state_code"], FIGURES)
    keyed = rows.select("state_code", "college_id", "college_name", *FIGURES,
                        *[F.col(c).cast("double").alias(f"_{c}") for c in FIGURES])
    cond = ["state_code"]
    joined = keyed.join(medoids.select("state_code", *[F.col(c).alias(f"_{c}") for c in FIGURES],
                                       "cost", F.col("n").alias("n_colleges")),
                        [*cond, *[f"_{c}" for c in FIGURES]])
    best = joined.groupBy("state_code").agg(
        F.min(F.struct("college_id", "college_name", *FIGURES, "n_colleges", "cost")).alias("m"))
    return best.select("state_code", "m.college_id", "m.college_name", *[f"m.{c}" for c in FIGURES],
                       "m.n_colleges", "m.cost")


def run_college_state_means(spark: SparkSession, base_dir: str) -> DataFrame:
    return college_state_means(read_table(spark, base_dir, "colleges"))


def run_state_medoid_colleges(spark: SparkSession, base_dir: str) -> DataFrame:
    return state_medoid_colleges(read_table(spark, base_dir, "colleges"))


STATE_MEDOID_COLLEGES_SQL = """
WITH c AS (SELECT DISTINCT * FROM colleges
           WHERE applications IS NOT NULL AND accepted IS NOT NULL AND enrolled IS NOT NULL),
cost AS (
  SELECT a.state_code, a.college_id, a.college_name, a.applications, a.accepted, a.enrolled,
         sum(sqrt((CAST(a.applications AS DOUBLE) - b.applications) ** 2
                + (CAST(a.accepted AS DOUBLE) - b.accepted) ** 2
                + (CAST(a.enrolled AS DOUBLE) - b.enrolled) ** 2)) AS cost
  FROM c a JOIN c b ON a.state_code = b.state_code
  GROUP BY ALL),
best AS (SELECT state_code, min(cost) AS m, count(*) AS n FROM cost GROUP BY state_code),
ranked AS (
  SELECT cost.*, best.n AS n_colleges, row_number() OVER (PARTITION BY cost.state_code
         ORDER BY applications, accepted, enrolled, college_id) AS rn
  FROM cost JOIN best ON cost.state_code = best.state_code
  WHERE cost.cost <= best.m + abs(best.m) * 1e-12)
SELECT state_code, college_id, college_name, applications, accepted, enrolled, n_colleges, cost
FROM ranked WHERE rn = 1
"""
