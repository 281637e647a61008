"""Approximate answers with bounded memory per group: sketches instead of exact sets.

* distinct counts use HyperLogLog++ (``approx_count_distinct``): a fixed-size
  register array per group, merged map-side before any shuffle;
* quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``);
* heavy hitters come from a frequent-items sketch of fixed size per task, so no row per
  page is shuffled; the few pages it names are recounted with sketches of their visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.operators.relational import degrees
from amity.workspace import read_table


def approx_distinct_pages_per_user(logs: DataFrame, rsd: float = 0.02) -> DataFrame:
    """(user_id, est_pages): estimated distinct pages per visitor, 0 when none is known."""
    return (logs.where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.approx_count_distinct("page_id", rsd).alias("est_pages")))


def approx_daily_visitors(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(day, est_visitors): estimated distinct visitors per 1440-minute day."""
    return (logs.where(F.col("access_time").isNotNull())
            .groupBy(F.floor(F.col("access_time") / 1440).cast("int").alias("day"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("est_visitors")))


def approx_top_pages(logs: DataFrame, share: float = 0.01, slack: float = 0.5, tracked: int = 65_536) -> DataFrame:
    """(page_id, est_visits) for every page drawing at least ``share`` of all visits.

    A sketch of the ``tracked`` most frequent pages names candidates by their rows; copies of
    visits count there.  The candidates' distinct visits are then estimated to about 0.2 %, and
    pages below ``share * (1 - slack / 2)`` of all visits are left out.  A page is missed only
    if rows are repeated more than four times on average.
    """
    pages = logs.where(F.col("page_id").isNotNull())
    precision = 18
    found = pages.agg(F.hll_sketch_estimate(F.hll_sketch_agg("access_id", precision)).alias("total"),
                      F.expr(f"approx_top_k(page_id, {round(4 / share)}, {tracked})").alias("top")).first()
    line = share * (1 - slack / 2) * (found["total"] or 0)
    # the sketch may miss a little of every count
    candidates = [t["item"] for t in found["top"] if t["count"] >= line * 0.9]
    return (pages.where(F.col("page_id").isin(candidates)).groupBy("page_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("access_id", precision)).alias("est_visits"))
            .where(F.col("est_visits") >= line))


def approx_visit_time_quantiles(logs: DataFrame, probs=(0.01, 0.25, 0.5, 0.75, 0.99),
                                accuracy: int = 10_000) -> DataFrame:
    """(p, access_time) from one quantile summary over distinct visits."""
    visits = logs.where(F.col("access_time").isNotNull()).select("access_id", "access_time") \
        .dropDuplicates(["access_id"])
    q = visits.agg(F.percentile_approx("access_time", list(probs), accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("i", "access_time")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("p"),
        F.col("access_time").cast("int"))


def approx_degree_quantiles(associates: DataFrame, probs=(0.5, 0.9, 0.99, 0.999),
                            accuracy: int = 10_000) -> DataFrame:
    """(p, degree): quantiles of the friendship-count distribution over ids with a record."""
    q = degrees(associates).agg(F.percentile_approx("degree", list(probs), accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("i", "degree")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("p"),
        F.col("degree").cast("long"))


def run_approx_distinct_pages_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_pages_per_user(read_table(spark, base_dir, "access_logs"))


def run_approx_daily_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_daily_visitors(read_table(spark, base_dir, "access_logs"))


def run_approx_top_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_top_pages(read_table(spark, base_dir, "access_logs"))


def run_approx_visit_time_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_visit_time_quantiles(read_table(spark, base_dir, "access_logs"))


def run_approx_degree_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_degree_quantiles(read_table(spark, base_dir, "associates"))
