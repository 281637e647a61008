"""Keyed tables kept as versions: upsert without rewriting data in place.

A keyed table lives in a folder: ``data/v=<n>`` holds complete version n and
``versions`` logs the versions whose write finished.  An upsert reads the last
logged version, merges the incoming rows by key with a rule, writes version
n + 1 and then logs it.  A run stopped before the log entry is simply redone:
the next run rewrites the same version number.  Merging the same rows again
yields a version with the same content.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.workspace import read_parquet_if_exists


#: In an upsert's rule: 1 for incoming rows, 0 for stored ones.
INCOMING = "_incoming"


def latest_version(spark: SparkSession, folder: str) -> int | None:
    log = read_parquet_if_exists(spark, f"{folder}/versions")
    if log is None:
        return None
    return log.agg(F.max("v")).collect()[0][0]


def read_keyed(spark: SparkSession, folder: str) -> DataFrame | None:
    v = latest_version(spark, folder)
    return None if v is None else spark.read.parquet(f"{folder}/data/v={v}")


def upsert(spark: SparkSession, folder: str, incoming: DataFrame, key: list[str],
           winner: Callable[[list[str]], Column]) -> DataFrame:
    """Merge ``incoming`` into the keyed table at ``folder``; return the new version.

    ``winner(cols)`` builds an aggregate over the non-key columns whose largest
    value decides which row of a key survives (it may use the column ``INCOMING``) (it must be a ``max`` of a struct
    ending with all of ``cols``).
    """
    cols = [c for c in incoming.columns if c not in key]
    current = read_keyed(spark, folder)
    rows = incoming.withColumn(INCOMING, F.lit(1))
    if current is not None:
        rows = rows.unionByName(current.select(*incoming.columns).withColumn(INCOMING, F.lit(0)))
    merged = rows.groupBy(*key).agg(winner(cols).alias("_w")).select(
        *key, *[F.col(f"_w.{c}").alias(c) for c in cols])
    v = (latest_version(spark, folder) or 0) + 1
    merged.write.mode("overwrite").parquet(f"{folder}/data/v={v}")
    spark.createDataFrame([(v,)], "v INT").write.mode("append").parquet(f"{folder}/versions")
    return spark.read.parquet(f"{folder}/data/v={v}")
