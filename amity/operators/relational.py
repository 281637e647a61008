"""Relational steps shared by the social jobs.

The raw tables carry re-sent copies: rows equal in ``page_id`` (profiles) or
``access_id`` (access logs) are identical, and a friendship record is a
distinct ``(assoc_id, id1, id2)``.  These helpers remove copies with the
narrowest shuffle key and carry only the columns a job needs, so Catalyst
prunes the Parquet scan to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def unique_profiles(profiles: DataFrame, *cols: str) -> DataFrame:
    """One row per page_id with the requested columns."""
    return profiles.select("page_id", *cols).dropDuplicates(["page_id"])


def unique_visits(logs: DataFrame, *cols: str, where: Column | None = None) -> DataFrame:
    """One row per access_id with the requested columns.

    Copies of a visit are identical, so a filter may run before the
    de-duplication and shrink the shuffle.
    """
    if where is not None:
        logs = logs.where(where)
    return logs.select("access_id", *cols).dropDuplicates(["access_id"])


def friendship_records(associates: DataFrame) -> DataFrame:
    """Distinct (assoc_id, id1, id2): re-sent versions of a record count once."""
    return associates.select("assoc_id", "id1", "id2").distinct()


def degrees(associates: DataFrame) -> DataFrame:
    """(user_id, degree): appearances as id1 plus as id2 over distinct records.

    Self-loops count twice, null endpoints count for nobody; ids without a
    profile are kept.  Both endpoints come from one scan via ``explode``, and
    the count is partially aggregated before the shuffle, so an account named by
    a large share of records does not overload one task.
    """
    return (friendship_records(associates)
            .select(F.explode(F.array("id1", "id2")).alias("user_id"))
            .where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("degree")))


def top_k(df: DataFrame, value: str, key: str, k: int) -> DataFrame:
    """The k rows with the largest ``value``, ties broken by the smaller ``key``.

    Planned as a TakeOrderedAndProject: each task keeps its own k best rows and
    only those reach the final merge.
    """
    return df.orderBy(F.col(value).desc(), F.col(key).asc_nulls_last()).limit(k)


def dense_rank_desc(df: DataFrame, value: str, rank_col: str = "rank") -> DataFrame:
    """Adds ``rank = 1 + number of rows with a larger value`` without a global sort.

    Only the distinct values are ranked (their number is at most sqrt(2 * sum of
    values) for counts), then the rank is joined back on the value.
    """
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    larger = F.sum("_n").over(
        Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1))
    ranks = hist.select(value, (F.coalesce(larger, F.lit(0)) + 1).cast("long").alias(rank_col))
    return df.join(ranks, value)
