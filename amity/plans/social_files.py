"""The social jobs over plain text: headerless comma-separated files in, the same out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.plans import social
from amity.sources.schemas import ACCESS_LOGS, ASSOCIATES, PROFILES
from amity.sources.sinks import write_csv
from amity.sources.text import read_delimited


def run_social_jobs(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Run eight jobs on the text tables ``profiles``, ``associates`` and ``access_logs`` in ``tables_dir``.

    Columns are told apart by position.  Each job's result is stored as text under its
    name in ``out_dir``; returned are all stored lines, with the job they belong to.
    """
    profiles = read_delimited(spark, f"{tables_dir}/profiles", PROFILES)
    friends = read_delimited(spark, f"{tables_dir}/associates", ASSOCIATES)
    logs = read_delimited(spark, f"{tables_dir}/access_logs", ACCESS_LOGS)
    results = {
        "education_counts": social.education_counts(profiles),
        "top_pages": social.top_pages(logs, profiles),
        "profiles_by_education": social.profiles_by_education(profiles),
        "user_degree": social.user_degree(friends, profiles),
        "user_activity": social.user_activity(logs),
        "above_average_degree": social.above_average_degree(friends, profiles),
        "users_with_access_after": social.users_with_access_after(logs, profiles),
        "never_visited_friends": social.never_visited_friends(friends, logs, profiles),
    }
    stored = []
    for job, result in results.items():
        write_csv(result, f"{out_dir}/{job}")
        lines = spark.read.option("lineSep", "\n").text(f"{out_dir}/{job}")
        stored.append(lines.select(F.lit(job).alias("job"), F.col("value").alias("line")))
    return reduce(DataFrame.unionByName, stored)
