"""Declared schemas of the social and clustering tables."""

from pyspark.sql import types as T

PROFILES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("nickname", T.StringType()),
    T.StructField("occupation", T.StringType()),
    T.StructField("country_code", T.IntegerType()),
    T.StructField("highest_edu", T.StringType()),
])

ASSOCIATES = T.StructType([
    T.StructField("assoc_id", T.LongType()),
    T.StructField("id1", T.LongType()),
    T.StructField("id2", T.LongType()),
    T.StructField("date_of_relation", T.IntegerType()),
    T.StructField("description", T.StringType()),
])

ACCESS_LOGS = T.StructType([
    T.StructField("access_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("access_type", T.StringType()),
    T.StructField("access_time", T.IntegerType()),
    T.StructField("logged_at", T.TimestampType()),
])

POINTS = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("z", T.DoubleType()),
])

COLLEGES = T.StructType([
    T.StructField("college_id", T.LongType()),
    T.StructField("college_name", T.StringType()),
    T.StructField("state_code", T.StringType()),
    T.StructField("is_private", T.BooleanType()),
    T.StructField("applications", T.LongType()),
    T.StructField("accepted", T.LongType()),
    T.StructField("enrolled", T.LongType()),
])

POINT_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_offset", T.LongType()),
    T.StructField("line", T.StringType()),
])

SEED_LINES = T.StructType([
    T.StructField("seed_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

BY_NAME = {
    "profiles": PROFILES,
    "associates": ASSOCIATES,
    "access_logs": ACCESS_LOGS,
    "points": POINTS,
    "colleges": COLLEGES,
    "point_lines": POINT_LINES,
    "seed_lines": SEED_LINES,
}
