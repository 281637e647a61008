"""Social-network queries over profiles, friendship records and page visits.

Each query takes DataFrames and returns a lazy DataFrame.  The ``*_SQL``
constants state the same results in plain SQL over tables registered under
their names; the tests run them on DuckDB and compare.

Conventions shared by all queries:

* a visit is a distinct ``access_id`` (re-sent copies are identical rows);
* a friendship record is a distinct ``(assoc_id, id1, id2)``;
* an account is a distinct ``page_id`` of ``profiles``;
* strings are compared exactly: case, spaces and punctuation matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.operators.relational import (
    degrees, dense_rank_desc, friendship_records, top_k, unique_profiles, unique_visits,
)

DEGREES_SQL = """
WITH records AS (SELECT DISTINCT assoc_id, id1, id2 FROM associates),
degrees AS (
  SELECT user_id, count(*) AS degree
  FROM (SELECT id1 AS user_id FROM records UNION ALL SELECT id2 FROM records) e
  WHERE user_id IS NOT NULL GROUP BY user_id),
accounts AS (SELECT DISTINCT page_id, nickname, occupation, highest_edu FROM profiles)
"""


# ---------------------------------------------------------------- education --

def education_counts(profiles: DataFrame) -> DataFrame:
    """Accounts per highest education level; null and '' are levels of their own."""
    return (profiles.select("highest_edu", "page_id")
            .groupBy("highest_edu").agg(F.count_distinct("page_id").alias("n_users")))


EDUCATION_COUNTS_SQL = """
SELECT highest_edu, count(DISTINCT page_id) AS n_users FROM profiles GROUP BY highest_edu
"""


def profiles_by_education(profiles: DataFrame, level: str = "MS") -> DataFrame:
    """Accounts whose level equals ``level`` exactly; the filter reaches the scan."""
    return unique_profiles(profiles.where(F.col("highest_edu") == level), "nickname", "occupation")


PROFILES_BY_EDUCATION_SQL = """
SELECT DISTINCT page_id, nickname, occupation FROM profiles WHERE highest_edu = 'MS'
"""


def degree_by_education(profiles: DataFrame, associates: DataFrame) -> DataFrame:
    """Accounts, mean and largest friendship count per education level (0 if none)."""
    accounts = unique_profiles(profiles, "highest_edu")
    deg = degrees(associates).withColumnRenamed("user_id", "page_id")
    joined = accounts.join(deg, "page_id", "left").withColumn(
        "degree", F.coalesce(F.col("degree"), F.lit(0)).cast("long"))
    return joined.groupBy("highest_edu").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.avg("degree").cast("double").alias("mean_degree"),
        F.max("degree").alias("max_degree"))


DEGREE_BY_EDUCATION_SQL = DEGREES_SQL + """
SELECT a.highest_edu, count(*) AS n_users, avg(coalesce(d.degree, 0)) AS mean_degree,
       CAST(max(coalesce(d.degree, 0)) AS BIGINT) AS max_degree
FROM (SELECT DISTINCT page_id, highest_edu FROM profiles) a
LEFT JOIN degrees d ON d.user_id = a.page_id
GROUP BY a.highest_edu
"""


# -------------------------------------------------------------------- pages --

def page_visits(logs: DataFrame, key: str = "page_id") -> DataFrame:
    """(key, visits): distinct visits per non-null key value."""
    return (logs.where(F.col(key).isNotNull()).select(key, "access_id")
            .groupBy(key).agg(F.count_distinct("access_id").alias("visits")))


def top_pages(logs: DataFrame, profiles: DataFrame, k: int = 10) -> DataFrame:
    """Owners of the k most visited pages, with the visit count.

    The cut comes before the profile lookup, so a top page without a profile
    gives no row and nothing replaces it.  The k kept pages are the broadcast
    side of the lookup (k rows by construction); profiles are reduced to those
    pages before their copies are removed.
    """
    ranked = top_k(page_visits(logs), "visits", "page_id", k)
    owners = profiles.select("page_id", "nickname", "occupation").join(F.broadcast(ranked), "page_id")
    return owners.dropDuplicates(["page_id"]).select("page_id", "nickname", "occupation", "visits")


TOP_PAGES_SQL = """
WITH v AS (SELECT page_id, count(DISTINCT access_id) AS visits FROM access_logs
           WHERE page_id IS NOT NULL GROUP BY page_id ORDER BY visits DESC, page_id LIMIT 10)
SELECT DISTINCT p.page_id, p.nickname, p.occupation, v.visits
FROM v JOIN profiles p ON p.page_id = v.page_id
"""


def top_pages_as_written(logs: DataFrame, profiles: DataFrame, k: int = 10) -> DataFrame:
    """The ranking keyed by the visit id, looked up as a page id.

    The count of an access_id is its number of distinct log rows.
    """
    counts = (logs.distinct().groupBy("access_id").agg(F.count(F.lit(1)).alias("n")))
    ranked = top_k(counts, "n", "access_id", k).select(F.col("access_id").alias("page_id"))
    owners = profiles.select("page_id", "nickname", "occupation").join(F.broadcast(ranked), "page_id")
    return owners.dropDuplicates(["page_id"])


TOP_PAGES_AS_WRITTEN_SQL = """
WITH c AS (SELECT access_id, count(*) AS n FROM (SELECT DISTINCT * FROM access_logs) d
           GROUP BY access_id ORDER BY n DESC, access_id LIMIT 10)
SELECT DISTINCT p.page_id, p.nickname, p.occupation FROM c JOIN profiles p ON p.page_id = c.access_id
"""


def page_visit_counts(logs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every visited page: visits, distinct visitors, owner (if any) and rank."""
    visits = unique_visits(logs, "page_id", "user_id", where=F.col("page_id").isNotNull())
    per_page = visits.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("user_id").alias("visitors"))
    owners = unique_profiles(profiles, "nickname", "occupation")
    with_owner = per_page.join(owners, "page_id", "left")
    return dense_rank_desc(with_owner, "visits").select(
        "page_id", "visits", "visitors", "nickname", "occupation", "rank")


PAGE_VISIT_COUNTS_SQL = """
WITH v AS (SELECT page_id, count(DISTINCT access_id) AS visits, count(DISTINCT user_id) AS visitors
           FROM access_logs WHERE page_id IS NOT NULL GROUP BY page_id),
p AS (SELECT DISTINCT page_id, nickname, occupation FROM profiles)
SELECT v.page_id, v.visits, v.visitors, p.nickname, p.occupation,
       CAST(rank() OVER (ORDER BY v.visits DESC) AS BIGINT) AS rank
FROM v LEFT JOIN p ON p.page_id = v.page_id
"""


def access_type_counts(logs: DataFrame) -> DataFrame:
    """Visits and distinct visitors per kind of access, null included."""
    visits = unique_visits(logs, "access_type", "user_id")
    return visits.groupBy("access_type").agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("user_id").alias("visitors"))


ACCESS_TYPE_COUNTS_SQL = """
SELECT access_type, count(DISTINCT access_id) AS visits, count(DISTINCT user_id) AS visitors
FROM access_logs GROUP BY access_type
"""


def daily_visit_counts(logs: DataFrame) -> DataFrame:
    """Visits, distinct visitors and distinct pages per day (1440 minutes).

    Each kind of id is de-duplicated on its own, so that tasks hold narrow rows.
    """
    day = F.floor(F.col("access_time") / 1440).cast("int").alias("day")
    timed = logs.where(F.col("access_time").isNotNull())
    names = {"access_id": "visits", "user_id": "visitors", "page_id": "pages"}
    counts = None
    for key in names:
        part = timed.select(day, key).distinct().groupBy("day").agg(F.count(key).alias("n")).select(
            "day", *[(F.col("n") if k == key else F.lit(0).cast("long")).alias(name) for k, name in names.items()])
        counts = part if counts is None else counts.unionByName(part)
    return counts.groupBy("day").agg(*[F.sum(name).alias(name) for name in names.values()])


DAILY_VISIT_COUNTS_SQL = """
SELECT CAST(floor(access_time / 1440) AS INTEGER) AS day, count(DISTINCT access_id) AS visits,
       count(DISTINCT user_id) AS visitors, count(DISTINCT page_id) AS pages
FROM access_logs WHERE access_time IS NOT NULL GROUP BY 1
"""


# ----------------------------------------------------------------- visitors --

def user_activity(logs: DataFrame) -> DataFrame:
    """Per visitor: distinct visits and distinct non-null pages."""
    visits = unique_visits(logs, "user_id", "page_id", where=F.col("user_id").isNotNull())
    return visits.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_pages"), F.count_distinct("page_id").alias("distinct_pages"))


USER_ACTIVITY_SQL = """
SELECT user_id, count(DISTINCT access_id) AS total_pages, count(DISTINCT page_id) AS distinct_pages
FROM access_logs WHERE user_id IS NOT NULL GROUP BY user_id
"""


def self_visits(logs: DataFrame) -> DataFrame:
    """Accounts visiting their own page: visits, first and last visit time."""
    own = unique_visits(logs, "user_id", "access_time",
                        where=F.col("user_id").isNotNull() & (F.col("user_id") == F.col("page_id")))
    return own.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.min("access_time").alias("first_time"), F.max("access_time").alias("last_time"))


SELF_VISITS_SQL = """
SELECT user_id, count(DISTINCT access_id) AS visits, min(access_time) AS first_time,
       max(access_time) AS last_time
FROM access_logs WHERE user_id IS NOT NULL AND user_id = page_id GROUP BY user_id
"""


def _recent_visitors(logs: DataFrame, cutoff: int) -> DataFrame:
    """Distinct user ids with a visit strictly after ``cutoff``; the map side removes repeats."""
    return (logs.where((F.col("access_time") > cutoff) & F.col("user_id").isNotNull())
            .select(F.col("user_id").alias("page_id")).distinct())


def users_with_access_after(logs: DataFrame, profiles: DataFrame, cutoff: int = 129600) -> DataFrame:
    """Accounts with at least one visit after ``cutoff`` (strict)."""
    return unique_profiles(profiles, "nickname").join(_recent_visitors(logs, cutoff), "page_id", "left_semi")


USERS_WITH_ACCESS_AFTER_SQL = """
SELECT DISTINCT page_id, nickname FROM profiles
WHERE page_id IN (SELECT user_id FROM access_logs WHERE access_time > 129600)
"""


def inactive_users(logs: DataFrame, profiles: DataFrame, as_of: int = 259200,
                   window: int = 129600) -> DataFrame:
    """Accounts with no visit in (as_of - window, ...], including those that never visited."""
    return unique_profiles(profiles, "nickname").join(
        _recent_visitors(logs, as_of - window), "page_id", "left_anti")


INACTIVE_USERS_SQL = """
SELECT DISTINCT page_id, nickname FROM profiles p WHERE NOT EXISTS
  (SELECT 1 FROM access_logs l WHERE l.user_id = p.page_id AND l.access_time > 259200 - 129600)
"""


# -------------------------------------------------------------- friendships --

def user_degree(associates: DataFrame, profiles: DataFrame) -> DataFrame:
    """Friendship count of every account with a profile and at least one record.

    Both sides end up hash-partitioned on the account id, so the join adds no
    exchange of its own.
    """
    deg = degrees(associates).withColumnRenamed("user_id", "page_id")
    return unique_profiles(profiles, "nickname").join(deg, "page_id").select("page_id", "nickname", "degree")


USER_DEGREE_SQL = DEGREES_SQL + """
SELECT a.page_id, a.nickname, d.degree FROM degrees d
JOIN (SELECT DISTINCT page_id, nickname FROM profiles) a ON a.page_id = d.user_id
"""


def above_average_degree(associates: DataFrame, profiles: DataFrame) -> DataFrame:
    """Accounts whose degree is strictly above the mean degree of all ids with one.

    The mean is a one-row aggregate used as a scalar subquery, not a join.
    """
    deg = degrees(associates)
    mean = deg.agg(F.avg("degree")).scalar()
    above = deg.where(F.col("degree") > mean).withColumnRenamed("user_id", "page_id")
    return unique_profiles(profiles, "nickname").join(above, "page_id").select("page_id", "nickname", "degree")


ABOVE_AVERAGE_DEGREE_SQL = DEGREES_SQL + """
SELECT a.page_id, a.nickname, d.degree FROM degrees d
JOIN (SELECT DISTINCT page_id, nickname FROM profiles) a ON a.page_id = d.user_id
WHERE d.degree > (SELECT avg(degree) FROM degrees)
"""


def never_visited_friends(associates: DataFrame, logs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Accounts that list friends (as id1) but never visited any friend's page (id2)."""
    listers = associates.select(F.col("id1").alias("page_id")).distinct()
    edges = associates.where(F.col("id2").isNotNull()).select("id1", "id2").distinct()
    pairs = (logs.where(F.col("user_id").isNotNull() & F.col("page_id").isNotNull())
             .select(F.col("user_id").alias("id1"), F.col("page_id").alias("id2")).distinct())
    visitors = edges.join(pairs, ["id1", "id2"], "left_semi").select(F.col("id1").alias("page_id")).distinct()
    return (unique_profiles(profiles, "nickname")
            .join(listers, "page_id", "left_semi")
            .join(visitors, "page_id", "left_anti"))


NEVER_VISITED_FRIENDS_SQL = """
SELECT DISTINCT page_id, nickname FROM profiles p
WHERE page_id IN (SELECT id1 FROM associates) AND NOT EXISTS
  (SELECT 1 FROM associates a JOIN access_logs l ON l.user_id = a.id1 AND l.page_id = a.id2
   WHERE a.id1 = p.page_id)
"""


def never_visited_friends_as_written(associates: DataFrame, logs: DataFrame,
                                     profiles: DataFrame) -> DataFrame:
    """Records keyed by assoc_id whose id1 never appears as a visitor.

    An assoc_id is 'accessed' if some record with it has an id1 that appears as
    a visitor.  One row per record of a non-accessed assoc_id that is also a
    page id; rows are not de-duplicated across records.
    """
    records = friendship_records(associates)
    visitors = logs.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("id1")).distinct()
    accessed = records.join(visitors, "id1", "left_semi").select("assoc_id").distinct()
    kept = records.join(accessed, "assoc_id", "left_anti").select(F.col("assoc_id").alias("page_id"))
    return kept.join(unique_profiles(profiles, "nickname"), "page_id").select("page_id", "nickname")


NEVER_VISITED_FRIENDS_AS_WRITTEN_SQL = """
WITH records AS (SELECT DISTINCT assoc_id, id1, id2 FROM associates),
accessed AS (SELECT DISTINCT assoc_id FROM records
             WHERE id1 IN (SELECT user_id FROM access_logs WHERE user_id IS NOT NULL))
SELECT p.page_id, p.nickname FROM records r
JOIN (SELECT DISTINCT page_id, nickname FROM profiles) p ON p.page_id = r.assoc_id
WHERE r.assoc_id NOT IN (SELECT assoc_id FROM accessed)
"""


def friend_visit_counts(associates: DataFrame, logs: DataFrame) -> DataFrame:
    """Per friendship record, visits of each side to the other's page.

    Visits are first reduced to (user, page) pair counts; both directions are
    then looked up with one join by normalising each record into two keyed rows.
    """
    records = friendship_records(associates).where(F.col("id2").isNotNull())
    pair_visits = (unique_visits(logs, "user_id", "page_id",
                                 where=F.col("user_id").isNotNull() & F.col("page_id").isNotNull())
                   .groupBy("user_id", "page_id").agg(F.count(F.lit(1)).alias("n")))
    wanted = records.select(
        "assoc_id", "id1", "id2",
        F.explode(F.array(
            F.struct(F.lit(1).alias("dir"), F.col("id1").alias("user_id"), F.col("id2").alias("page_id")),
            F.struct(F.lit(2).alias("dir"), F.col("id2").alias("user_id"), F.col("id1").alias("page_id")),
        )).alias("w")).select("assoc_id", "id1", "id2", "w.*")
    counted = wanted.join(pair_visits, ["user_id", "page_id"], "left")
    return counted.groupBy("assoc_id", "id1", "id2").agg(
        F.coalesce(F.sum(F.when(F.col("dir") == 1, F.col("n"))), F.lit(0)).cast("long").alias("visits_1_to_2"),
        F.coalesce(F.sum(F.when(F.col("dir") == 2, F.col("n"))), F.lit(0)).cast("long").alias("visits_2_to_1"))


FRIEND_VISIT_COUNTS_SQL = """
WITH records AS (SELECT DISTINCT assoc_id, id1, id2 FROM associates WHERE id2 IS NOT NULL),
pv AS (SELECT user_id, page_id, count(DISTINCT access_id) AS n FROM access_logs
       WHERE user_id IS NOT NULL AND page_id IS NOT NULL GROUP BY 1, 2)
SELECT r.assoc_id, r.id1, r.id2, CAST(coalesce(a.n, 0) AS BIGINT) AS visits_1_to_2,
       CAST(coalesce(b.n, 0) AS BIGINT) AS visits_2_to_1
FROM records r
LEFT JOIN pv a ON a.user_id = r.id1 AND a.page_id = r.id2
LEFT JOIN pv b ON b.user_id = r.id2 AND b.page_id = r.id1
"""


def user_summary(profiles: DataFrame, associates: DataFrame, logs: DataFrame,
                 cutoff: int = 129600) -> DataFrame:
    """One row per account: degree, visits made and received, pages reached, last activity.

    Every side is aggregated on the account id before the joins, so each join
    meets at most one row per account and hot accounts are pre-reduced.
    """
    accounts = unique_profiles(profiles, "nickname", "highest_edu")
    deg = degrees(associates).withColumnRenamed("user_id", "page_id")
    visits = unique_visits(logs, "user_id", "page_id", "access_time")
    made = (visits.where(F.col("user_id").isNotNull())
            .groupBy(F.col("user_id").alias("page_id")).agg(
                F.count(F.lit(1)).alias("visits_made"),
                F.count_distinct("page_id").alias("pages_reached"),
                F.max("access_time").alias("last_access_time")))
    received = (visits.where(F.col("page_id").isNotNull())
                .groupBy("page_id").agg(F.count(F.lit(1)).alias("visits_received")))
    out = accounts.join(deg, "page_id", "left").join(made, "page_id", "left").join(received, "page_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "page_id", "nickname", "highest_edu",
        F.coalesce("degree", zero).alias("degree"),
        F.coalesce("visits_made", zero).alias("visits_made"),
        F.coalesce("pages_reached", zero).alias("pages_reached"),
        F.coalesce("visits_received", zero).alias("visits_received"),
        "last_access_time",
        F.coalesce(F.col("last_access_time") > cutoff, F.lit(False)).alias("active"))


USER_SUMMARY_SQL = DEGREES_SQL + """,
made AS (SELECT user_id, count(DISTINCT access_id) AS n, count(DISTINCT page_id) AS pages,
                max(access_time) AS last_t FROM access_logs WHERE user_id IS NOT NULL GROUP BY user_id),
recv AS (SELECT page_id, count(DISTINCT access_id) AS n FROM access_logs
         WHERE page_id IS NOT NULL GROUP BY page_id)
SELECT a.page_id, a.nickname, a.highest_edu, CAST(coalesce(d.degree, 0) AS BIGINT) AS degree,
       CAST(coalesce(m.n, 0) AS BIGINT) AS visits_made, CAST(coalesce(m.pages, 0) AS BIGINT) AS pages_reached,
       CAST(coalesce(r.n, 0) AS BIGINT) AS visits_received, m.last_t AS last_access_time,
       coalesce(m.last_t > 129600, false) AS active
FROM (SELECT DISTINCT page_id, nickname, highest_edu FROM profiles) a
LEFT JOIN degrees d ON d.user_id = a.page_id
LEFT JOIN made m ON m.user_id = a.page_id
LEFT JOIN recv r ON r.page_id = a.page_id
"""


def reciprocal_friendships(associates: DataFrame) -> DataFrame:
    """Pairs of accounts recorded as friends in both directions, once per pair.

    Records are first counted per directed pair (partial aggregation keeps a
    much-named account cheap), then each pair meets its reverse through an
    equi-join on the swapped key; self-loops are left out.
    """
    directed = (friendship_records(associates)
                .where(F.col("id2").isNotNull() & (F.col("id1") != F.col("id2")))
                .groupBy("id1", "id2").agg(F.count(F.lit(1)).alias("n")))
    reverse = directed.select(F.col("id2").alias("id1"), F.col("id1").alias("id2"), F.col("n").alias("back"))
    return (directed.where(F.col("id1") < F.col("id2")).join(reverse, ["id1", "id2"])
            .select(F.col("id1").alias("user_a"), F.col("id2").alias("user_b"),
                    F.col("n").alias("records_a_to_b"), F.col("back").alias("records_b_to_a")))


RECIPROCAL_FRIENDSHIPS_SQL = """
WITH r AS (SELECT DISTINCT assoc_id, id1, id2 FROM associates WHERE id2 IS NOT NULL AND id1 <> id2),
d AS (SELECT id1, id2, count(*) AS n FROM r GROUP BY id1, id2)
SELECT a.id1 AS user_a, a.id2 AS user_b, a.n AS records_a_to_b, b.n AS records_b_to_a
FROM d a JOIN d b ON a.id1 = b.id2 AND a.id2 = b.id1
WHERE a.id1 < a.id2
"""


# -------------------------------------------------------------- data checks --

def orphan_references(profiles: DataFrame, associates: DataFrame, logs: DataFrame) -> DataFrame:
    """Per referring column: rows and ids pointing at no profile, and null rows.

    The four columns are unpivoted into (column_name, value) and pre-aggregated
    to one row per value before the single lookup against the profile ids, so a
    page or account referenced by millions of rows costs one joined row.
    """
    assoc_rows = associates.distinct()
    visit_rows = unique_visits(logs, "user_id", "page_id")

    def unpivot(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(f"{table}.{c}").alias("column_name"), F.col(c).alias("value"))
            for c in cols])).alias("r")).select("r.*")

    refs = (unpivot(assoc_rows, "associates", ["id1", "id2"])
            .unionByName(unpivot(visit_rows, "access_logs", ["user_id", "page_id"]))
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    known = profiles.select(F.col("page_id").alias("value"), F.lit(True).alias("known")).distinct()
    looked_up = refs.join(known, "value", "left")
    orphan = F.col("value").isNotNull() & F.col("known").isNull()
    found = looked_up.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count(F.when(orphan, F.lit(1))).alias("orphan_ids"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_rows"))
    names = profiles.sparkSession.createDataFrame(
        [("associates.id1",), ("associates.id2",), ("access_logs.user_id",), ("access_logs.page_id",)],
        "column_name STRING")
    zero = F.lit(0).cast("long")
    return names.join(found, "column_name", "left").select(
        "column_name", F.coalesce("orphan_rows", zero).alias("orphan_rows"),
        F.coalesce("orphan_ids", zero).alias("orphan_ids"), F.coalesce("null_rows", zero).alias("null_rows"))


ORPHAN_REFERENCES_SQL = """
WITH a AS (SELECT DISTINCT * FROM associates),
l AS (SELECT DISTINCT * FROM access_logs),
refs AS (
  SELECT 'associates.id1' AS column_name, id1 AS value FROM a
  UNION ALL SELECT 'associates.id2', id2 FROM a
  UNION ALL SELECT 'access_logs.user_id', user_id FROM l
  UNION ALL SELECT 'access_logs.page_id', page_id FROM l),
ids AS (SELECT DISTINCT page_id FROM profiles)
SELECT column_name,
  CAST(count(*) FILTER (WHERE value IS NOT NULL AND value NOT IN (SELECT page_id FROM ids)) AS BIGINT) AS orphan_rows,
  CAST(count(DISTINCT value) FILTER (WHERE value IS NOT NULL AND value NOT IN (SELECT page_id FROM ids)) AS BIGINT)
    AS orphan_ids,
  CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS null_rows
FROM refs GROUP BY column_name
"""


# ------------------------------------------------------------------ runners --
# Each runner reads the tables stored under ``base_dir`` and runs one query.
# Runners whose result is a report file also write it, under the job folder.

def _tables(spark, base_dir, *names):
    from amity.workspace import read_table
    return [read_table(spark, base_dir, n) for n in names]


def _saved(spark, base_dir, job, df):
    from amity.workspace import job_dir, save_result
    return save_result(df, job_dir(spark, job, base_dir=base_dir) + "/result")


def run_education_counts(spark, base_dir):
    from amity.sources.schemas import PROFILES
    profiles = spark.read.schema(PROFILES).parquet(f"{base_dir.rstrip('/')}/profiles.parquet")
    return _saved(spark, base_dir, "education_counts", education_counts(profiles))


def run_top_pages(spark, base_dir):
    logs, profiles = _tables(spark, base_dir, "access_logs", "profiles")
    return _saved(spark, base_dir, "top_pages", top_pages(logs, profiles))


def run_top_pages_as_written(spark, base_dir):
    logs, profiles = _tables(spark, base_dir, "access_logs", "profiles")
    return top_pages_as_written(logs, profiles)


def run_profiles_by_education(spark, base_dir):
    (profiles,) = _tables(spark, base_dir, "profiles")
    return _saved(spark, base_dir, "profiles_by_education", profiles_by_education(profiles))


def run_user_degree(spark, base_dir):
    associates, profiles = _tables(spark, base_dir, "associates", "profiles")
    return _saved(spark, base_dir, "user_degree", user_degree(associates, profiles))


def run_user_activity(spark, base_dir):
    (logs,) = _tables(spark, base_dir, "access_logs")
    return _saved(spark, base_dir, "user_activity", user_activity(logs))


def run_above_average_degree(spark, base_dir):
    associates, profiles = _tables(spark, base_dir, "associates", "profiles")
    return _saved(spark, base_dir, "above_average_degree", above_average_degree(associates, profiles))


def run_users_with_access_after(spark, base_dir):
    logs, profiles = _tables(spark, base_dir, "access_logs", "profiles")
    return _saved(spark, base_dir, "users_with_access_after", users_with_access_after(logs, profiles))


def run_inactive_users(spark, base_dir):
    logs, profiles = _tables(spark, base_dir, "access_logs", "profiles")
    return _saved(spark, base_dir, "inactive_users", inactive_users(logs, profiles))


def run_never_visited_friends(spark, base_dir):
    associates, logs, profiles = _tables(spark, base_dir, "associates", "access_logs", "profiles")
    return _saved(spark, base_dir, "never_visited_friends", never_visited_friends(associates, logs, profiles))


def run_never_visited_friends_as_written(spark, base_dir):
    associates, logs, profiles = _tables(spark, base_dir, "associates", "access_logs", "profiles")
    return never_visited_friends_as_written(associates, logs, profiles)


def run_page_visit_counts(spark, base_dir):
    logs, profiles = _tables(spark, base_dir, "access_logs", "profiles")
    return page_visit_counts(logs, profiles)


def run_degree_by_education(spark, base_dir):
    profiles, associates = _tables(spark, base_dir, "profiles", "associates")
    return degree_by_education(profiles, associates)


def run_user_summary(spark, base_dir):
    profiles, associates, logs = _tables(spark, base_dir, "profiles", "associates", "access_logs")
    return user_summary(profiles, associates, logs)


def run_friend_visit_counts(spark, base_dir):
    associates, logs = _tables(spark, base_dir, "associates", "access_logs")
    return friend_visit_counts(associates, logs)


def run_self_visits(spark, base_dir):
    (logs,) = _tables(spark, base_dir, "access_logs")
    return self_visits(logs)


def run_orphan_references(spark, base_dir):
    profiles, associates, logs = _tables(spark, base_dir, "profiles", "associates", "access_logs")
    return orphan_references(profiles, associates, logs)


def run_daily_visit_counts(spark, base_dir):
    (logs,) = _tables(spark, base_dir, "access_logs")
    return daily_visit_counts(logs)


def run_access_type_counts(spark, base_dir):
    (logs,) = _tables(spark, base_dir, "access_logs")
    return access_type_counts(logs)


def run_reciprocal_friendships(spark, base_dir):
    (associates,) = _tables(spark, base_dir, "associates")
    return reciprocal_friendships(associates)
