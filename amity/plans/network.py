"""Who matters and who belongs together: jobs over the graph of visits and the graph of friends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from amity.operators.relational import unique_profiles, unique_visits
from amity.workspace import checkpointed, read_table

#: Accounts with more friends than this are compared by what else two of their friends share.
POPULAR = 1000


def page_influence(logs: DataFrame, damping: float = 0.85, tol: float = 1e-5, max_rounds: int = 200) -> DataFrame:
    """(page_id, influence) of every account that visits another one's page or is visited.

    An account passes ``damping`` of its influence on to the pages it visits, in proportion
    to its visits; those that visit nobody pass it on to all alike, as the rest of everyone's
    influence is.  The scores sum to 1.

    Each round joins the scores with the links and adds up what each page receives; sums are
    formed before the shuffle, so a page with a tenth of all visits is no burden.  The rounds end
    when no score changes by more than the share ``tol``.  Scores are stored every round, so
    lineage does not grow and a lost executor costs one round at most.
    """
    other = F.col("user_id").isNotNull() & F.col("page_id").isNotNull() & (F.col("user_id") != F.col("page_id"))
    visits = unique_visits(logs, "user_id", "page_id", where=other).groupBy("user_id", "page_id").agg(
        F.count("*").alias("n"))
    made = visits.groupBy("user_id").agg(F.sum("n").alias("made"))
    links = checkpointed(visits.join(made, "user_id").select(
        "user_id", F.col("page_id").alias("to"), (F.col("n") / F.col("made")).alias("share")))
    accounts = checkpointed(
        links.select(F.col("user_id").alias("page_id"), F.lit(True).alias("visits"))
        .unionByName(links.select(F.col("to").alias("page_id"), F.lit(False).alias("visits")))
        .groupBy("page_id").agg(F.max("visits").alias("visits")))
    n = accounts.count()
    scores = accounts.withColumn("influence", F.lit(1 / max(n, 1)))
    idle = F.sum(F.when(~F.col("visits"), F.col("influence")).otherwise(0.0)).alias("idle")
    held = scores.agg(idle).first()["idle"]
    for _ in range(max_rounds if n else 0):
        received = (links.join(scores.select(F.col("page_id").alias("user_id"), "influence"), "user_id")
                    .groupBy(F.col("to").alias("page_id")).agg(F.sum(F.col("share") * F.col("influence")).alias("received")))
        score = (1 - damping) / n + damping * (F.coalesce("received", F.lit(0.0)) + held / n)
        scores = checkpointed(scores.join(received, "page_id", "left").select(
            "page_id", "visits", F.col("influence").alias("before"), score.alias("influence")))
        state = scores.agg(idle, F.max(F.abs(F.col("influence") / F.col("before") - 1)).alias("change")).first()
        held = state["idle"]
        if state["change"] <= tol:
            break
    return scores.select("page_id", "influence")


def friendships(associates: DataFrame) -> DataFrame:
    """Distinct (a, b) for every two different accounts that are friends, in both directions."""
    known = associates.where(F.col("id1").isNotNull() & F.col("id2").isNotNull() & (F.col("id1") != F.col("id2")))
    both = F.array(F.struct(F.col("id1").alias("a"), F.col("id2").alias("b")),
                   F.struct(F.col("id2").alias("a"), F.col("id1").alias("b")))
    return known.select(F.inline(both)).distinct()


def friend_suggestions(associates: DataFrame, profiles: DataFrame, k: int = 10, least: int = 2,
                       popular: int = POPULAR) -> DataFrame:
    """(page_id, rank, suggested_id, common_friends): the ``k`` non-friends sharing most friends, at least ``least``.

    Both accounts need a profile, the friends they share do not.  Ties go to the smaller id.

    Sharing one very popular friend says little, and pairing all friends of such an account would
    make a row for each pair.  So pairs come from ordinary friends, and from every two popular
    accounts that are both friends of the same people; the popular friends that a pair shares
    are then counted from both accounts' short lists of them.  With ``least`` at 2 or more this
    finds every pair.
    """
    if least < 2:
        raise ValueError("least must be at least 2")
    friends = checkpointed(friendships(associates))
    famous = friends.groupBy("b").agg(F.count("*").alias("n")).where(F.col("n") > popular).select("b")
    owners = unique_profiles(profiles).select(F.col("page_id").alias("a"))
    candidates = friends.join(owners, "a", "left_semi")
    ordinary = candidates.join(famous, "b", "left_anti")
    lists = checkpointed(candidates.join(famous, "b", "left_semi")
                         .groupBy("a").agg(F.array_sort(F.collect_list("b")).alias("famous")))

    ordinary = ordinary.join(lists.select("a", F.lit(True).alias("listed")), "a", "left").fillna(False, ["listed"])

    def paired(rows: DataFrame, key: list[str]) -> DataFrame:
        return rows.join(rows.withColumnsRenamed({"a": "other", "listed": "other_listed"}), key).where("a < other")

    twos = lists.select("a", F.explode("famous").alias("first"), "famous").select(
        "a", "first", F.explode(F.filter("famous", lambda x: x > F.col("first"))).alias("second"))
    # all pairs are shuffled once; most share one friend and drop out here, unless both know popular accounts
    pairs = (paired(ordinary, ["b"]).select("a", "other", F.lit(1).alias("n"),
                                            (F.col("listed") & F.col("other_listed")).alias("listed"))
             .unionByName(paired(twos, ["first", "second"]).select("a", "other", F.lit(0).alias("n"), F.lit(True).alias("listed")))
             .groupBy("a", "other").agg(F.sum("n").alias("n"), F.max("listed").alias("listed"))
             .where((F.col("n") >= least) | F.col("listed")).drop("listed"))
    theirs = lists.select(F.col("a").alias("other"), F.col("famous").alias("others_famous"))
    shared = F.coalesce(F.size(F.array_intersect("famous", "others_famous")), F.lit(0))
    counted = (pairs.join(lists, "a", "left").join(theirs, "other", "left")
               .select("a", "other", (F.col("n") + F.greatest(shared, F.lit(0))).alias("common_friends"))
               .where(F.col("common_friends") >= least)
               .join(friends.withColumnRenamed("b", "other"), ["a", "other"], "left_anti"))
    both = counted.select("common_friends", F.inline(F.array(
        F.struct(F.col("a").alias("page_id"), F.col("other").alias("suggested_id")),
        F.struct(F.col("other").alias("page_id"), F.col("a").alias("suggested_id")))))
    best = Window.partitionBy("page_id").orderBy(F.desc("common_friends"), "suggested_id")
    return (both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("page_id", "rank", "suggested_id", "common_friends"))


def run_page_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Influence of every account, from who visits whom."""
    return page_influence(read_table(spark, base_dir, "access_logs"))


def run_friend_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to ten people that each account may know."""
    return friend_suggestions(read_table(spark, base_dir, "associates"), read_table(spark, base_dir, "profiles"))


# The same suggestions in plain SQL over the tables registered under their names.
FRIEND_SUGGESTIONS_SQL = """
WITH f AS (SELECT id1 AS a, id2 AS b FROM associates WHERE id1 <> id2
           UNION SELECT id2, id1 FROM associates WHERE id1 <> id2),
p AS (SELECT DISTINCT page_id FROM profiles),
c AS (SELECT x.a AS page_id, y.a AS suggested_id, count(*) AS common_friends
      FROM f x JOIN f y ON x.b = y.b AND x.a <> y.a
      WHERE x.a IN (SELECT page_id FROM p) AND y.a IN (SELECT page_id FROM p)
      GROUP BY 1, 2 HAVING count(*) >= 2),
r AS (SELECT c.*, row_number() OVER (PARTITION BY page_id ORDER BY common_friends DESC, suggested_id) AS rank
      FROM c ANTI JOIN f ON c.page_id = f.a AND c.suggested_id = f.b)
SELECT page_id, CAST(rank AS INTEGER) AS rank, suggested_id, common_friends FROM r WHERE rank <= 10
"""
