"""Mix sources to target word shares by entropy balancing.

Every source gets a share of the corpus's words.  Among all document rates
between 0 and ``max_copies`` that reach the shares, entropy balancing takes
those closest to 1 in relative entropy.  They have the form
``min(max_copies, exp(lambda * size))`` with one multiplier per source, the root
of the convex dual's gradient.  Newton steps, kept inside a bracket, find the
multipliers; each step is one aggregation over the distinct document sizes.
Rates are then rounded to whole copies so that a source's total stays near its
target.

Documents without text have size 0 and are taken zero times; a null source is a
source of its own, after all others.  Repeated rows are decided alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from amity.functions.hashing import unit_hash
from amity.llm.common import WORD, checkpointed, set_aside, text_or_empty
from amity.workspace import read_table

#: Rounding tries this many offsets per source and keeps the best.
PHASES = 32
#: Documents of one size and source are ranked in slices of about this many.
RANK_SLICE = 20_000


def source_targets(sizes: DataFrame, weights: Sequence[float], max_copies: int) -> DataFrame:
    """Each source's target: the whole size shared by weight, at most ``max_copies`` times its own.

    ``sizes`` has one row per source with ``source`` and ``source_size``.  Weights
    repeat over the sources in code-point order.  With sources ordered by the
    share at which they saturate, the saturated ones come first, so the level of
    all others follows from running sums.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("level", "source_id")
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          F.col("source_id") % len(weights) + 1)
    rows = (sizes.withColumn("source_id", F.row_number().over(by_name) - 1)
            .withColumn("weight", weight)
            .withColumn("ceiling", F.col("source_size") * float(max_copies))
            .withColumn("level", F.col("ceiling") / F.col("weight"))
            .withColumn("rest", F.sum("source_size").over(everything)
                        - F.sum("ceiling").over(by_level.rowsBetween(Window.unboundedPreceding, 0))
                        + F.col("ceiling"))
            .withColumn("share", F.col("rest") / F.sum("weight").over(
                by_level.rowsBetween(0, Window.unboundedFollowing))))
    level = F.min_by(F.when(F.col("level") > F.col("share"), F.col("share")),
                     F.when(F.col("level") > F.col("share"), F.col("level"))).over(everything)
    return rows.select("source_id", "source", "source_size", F.when(
        F.col("level") <= F.coalesce(level, F.lit(float("inf"))), F.col("ceiling"))
        .otherwise(level * F.col("weight")).alias("target"))


def _rates(multiplier, scale, size, max_copies: int):
    return F.when(size == 0, 0.0).otherwise(
        F.exp(F.least(multiplier * size / scale, F.log(F.lit(float(max_copies))))))


def _balance(sizes: DataFrame, targets: DataFrame, max_copies: int, tolerance: float) -> DataFrame:
    """One multiplier per source such that its expected words meet its target."""
    top = F.log(F.lit(float(max_copies)))
    state = checkpointed(
        sizes.groupBy("source_id").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("scale"))
        .join(targets.where("source_size > 0"), "source_id")
        .select("source_id", "target", "scale", F.lit(0.0).alias("multiplier"),
                (F.col("scale") * F.log(F.least(F.lit(1.0), F.col("target") / F.col("source_size")))).alias("low"),
                (F.col("scale") * top).alias("high"),
                # a saturated source takes every document as often as allowed
                (F.col("target") >= F.col("source_size") * max_copies * (1 - 1e-12)).alias("done"))
        .withColumn("multiplier", F.when(F.col("done"), F.col("high")).otherwise(F.col("multiplier"))))
    while not state.where("NOT done").isEmpty():
        rate = _rates(F.col("multiplier"), F.col("scale"), F.col("size"), max_copies)
        words = F.col("n") * F.col("size") * rate
        below_ceiling = F.col("multiplier") * F.col("size") / F.col("scale") < top
        slope = F.when(below_ceiling, words * F.col("size") / F.col("scale")).otherwise(0.0)
        step = (sizes.join(state, "source_id").groupBy("source_id")
                .agg(F.sum(words).alias("words"), F.sum(slope).alias("slope")))
        error = F.col("words") - F.col("target")
        low = F.when(error < 0, F.col("multiplier")).otherwise(F.col("low"))
        high = F.when(error > 0, F.col("multiplier")).otherwise(F.col("high"))
        # the logarithm of the words is closer to a line than the words are
        newton = F.col("multiplier") - (F.log(F.col("words") / F.col("target"))
                                        * F.col("words") / F.nullif(F.col("slope"), F.lit(0.0)))
        done = F.col("done") | (F.abs(error) <= tolerance * F.col("target")) | (high - low <= 1e-12 * F.abs(high))
        state = checkpointed(
            state.join(step, "source_id")
            .select("source_id", "target", "scale", low.alias("low"), high.alias("high"), done.alias("done"),
                    F.when(done, F.col("multiplier"))
                    .when((newton > low) & (newton < high), newton)
                    .otherwise((low + high) / 2).alias("multiplier")))
    return state


def _whole_copies(sizes: DataFrame, rates: DataFrame, max_copies: int) -> DataFrame:
    """Copies that all documents of one source and size get together.

    Sizes are taken from large to small and the running number of expected copies
    is rounded, so errors cancel from size to size; a source's total is off by at
    most half its largest document.  The best of several rounding offsets is kept.
    """
    falling = Window.partitionBy("source_id").orderBy(F.desc("size"))
    expected = F.col("n") * _rates(F.col("multiplier"), F.col("scale"), F.col("size"), max_copies)
    running = (sizes.join(rates, "source_id").withColumn("expected", expected)
               .withColumn("upto", F.round(F.sum("expected").over(falling), 9))
               .withColumn("before", F.coalesce(F.lag("upto").over(falling), F.lit(0.0))))

    def copies(phase):
        return (F.floor(F.col("upto") + phase) - F.floor(F.col("before") + phase)).cast("long")

    phases = [i / PHASES for i in range(PHASES)]
    errors = running.groupBy("source_id").agg(*[
        F.abs(F.sum(F.col("size") * copies(F.lit(p))) - F.first("target")).alias(f"e{i}")
        for i, p in enumerate(phases)])
    best = errors.select("source_id", F.array_min(F.array(*[
        F.struct(F.col(f"e{i}").alias("error"), F.lit(p).alias("phase")) for i, p in enumerate(phases)]))
        .getField("phase").alias("phase"))
    return running.join(best, "source_id").select("source_id", "size", "n", copies(F.col("phase")).alias("copies"))


def _thresholds(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Which documents of a size get the copies that do not divide evenly: those with a low hash.

    The hash range is cut into slices so that many documents of one size are never
    ranked together.
    """
    plan = plan.select("source_id", "size", F.expr("copies div n").alias("base"),
                       (F.col("copies") % F.col("n")).alias("extra"),
                       F.ceil(F.col("n") / RANK_SLICE).alias("slices"))
    group = ["source_id", "size"]
    sliced = (docs.join(plan.where("extra > 0"), group)
              .withColumn("slice", F.floor(F.col("luck") * F.col("slices"))))
    before = Window.partitionBy(*group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sliced.groupBy(*group, "slice").count()
               .select(*group, "slice", "count", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("ahead")))
    last = (sliced.join(offsets, [*group, "slice"])
            .where("extra > ahead AND extra <= ahead + count")
            .withColumn("place", F.col("ahead") + F.row_number().over(
                Window.partitionBy(*group, "slice").orderBy("luck")))
            .where("place = extra").select(*group, F.col("luck").alias("limit")))
    return plan.join(last, group, "left").select(*group, "base", "limit")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_copies: int = 3,
                tolerance: float = 1e-4) -> DataFrame:
    """``docs`` with ``_mix``: a struct of size, source_size, target and copies.

    A column that already has this name is replaced.
    """
    docs = docs.drop("_mix")
    own, restored = set_aside(docs, "doc_id", "source", "text")
    sized = own.withColumn("_size", F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long"))
    facts = checkpointed(sized.select("source", F.col("_size").alias("size"),
                                      unit_hash("doc_id").alias("luck")))
    counts = facts.groupBy("source", "size").agg(F.count("*").alias("n"))
    targets = checkpointed(source_targets(
        counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")),
        weights, max_copies))
    names = targets.select("source_id", F.col("source").alias("name"))
    same = F.col("source").eqNullSafe(F.col("name"))
    sizes = checkpointed(counts.join(names, same).select("source_id", "size", "n"))
    plan = checkpointed(_whole_copies(sizes, _balance(sizes, targets, max_copies, tolerance), max_copies))
    limits = checkpointed(
        _thresholds(facts.join(names, same).select("source_id", "size", "luck"), plan)
        .join(targets, "source_id"))
    chosen = limits.select(F.col("source").alias("_source"), F.col("size").alias("_n"), F.struct(
        "size", "source_size", "target", "base", "limit").alias("_mix"))
    extra = (unit_hash("doc_id") <= F.col("_mix.limit")).cast("long")
    empty = targets.where("source_size = 0").select(
        F.col("source").alias("_source"), F.lit(0).cast("long").alias("_n"),
        F.struct(F.lit(0).cast("long").alias("size"), "source_size", "target",
                 F.lit(0).cast("long").alias("base"), F.lit(None).cast("double").alias("limit")).alias("_mix"))
    return (sized.join(chosen.unionByName(empty),
                       F.col("source").eqNullSafe(F.col("_source")) & (F.col("_size") == F.col("_n")))
            .withColumn("_mix", F.struct("_mix.size", "_mix.source_size", "_mix.target",
                                         (F.col("_mix.base") + F.coalesce(extra, F.lit(0))).alias("copies")))
            .select(*restored, "_mix"))


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often the mix takes every document, with its source's size and target."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "_mix.size", "_mix.source_size", "_mix.target",
                                    (F.col("_mix.size") * F.col("_mix.copies")).alias("taken"), "_mix.copies")
