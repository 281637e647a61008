"""Remove repeated and nearly repeated lines from documents, keeping the earliest.

Lines are ordered by document id and position.  A line goes when an earlier one
has the same text, or when an earlier one differs by at most one word added, dropped or
replaced and both have at least ``min_words`` words.

Near lines are found in their deletion neighbourhoods: each line is listed under
the hash of its words with any one of them left out, and lines that share such a
variant are compared word by word with the earliest partner there.  One edit leaves
the front or the back of a line whole, so only lines that share an end with another
one are listed at all.

Blank lines stay.  Null text counts as no line and stays null.  Rows that repeat a
document id keep or lose the same lines where their texts are equal.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.llm.common import checkpointed, set_aside, small_side
from amity.workspace import read_table

MIN_WORDS = 10
#: More than the lines of any text.
_LINES = Decimal(10**10)
_ID = ["h1", "h2"]
#: Hashes of equally many words from a line's front and back, at most half of it.  The number moves in
#: steps of four; where a line with a word less has another number, that one is used as well.
_ENDS = {"front": "xxhash64(0, substring_index(line, ' ', 4 * (n_words div 8)))",
         "back": "xxhash64(1, substring_index(line, ' ', -4 * (n_words div 8)))",
         "front_less": "IF(n_words % 8 = 0, xxhash64(0, substring_index(line, ' ', n_words div 2 - 4)), NULL)",
         "back_less": "IF(n_words % 8 = 0, xxhash64(1, substring_index(line, ' ', 4 - n_words div 2)), NULL)"}


def _place() -> Column:
    """Document and line in one number, which hash aggregation can keep the least of."""
    return (F.col("doc_id").cast("decimal(19,0)") * _LINES + F.col("line_no")).cast("decimal(38,0)")


def _with_lines(use: Callable[[Column], Column]) -> Column:
    """``use`` of the array of all lines of ``text``, which is split once however often they are looked up."""
    return F.get(F.transform(F.array(F.split("text", "\n")), use), F.lit(0))


def one_edit_apart(a: Column, b: Column) -> Column:
    """Whether two word arrays differ by at most one word added, dropped or replaced."""
    def common(x: Column, y: Column) -> Column:
        equal = F.zip_with(x, y, lambda p, q: F.coalesce(p == q, F.lit(False)))
        first = F.array_position(equal, False)
        return F.when(first == 0, F.size(equal)).otherwise(first - 1)

    return common(a, b) + common(F.reverse(a), F.reverse(b)) >= F.greatest(F.size(a), F.size(b)) - 1


def _near_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """``h1``, ``h2`` of distinct lines that have an earlier line one edit away."""
    keys = lines.where("front IS NOT NULL").select(*_ID, "doc_id", "line_no", F.explode(F.array_compact(
        F.array(*_ENDS))).alias("end"))
    shared = keys.groupBy("end").agg(F.min("h1").alias("low"), F.max("h1").alias("high")).where("low != high")
    suspects = keys.join(shared, "end", "left_semi").select(*_ID, "doc_id", "line_no").distinct()
    wanted = small_side(checkpointed(
        suspects.groupBy("doc_id").agg(F.collect_list(F.struct("line_no", *_ID)).alias("wanted"))))
    found = checkpointed(docs.join(wanted, "doc_id").select(
        "doc_id", F.explode(_with_lines(lambda texts: F.transform("wanted", lambda w: F.struct(
            w["line_no"].alias("line_no"), w["h1"].alias("h1"), w["h2"].alias("h2"),
            F.split(F.get(texts, w["line_no"]), " ").alias("words"))))).alias("w"))
        .select("doc_id", "w.*").where(F.xxhash64(F.array_join("words", " ")) == F.col("h1"))
        .dropDuplicates(_ID).withColumn("place", _place()))

    # the hashes' halves are added up apart, so that sums stay exact
    def low(h: Column) -> Column:
        return h.bitwiseAND(0xFFFFFFFF)

    def high(h: Column) -> Column:
        return F.shiftrightunsigned(h, 32)

    # a line is summed up by the hashes of its neighbouring words, so that leaving out one word changes three of them
    zero = F.lit(0).cast("long")
    padded = F.concat(F.array(zero), F.transform("words", lambda w: F.xxhash64(w)), F.array(zero))
    hashed = (found.select("place", padded.alias("p"))
              .withColumn("links", F.zip_with("p", F.slice("p", 2, F.size("p")), lambda x, y: F.xxhash64(x, y)))
              .withColumn("low", F.aggregate("links", zero, lambda total, h: total + low(h)))
              .withColumn("high", F.aggregate("links", zero, lambda total, h: total + high(h)))
              # the last link has no second word
              .withColumn("low", F.col("low") - low(F.element_at("links", -1)))
              .withColumn("high", F.col("high") - high(F.element_at("links", -1))))

    def variants_of(total: Column) -> Column:
        def without(half: Callable[[Column], Column], name: str, i: Column) -> Column:
            bridge = F.xxhash64(F.get("p", i), F.get("p", i + 2))
            return total[name] - half(F.get("links", i)) - half(F.get("links", i + 1)) + half(bridge)

        return F.struct(F.xxhash64(total["low"], total["high"]).alias("all"), F.transform(
            F.sequence(F.lit(0), F.size("p") - 3),
            lambda i: F.xxhash64(without(low, "low", i), without(high, "high", i))).alias("left_out"))

    # an array of one total keeps the optimizer from adding up the whole line again for every word
    hashed = checkpointed(hashed.select("place", F.get(F.transform(
        F.array(F.struct("low", "high")), variants_of), F.lit(0)).alias("v")).select("place", "v.*"))
    # lines with a word replaced share a variant and its gap; gap -1 joins a whole line and those with a word more
    replaced = hashed.select("place", F.lit(False).alias("whole"), F.posexplode("left_out").alias("gap", "variant"))
    added = hashed.select("place", F.explode(F.array_distinct("left_out")).alias("variant")).withColumn(
        "whole", F.lit(False)).unionByName(hashed.select("place", F.col("all").alias("variant"), F.lit(True).alias("whole")))
    variants = replaced.unionByName(added.withColumn("gap", F.lit(-1)))
    earliest = (variants.groupBy("variant", "gap").agg(
        F.min(F.when(~F.col("whole"), F.col("place"))).alias("first_cut"),
        F.min(F.when(F.col("whole"), F.col("place"))).alias("first_whole"), F.count("*").alias("n"))
        .where("n > 1 AND (gap >= 0 OR first_cut != first_whole)").drop("n"))
    partner = F.when(F.col("whole") | (F.col("gap") >= 0), F.col("first_cut")).otherwise(F.col("first_whole"))
    pairs = variants.join(earliest, ["variant", "gap"]).withColumn("first", partner).where("first < place")
    earlier = found.select(F.col("place").alias("first"), F.col("words").alias("earlier"))

    def compared(candidates: DataFrame) -> DataFrame:
        return (candidates.join(found.select("place", *_ID, "words"), "place").join(earlier, "first")
                .withColumn("near", one_edit_apart(F.col("words"), F.col("earlier"))))

    judged = checkpointed(compared(pairs.select("place", "first", "variant", "gap", "whole"))
                          .select("place", *_ID, "variant", "gap", "whole", "near"))
    near = judged.where("near").select(*_ID).distinct()
    # the same neighbours in another order share a variant too; lines that met such a one are compared with all there
    misled = judged.where("NOT near").join(near, _ID, "left_anti").select("place", "variant", "gap", "whole")
    if misled.isEmpty():
        return near
    others = variants.select("variant", "gap", F.col("place").alias("first"), F.col("whole").alias("other_whole"))
    rest = misled.join(others, ["variant", "gap"]).where("first < place AND (gap >= 0 OR whole != other_whole)")
    return near.unionByName(compared(rest.select("place", "first").distinct()).where("near").select(*_ID)).distinct()


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with shortened ``text``, and ``_dropped``, the positions of the lines that went.

    A column that is already called ``_dropped`` is replaced.
    """
    docs, restored = set_aside(docs.drop("_dropped"), "doc_id", "text")
    line = F.col("line")
    words = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1
    lines = (docs.select("doc_id", F.xxhash64("text").alias("version"),
                         F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
             .where(F.trim(line) != "").withColumn("n_words", words))
    lines = checkpointed(lines.select(
        "doc_id", "version", "line_no", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"),
        *[F.when(F.col("n_words") >= min_words, F.expr(e)).alias(name) for name, e in _ENDS.items()]))
    place = _place()
    firsts = checkpointed(lines.groupBy(*_ID).agg(
        F.min(place).alias("first"), F.min("doc_id").alias("doc_id"), F.count("*").alias("n"),
        *[F.min(end).alias(end) for end in _ENDS]))
    line_no = (F.col("first") - F.col("doc_id").cast("decimal(19,0)") * _LINES).cast("int")
    near = _near_lines(docs.select("doc_id", "text"), firsts.withColumn("line_no", line_no))
    judged = (firsts.select(*_ID, "first", "n").join(near.withColumn("near", F.lit(True)), _ID, "left")
              .where("n > 1 OR near"))
    dropped = small_side(checkpointed(
        lines.select("doc_id", "version", "line_no", *_ID).join(judged, _ID)
        .where(F.col("near") | (place > F.col("first")))
        .groupBy("doc_id", "version").agg(F.collect_set("line_no").alias("_dropped"))))
    shorter = _with_lines(lambda all_lines: F.array_join(F.transform(
        F.array_sort(F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("_dropped"))),
        lambda i: F.get(all_lines, i)), "\n"))
    return (docs.withColumn("version", F.xxhash64("text")).join(dropped, ["doc_id", "version"], "left")
            .withColumn("text", F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(shorter))
            .select(*restored, F.coalesce("_dropped", F.array().cast("array<int>")).alias("_dropped")))


def run_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines every document loses as repeated, with a digest of the text it keeps."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", F.size("_dropped").cast("long").alias("n_removed"),
        F.length("text").cast("long").alias("n_chars_kept"), F.sha2("text", 256).alias("kept_sha256"))
