"""Document fingerprints from spot signatures.

A spot is a very common word, and its signature is the chain of the next content
words after it.  Such chains mark running prose and change only where the prose
does, so the set of a document's signatures is its fingerprint, and the Jaccard
similarity of two sets is the documents' likeness.

The common words are counted in the documents themselves, so any language will do.
Long stretches without a spot, and texts that have none at all, have a signature for
every word, so a text in a rare language is compared as well.  In scripts that put no
spaces between words, every character counts as a word.  A document without any word,
null and empty text included, has one signature that stands for its whole text.
Equal texts have equal fingerprints.

Similar documents are found without comparing all pairs.  Two sets can only reach the
wanted similarity if their lengths are close and they share one of their few rarest
signatures, so sets meet in buckets of one length range and one such signature.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from amity.llm.common import checkpointed, small_side, text_or_empty
from amity.llm.components import connected_components
from amity.workspace import read_table

#: At most so many of the most frequent words are spots, and together at most this share of all running words.
SPOTS = 100
SHARE = 0.4
#: More words than this in a row without a spot have a signature each.
STRETCH = 16
_UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
#: All characters of these scripts lie here.  Looking up a character's script is slow, comparing its number is not.
_MAY_BE_UNSPACED = r"[\u0E00-\u19FF\u2E80-\x{10FFFF}]"
CHAIN = 2
#: The words after a spot among which its chain is looked for.
REACH = 8
#: Neighbouring documents are brought together in at most this many ranges of ids.
RANGES = 10_000
DOCS_PER_RANGE = 500
#: Least Jaccard similarity of near duplicates.
SIMILARITY = 0.8
#: Members of a bucket that all others in it are compared with in one turn.
LEADERS = 8
#: Buckets are compared pair by pair once they hold at most this many open pairs per entry.
OPEN_PAIRS = 1
#: Or once a turn leaves more than this share of the open pairs.
WORTHWHILE = 0.5
_BUCKET = ["signature", "lengths"]
#: Four 64-bit words; a bit tells whether an odd number of signatures falls on it.
_PARITY = {f"parity{w}": f"aggregate(found, 0L, (bits, s) -> IF(shiftright(s, 6) & 3 = {w}, bits ^ shiftleft(1L, s & 63), bits))"
           for w in range(4)}


def _words(text: Column) -> Column:
    spaced = F.when(text.rlike(_MAY_BE_UNSPACED), F.regexp_replace(text, f"({_UNSPACED})", " $1 ")).otherwise(text)
    return F.filter(F.split(F.lower(spaced), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def common_words(docs: DataFrame) -> list[str]:
    """The most frequent words of all documents, without numbers."""
    counts = checkpointed(docs.select(F.explode(_words(text_or_empty())).alias("word")).groupBy("word")
                          .agg(F.count("*").alias("n")).where(~F.col("word").rlike(r"\p{N}")))
    most = SHARE * (counts.agg(F.sum("n")).first()[0] or 0)
    top = counts.orderBy(F.desc("n"), "word").limit(SPOTS).collect()
    return [r["word"] for r, total in zip(top, accumulate(r["n"] for r in top)) if total <= most]


def signatures(text: Column, spots: list[str]) -> Column:
    """The sorted set of a text's spot signatures, as 32-bit numbers."""
    def named(value: Column, use: Callable[[Column], Column]) -> Column:
        # a one-element array names a value once, so that it is not computed again for each use
        return F.flatten(F.transform(F.array(value), use))

    def starts(bounds: Column) -> Column:
        """The places of the spots, and all places in long stretches between them."""
        def stretch(j: Column) -> Column:
            low, high = F.get(bounds, j - 1) + 1, F.get(bounds, j) - 1
            return F.when((high >= low) & ((high - low >= STRETCH) | (F.size(bounds) == 2)),
                          F.sequence(low, high)).otherwise(F.array().cast("array<int>"))

        return F.concat(F.slice(bounds, 2, F.size(bounds) - 2),
                        F.flatten(F.transform(F.sequence(F.lit(1), F.size(bounds) - 1), stretch)))

    def chains(all_words: Column) -> Column:
        at = F.filter(F.transform(all_words, lambda w, i: F.when(w.isin(spots), i)), lambda i: i.isNotNull())
        bounds = F.concat(F.array(F.lit(-1)), at, F.array(F.size(all_words)))
        return F.transform(named(bounds, starts), lambda i: F.hash(F.element_at(all_words, i + 1), F.slice(F.filter(
            F.slice(all_words, i + 2, REACH), lambda w: ~w.isin(spots)), 1, CHAIN)))

    found = F.array_sort(F.array_distinct(named(_words(text), chains)))
    return F.when(F.size(found) > 0, found).otherwise(F.array(F.hash(text)))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def fingerprint_text(found: Column) -> Column:
    """A signature set as text: eight hexadecimal digits per signature."""
    return F.array_join(F.transform(found, lambda s: F.lpad(F.hex(s.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def with_next(docs: DataFrame, spots: list[str] | None = None) -> DataFrame:
    """``doc_id``, ``text``, ``found`` and the ``next_`` document's text and signatures.

    Documents follow each other by falling ``doc_id``; after the last comes the
    first.  Ids are cut into ranges, and each range also gets a copy of the document
    that follows its last one, so that no range is large and none needs another.
    Unless ``spots`` are given, they are the documents' common words.
    """
    spots = common_words(docs) if spots is None else spots
    rows = docs.select("doc_id", text_or_empty().alias("text"))
    count, low, high = rows.agg(F.count("*"), F.min("doc_id"), F.max("doc_id")).first()
    ranges = max(1, min(count // DOCS_PER_RANGE, RANGES))
    width = ((high or 0) - (low or 0)) // ranges + 1
    place = F.expr(f"({high or 0} - doc_id) div {width}")
    order = Window.orderBy("range")
    first = rows.groupBy(place.alias("range")).agg(F.max("doc_id").alias("top"))
    follows = first.select("range", F.coalesce(F.lead("top").over(order), F.lit(high)).alias("doc_id"))
    copies = (rows.join(F.broadcast(follows), "doc_id").dropDuplicates(["range"])
              .select("doc_id", "text", "range", F.lit(True).alias("copy")))
    together = (rows.withColumn("range", place).withColumn("copy", F.lit(False)).unionByName(copies)
                .repartition("range").withColumn("found", signatures(F.col("text"), spots)))
    falling = Window.partitionBy("range").orderBy("copy", F.desc("doc_id"))
    return (together.withColumn("next_text", F.lead("text").over(falling))
            .withColumn("next_found", F.lead("found").over(falling)).where("NOT copy"))


def _bucketed(sets: DataFrame, least: float) -> DataFrame:
    """``id``, ``size``, ``private`` (number of signatures no other set has) and the bucket, for every bucket that a set belongs to.

    Sets of similar lengths lie in one length range or in two neighbouring ones, so
    each set is also a guest in the range above its own.  Signatures that no other set
    has are the rarest of all, and need no bucket.
    """
    every = sets.select("id", F.size("found").alias("size"), F.explode("found").alias("signature"))
    shared = small_side(checkpointed(every.groupBy("signature").agg(F.count("*").alias("n")).where("n > 1")))
    rarest_first = (every.join(shared, "signature").groupBy("id", "size")
                    .agg(F.array_sort(F.collect_list(F.struct("n", "signature"))).alias("ordered"))
                    .withColumn("private", F.col("size") - F.size("ordered")))
    enough = (F.col("size") - F.ceil(F.col("size") * least - 1e-9) + 1 - F.col("private")).cast("int")
    lengths = F.floor(F.log("size") / -F.log(F.lit(least)) + 1e-9)
    return (rarest_first.where(enough > 0)
            .select("id", "size", "private", lengths.alias("own"), F.explode(F.slice("ordered", 1, enough)).alias("o"))
            .select("id", "size", "private", "o.signature", "own", F.explode(F.array(F.lit(0), F.lit(1))).alias("guest"))
            .withColumn("lengths", F.col("own") + F.col("guest")).drop("own"))


def _similar(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose signature sets reach the similarity ``least``."""
    pairs = checkpointed(pairs.distinct())
    ends = small_side(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    wanted = sets.select("id", "found").join(ends, "id", "left_semi")
    return (pairs.join(wanted.select(F.col("id").alias("a"), F.col("found").alias("found_a")), "a")
            .join(wanted.select(F.col("id").alias("b"), F.col("found").alias("found_b")), "b")
            .where(likeness(F.col("found_a"), F.col("found_b")) >= least).select("a", "b"))


def _may_be_similar(least: float) -> Column:
    """False only for a set and an ``other_`` one that cannot reach the similarity ``least``, or are linked already."""
    both = F.col("size") + F.col("other_size")
    # two sets share at most what either has beside its private signatures
    most = F.least(F.col("size") - F.col("private"), F.col("other_size") - F.col("other_private"))
    # each bit in which the parities differ stands for a signature that only one of the two has
    differing = sum((F.bit_count(F.col(p).bitwiseXOR(F.col(f"other_{p}"))) for p in _PARITY), F.lit(0))
    return ((F.col("component") != F.col("other_component")) & (most * (1 + least) >= both * least - 1e-6)
            & (differing * (1 + least) <= both * (1 - least) + 1e-6))


def _linked_sets(sets: DataFrame, least: float) -> DataFrame:
    """``node`` and ``component`` of all sets that similar sets link to others.

    At first each bucket's members are compared with a few of them only, other ones
    each time.  This joins large groups of near copies at little cost.  Then
    members of a bucket that are still apart are compared pair by pair, so no link
    between two groups is missed.
    """
    members = checkpointed(_bucketed(sets, least))
    shared = members.groupBy(*_BUCKET).agg(F.count("*").alias("n"), F.min("guest").alias("g")).where("n > 1 AND g = 0")
    members = members.join(shared.select(*_BUCKET), _BUCKET, "left_semi")
    members = checkpointed(members.join(sets.select("id", *[F.expr(e).alias(p) for p, e in _PARITY.items()]), "id"))
    entries, before, turn = members.count(), None, 0
    links = sets.sparkSession.createDataFrame([], "a long, b long")
    placed = members.withColumn("component", F.col("id"))
    compared = ["id", "size", "private", "guest", "component", *_PARITY]
    while True:
        parts = placed.groupBy(*_BUCKET, "component").agg(F.count("*").cast("double").alias("n"))
        mixed = checkpointed(parts.groupBy(*_BUCKET).agg(
            ((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("open")).where("open > 0"))
        apart = placed.join(mixed.select(*_BUCKET), _BUCKET, "left_semi")
        left = mixed.agg(F.sum("open")).first()[0] or 0
        last = left <= OPEN_PAIRS * entries or (before is not None and left > before * WORTHWHILE)
        if last:
            others = apart.select(*_BUCKET, *[F.col(c).alias(f"other_{c}") for c in compared])
            wanted = (F.col("id") < F.col("other_id")) & (F.col("guest") + F.col("other_guest") < 2)
        else:
            # the original of many copies has few signatures of its own, and is nearer to them than they are to each other
            chance = F.xxhash64(F.lit(turn), "id", "signature")
            central = F.col("private") / F.col("size") if turn == 0 else chance
            others = (apart.groupBy(*_BUCKET, F.pmod(chance, F.lit(LEADERS)).alias("seat"))
                      .agg(F.min_by(F.struct(*compared), F.struct(central, "id")).alias("o"))
                      .select(*_BUCKET, *[F.col(f"o.{c}").alias(f"other_{c}") for c in compared]))
            wanted = F.lit(True)
        pairs = (apart.join(others, _BUCKET).where(wanted & _may_be_similar(least))
                 .select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")))
        links = checkpointed(links.unionByName(_similar(pairs, sets, least)))
        linked = connected_components(links)
        if last:
            return linked
        placed = checkpointed(members.join(small_side(linked.withColumnRenamed("node", "id")), "id", "left")
                              .withColumn("component", F.coalesce("component", "id")))
        before, turn = left, turn + 1


def near_duplicates(fingerprints: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``fingerprints`` with ``component_id``, the smallest ``doc_id`` that a chain of similar documents reaches.

    The signature sets are in column ``found``.  Documents with equal sets count as one in the search.
    """
    marks = {"_h1": F.xxhash64("found"), "_h2": F.xxhash64(F.lit(1), "found"), "_row": F.monotonically_increasing_id()}
    rows = checkpointed(fingerprints.drop("component_id").withColumns(marks))
    classes = checkpointed(rows.groupBy("_h1", "_h2").agg(
        F.min("_row").alias("id"), F.min("doc_id").alias("first"), F.count("*").alias("n")))
    sets = rows.select(F.col("_row").alias("id"), "found").join(small_side(classes.select("id")), "id")
    grouped = classes.join(_linked_sets(sets, least).withColumnRenamed("node", "id"), "id", "left")
    lowest = grouped.where("component IS NOT NULL").groupBy("component").agg(F.min("first").alias("lowest"))
    labels = small_side(checkpointed(grouped.join(lowest, "component", "left").where("n > 1 OR lowest IS NOT NULL")
                                     .select("_h1", "_h2", F.coalesce("lowest", "first").alias("component_id"))))
    return (rows.join(labels, ["_h1", "_h2"], "left").drop(*marks)
            .withColumn("component_id", F.coalesce("component_id", "doc_id")))


def run_document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    The edited copy ends with the start of the next document in place of its own
    last third.  ``component_id`` is the smallest id among a document's near duplicates.
    """
    docs = read_table(spark, folder, "documents")
    spots = common_words(docs)
    rows = with_next(docs, spots)
    third = F.expr("n_chars div 3").cast("int")
    edited = (rows.withColumn("n_chars", F.length("text").cast("long"))
              .withColumn("edited", F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - third),
                                             F.substring("next_text", F.lit(1), third)))
              .withColumn("edited_found", signatures(F.col("edited"), spots)))
    compared = edited.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "found", "edited_found",
        likeness(F.col("found"), F.col("edited_found")).alias("near_edited"),
        likeness(F.col("found"), F.col("next_found")).alias("near_next"))
    return near_duplicates(compared).select(
        "doc_id", "n_chars", "edited_sha256", fingerprint_text(F.col("found")).alias("fingerprint"),
        fingerprint_text(F.col("edited_found")).alias("edited_fingerprint"), "near_edited", "near_next", "component_id")
