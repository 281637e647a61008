"""Near-duplicate documents by SimHash with covering locality-sensitive hashing.

A document's fingerprint is the bitwise majority of its shingles' hashes.  Two
documents are linked when their fingerprints differ in at most ``radius`` bits.

Each of the 64 bit positions gets a non-zero vector of ``radius + 1`` bits, and each
non-zero vector ``v`` a mask of the positions whose vector has an odd number of
ones in common with ``v``.  Any ``radius`` positions leave some mask untouched, so
every pair within the radius agrees on all bits of at least one mask: the search
misses no pair.

Documents without a word, or with null text, have fingerprint zero and are linked
like any other; equal texts always share a fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.llm.common import checkpointed
from amity.llm.components import connected_components
from amity.workspace import read_table

#: Buckets up to this many fingerprints are compared inside one task; larger ones by shared neighbours.
BUCKET = 4096
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit fingerprint of one text, as a signed number."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), 42) for i in range(count)),
                         dtype=np.uint64, count=count)
    octets = hashes.astype("<u8").view(np.uint8).reshape(count, 8)
    ones = np.concatenate([np.bincount(octets[:, k], minlength=256) @ _BITS for k in range(8)])
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every row."""
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "fingerprint": [fingerprint(t, shingle) for t in batch["text"]]})

    return docs.select("doc_id", "text").mapInPandas(compute, "doc_id long, fingerprint long")


def covering_masks(radius: int) -> list[int]:
    """Masks, as signed numbers, of which any ``radius`` bit positions leave at least one untouched."""
    count = (1 << (radius + 1)) - 1
    masks = [sum(1 << i for i in range(64) if ((i % count + 1) & v).bit_count() % 2) for v in range(1, count + 1)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _bucket_links(members: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that join every group of a bucket: from a group's first fingerprint to each other."""
    left = np.sort(members.astype(np.int64)).view(np.uint64)
    while len(left) > 1:
        seed, left = left[0], left[1:]
        frontier = np.array([seed])
        while len(frontier) and len(left):
            near = np.zeros(len(left), dtype=bool)
            for one in frontier:
                near |= np.bitwise_count(left ^ one) <= radius
            frontier, left = left[near], left[~near]
            for other in frontier.view(np.int64):
                yield int(seed.view(np.int64)), int(other)


def _neighbour_links(members: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Links inside large buckets, through points that lie between two fingerprints.

    Members differ only outside their mask.  Two of them are within the radius if
    and only if some point is within half the radius (rounded down) of one and the
    rest of it of the other, so each member is listed under the points around it,
    and at each point all are linked to one of the closer ones.
    """
    near, far = radius // 2, radius - radius // 2

    def flips(mask: int) -> tuple[list[int], list[int]]:
        free = [i for i in range(64) if not (mask >> i) & 1]
        signed = [[(v := sum(1 << i for i in c)) - (1 << 64) * (v >> 63) for c in combinations(free, k)]
                  for k in range(far + 1)]
        return sum(signed[:near + 1], []), sum(signed[near + 1:], [])

    links = None
    for table, mask in enumerate(masks):
        close, wide = flips(mask)
        points = members.where(F.col("table") == table).select("fingerprint", F.explode(F.concat(
            F.transform(F.array(*map(F.lit, close)), lambda x: F.struct(x.alias("flip"), F.lit(True).alias("close"))),
            F.transform(F.array(*map(F.lit, wide)), lambda x: F.struct(x.alias("flip"), F.lit(False).alias("close"))),
        )).alias("p")).select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("p.flip")).alias("point"), "p.close")
        hubs = points.where("close").groupBy("point").agg(F.min("fingerprint").alias("a"))
        found = points.join(hubs, "point").select("a", F.col("fingerprint").alias("b")).where("a != b")
        links = found if links is None else links.unionByName(found)
    return links.distinct()


def near_links(distinct: DataFrame, radius: int, bucket: int = BUCKET) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints that connect all those within the radius."""
    masks = covering_masks(radius)
    keyed = distinct.select("fingerprint", F.posexplode(F.array(*[
        F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("table", "key"))
    sizes = checkpointed(keyed.groupBy("table", "key").count().where("count > 1"))
    small = (keyed.join(sizes.where(F.col("count") <= bucket), ["table", "key"])
             .groupBy("table", "key").agg(F.collect_list("fingerprint").alias("members")).select("members"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = {p for members in batch["members"] for p in _bucket_links(np.asarray(members), radius)}
            yield pd.DataFrame(list(pairs), columns=["a", "b"], dtype="int64")

    links = small.mapInPandas(compare, "a long, b long")
    large = sizes.where(F.col("count") > bucket)
    if not large.isEmpty():
        links = links.unionByName(_neighbour_links(keyed.join(large, ["table", "key"]), masks, radius))
    return links


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, bucket: int = BUCKET) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest doc_id it is linked to, itself included."""
    marked = checkpointed(fingerprints(docs, shingle))
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = connected_components(near_links(distinct.select("fingerprint"), radius, bucket))
    labelled = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    first = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    return marked.join(labelled.join(first, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def run_simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its group of near duplicates."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
