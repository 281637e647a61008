"""Remove text that an earlier document already has, found through sorted suffix samples.

A byte goes when it lies in a string of ``length`` bytes that also starts in a document
with a smaller id.  Finding these strings needs no full suffix array.  A difference
cover is a set of offsets such that any two text positions reach sampled positions by
the same small step; so two equal strings always have a pair of samples at the same
place within them, and only every fifth suffix is looked at.

1. Later exact copies of a text are settled by their hash and leave the search.
2. Sampled suffixes are dealt into buckets by their first bytes, and each bucket is
   sorted by itself; samples whose first bytes occur in one document only are dropped.
3. The others come back with the bytes around them.  Each bucket is sorted once per
   step of the cover, which settles all strings through its samples; ties go to the
   smallest document id.

A task holds one bucket, whose size does not grow with the corpus.  Null text is
empty.  Matches never cross documents, and lengths and positions count UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.llm.common import checkpointed, small_side, text_or_empty
from amity.workspace import read_table

LENGTH = 50
#: Every number modulo PERIOD is the difference of two of these.
COVER, PERIOD = (0, 1, 3, 8, 12, 18), 31
PREFIX = LENGTH - PERIOD + 1
#: Bytes of text whose samples share a bucket.
BUCKET_BYTES = 8_000_000
#: Samples that a task gathers before it deals them out.
PORTION = 1_000_000
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], dtype=np.uint64)


def sample_positions(size: int) -> np.ndarray:
    """Where sampled suffixes with a whole prefix start in a text of ``size`` bytes."""
    blocks = np.arange(0, max(size - PREFIX + 1, 0), PERIOD)[:, None]
    at = (blocks + np.array(COVER)).ravel()
    return at[at <= size - PREFIX]


def prefix_hashes(data: bytes, at: np.ndarray) -> np.ndarray:
    """64-bit hashes of the ``PREFIX`` bytes from each position."""
    if not len(at):
        return np.zeros(0, dtype=np.uint64)
    long = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))
    mixed = long[at] * _MIX[0] + (long[at + 8] ^ (long[at] >> np.uint64(29))) * _MIX[1]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _MIX[3] + (long[at + PREFIX - 8] >> np.uint64(32)) * _MIX[2]
    mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIX[0]
    return mixed ^ (mixed >> np.uint64(32))


def _dealt_samples(docs: DataFrame, buckets: int) -> DataFrame:
    """Rows of (bucket, documents, samples of each, short hashes), several documents per row."""
    def portion(ids: list[int], hashes: list[np.ndarray]) -> pd.DataFrame:
        every = np.concatenate(hashes)
        owner = np.repeat(np.arange(len(ids)), [len(h) for h in hashes])
        bucket = (every >> np.uint64(32)) % np.uint64(buckets)
        order = np.argsort(bucket.astype(np.uint32), kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
        rows = []
        for b in range(buckets):
            own = order[cuts[b]:cuts[b + 1]]
            if len(own):
                docs_in, counts = np.unique(owner[own], return_counts=True)
                rows.append((b, np.array(ids, dtype="<i8")[docs_in].tobytes(), counts.astype("<u4").tobytes(),
                             every[own].astype("<u4").tobytes()))
        return pd.DataFrame(rows, columns=["bucket", "docs", "counts", "hashes"])

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, hashes, waiting = [], [], 0
        for batch in batches:
            for doc_id, data in zip(batch["doc_id"], batch["data"]):
                data = bytes(data)
                ids.append(doc_id)
                hashes.append(prefix_hashes(data, sample_positions(len(data))))
                waiting += len(hashes[-1])
                if waiting >= PORTION:
                    yield portion(ids, hashes)
                    ids, hashes, waiting = [], [], 0
        if waiting:
            yield portion(ids, hashes)

    return docs.mapInPandas(deal, "bucket int, docs binary, counts binary, hashes binary")


def _shared_samples(dealt: DataFrame) -> DataFrame:
    """``doc_id`` and ``hash`` of samples whose prefix occurs in two documents or more."""
    def find(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        docs = np.concatenate([np.repeat(np.frombuffer(d, "<i8"), np.frombuffer(c, "<u4"))
                               for d, c in zip(rows["docs"], rows["counts"])])
        hashes = np.concatenate([np.frombuffer(h, "<u4") for h in rows["hashes"]])
        order = np.argsort(hashes, kind="stable")
        docs, hashes = docs[order], hashes[order]
        starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        several = np.minimum.reduceat(docs, starts) != np.maximum.reduceat(docs, starts)
        shared = np.repeat(several, np.diff(np.append(starts, len(docs))))
        # the key is a 32-bit number, too narrow for the shift
        return pd.DataFrame({"doc_id": docs[shared], "hash": (int(key[0]) << 32) | hashes[shared].astype(np.int64)})

    return dealt.groupBy("bucket").applyInPandas(find, "doc_id long, hash long")


_AROUND = "bucket int, doc_id long, at long, size long, around binary"


def _surroundings(docs: DataFrame, shared: DataFrame, buckets: int) -> DataFrame:
    """Shared samples with the bytes that strings through them can cover."""
    wanted = shared.groupBy("doc_id").agg(F.collect_set("hash").alias("shared"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, data, own in zip(batch["doc_id"], batch["data"], batch["shared"]):
                data = bytes(data)
                at = sample_positions(len(data))
                hashes = prefix_hashes(data, at)
                bucket = ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
                chosen = np.isin((bucket << 32) | hashes.astype("<u4").astype(np.int64), own)
                padded = bytes(PERIOD - 1) + data + bytes(LENGTH)
                rows += [(b, doc_id, p, len(data), padded[p:p + PERIOD - 1 + LENGTH])
                         for b, p in zip(bucket[chosen].tolist(), at[chosen].tolist())]
                if len(rows) > 100_000:
                    yield pd.DataFrame(rows, columns=["bucket", "doc_id", "at", "size", "around"])
                    rows = []
            yield pd.DataFrame(rows, columns=["bucket", "doc_id", "at", "size", "around"])

    return docs.join(wanted, "doc_id").mapInPandas(cut, _AROUND)


def _string_hashes(around: np.ndarray) -> np.ndarray:
    """Hashes of the ``LENGTH``-byte strings from each of the first ``PERIOD`` columns."""
    power, width = _MIX[1:2], 1  # an array, whose products wrap around
    block, left, done, total = around.astype(np.uint64) + np.uint64(1), LENGTH, 0, None
    while left:
        if left & 1:
            part = block[:, done:done + PERIOD]
            total = part.copy() if total is None else total * power + part
            done += width
        left >>= 1
        if left:
            block = block[:, :-width] * power + block[:, width:]
            power, width = power * power, width * 2
    return total ^ (total >> np.uint64(31))


def _earlier_strings(around: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``end`` of bytes in strings that an earlier document has."""
    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        doc, at, size = (rows[c].to_numpy() for c in ("doc_id", "at", "size"))
        width = PERIOD - 1 + LENGTH
        octets = np.frombuffer(b"".join(rows["around"]), dtype=np.uint8).reshape(-1, width)
        hashes = np.concatenate([_string_hashes(octets[i:i + 20_000]) for i in range(0, len(octets), 20_000)])
        repeated = np.zeros(hashes.shape, dtype=bool)
        for column in range(PERIOD):
            start = at + column - PERIOD + 1
            inside = np.flatnonzero((start >= 0) & (start + LENGTH <= size))
            order = inside[np.argsort(hashes[inside, column], kind="stable")]
            if len(order):
                own = hashes[order, column]
                starts = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
                first = np.repeat(np.minimum.reduceat(doc[order], starts), np.diff(np.append(starts, len(order))))
                repeated[order, column] = first < doc[order]
        edges = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, start = np.nonzero(edges == 1)
        _, end = np.nonzero(edges == -1)
        shift = at[row] - PERIOD + 1
        return pd.DataFrame({"doc_id": doc[row], "start": shift + start, "end": shift + end - 1 + LENGTH})

    return around.groupBy("bucket").applyInPandas(settle, "doc_id long, start long, end long")


_RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the remaining bytes of every text."""
    rows = docs.select("doc_id", text_or_empty().cast("binary").alias("data"))
    facts = checkpointed(rows.select("doc_id", F.length("data").cast("long").alias("n_bytes"),
                                     F.xxhash64("data").alias("h1"), F.xxhash64(F.lit(1), "data").alias("h2")))
    firsts = facts.where(F.col("n_bytes") >= LENGTH).groupBy("h1", "h2", "n_bytes").agg(F.min("doc_id").alias("first"))
    copies = checkpointed(facts.join(firsts, ["h1", "h2", "n_bytes"]).where("doc_id > first").select("doc_id", "n_bytes"))
    originals = rows.join(small_side(copies.select("doc_id")), "doc_id", "left_anti")
    buckets = (facts.agg(F.sum("n_bytes")).first()[0] or 0) // BUCKET_BYTES + 1
    shared = _shared_samples(_dealt_samples(originals, buckets))
    spans = _earlier_strings(_surroundings(originals, shared, buckets)).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("s")).select(
        "doc_id", F.col("s.start").alias("starts"), F.col("s.end").alias("ends"))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, data, starts, ends in zip(*(batch[c] for c in ("doc_id", "data", "starts", "ends"))):
                data = bytes(data)
                if starts is None:
                    out.append((doc_id, len(data), 0, 0, data))
                    continue
                depth = np.zeros(len(data) + 1, dtype=np.int64)
                np.add.at(depth, np.asarray(starts), 1)
                np.add.at(depth, np.asarray(ends), -1)
                gone = np.cumsum(depth)[:-1] > 0
                spans_left = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                out.append((doc_id, len(data), int(gone.sum()), spans_left,
                            np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return originals.join(spans, "doc_id", "left").mapInPandas(remove, _RESULT).unionByName(copies.select(
        "doc_id", "n_bytes", F.col("n_bytes").alias("n_removed"), F.lit(1).cast("long").alias("n_spans"),
        F.lit(b"").alias("kept")))


def run_repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document earlier documents already have, with a digest of the rest."""
    return remove_repeated_strings(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
