"""Pack tokenised documents into few sequences, planned from the lengths alone.

Best fit over counts: the plan needs only how many pieces there are of each length.
Lengths are taken from the longest down; pieces of one length go together into the
sequences with the least room that still holds them, and into new sequences when none
is left.  Sequences filled alike are one group with one row in the plan, so planning
takes no longer for a billion documents than for a thousand.

The documents then take their places: a piece's rank among those of its length says
which planned slot is its own.  Ranks are counted within each task and shifted by what
earlier tasks hold, so a length that a third of all pieces share is no burden.

Only documents over the capacity are cut.  Null or empty text is one piece with just
the closing id; repeated rows, and rows without an id, are packed each on their own.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from amity.llm.common import stored
from amity.llm.packing import default_tokenizer
from amity.llm.tokenizing import encoder
from amity.workspace import read_table

_PIECES = "doc_id long, piece int, start long, length long, ids binary, task long, nth long"
#: A task hands over its pieces in portions of about this many ids.
PORTION = 500_000
#: The plan's shifts are a few numbers for every task and length; up to this many go to every task.
SMALL = 1_000_000
#: Pieces ``place`` onwards of ``length`` go ``each`` to a sequence, from ``sequence`` and ``offset`` on.
_PLAN = ["place", "length", "each", "sequence", "offset"]


def plan_sequences(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Slots for ``counts[length]`` pieces of every length, in the columns of ``_PLAN``.

    A piece's place is its number when all pieces stand in order of falling length.
    """
    rooms: list[tuple[int, int, int]] = []  # room left, first sequence, number of sequences
    plan, place, opened = [], 0, 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, (length,))
            if at == len(rooms):
                needed = -(-left // (capacity // length))
                room, first, alike = capacity, opened, needed
                opened += needed
            else:
                room, first, alike = rooms.pop(at)
            each = min(room // length, left)
            filled = min(alike, left // each)
            plan.append((place, length, each, first, capacity - room))
            place, left = place + filled * each, left - filled * each
            for rest, start, n in ((room - each * length, first, filled), (room, first + filled, alike - filled)):
                if rest and n:
                    insort(rooms, (rest, start, n))
    return pd.DataFrame(plan, columns=_PLAN, dtype="int64")


def _tokenised(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """The pieces of every document, numbered within their task among those of equal length."""
    closing = np.array([end_id], dtype="<u4").tobytes()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, task = encoder(tokenizer_file).ids, TaskContext.get().partitionId()
        seen, rows, held = np.zeros(capacity + 1, dtype=np.int64), [], 0

        def portion() -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])
            out["task"] = task
            out["nth"] = out.groupby("length").cumcount() + seen[out["length"].to_numpy(dtype=np.int64)]
            seen[:] += np.bincount(out["length"].to_numpy(dtype=np.int64), minlength=capacity + 1)
            return out

        for batch in batches:
            for doc_id, unnamed, text in zip(batch["doc_id"].tolist(), batch["unnamed"], batch["text"]):
                ids = encode(text) + closing
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    part = ids[4 * start:4 * (start + capacity)]
                    rows.append((None if unnamed else doc_id, piece, start, len(part) // 4, part))
                held += len(ids) // 4
                if held >= PORTION:
                    yield portion()
                    rows, held = [], 0
        yield portion()

    # without nulls, pandas keeps large ids exact
    return docs.select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.isnull("doc_id").alias("unnamed"),
                       "text").mapInPandas(pieces, _PIECES)


def pack_by_plan(docs: DataFrame, tokenizer_file: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """One row per piece of every document: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``
    (little-endian unsigned 32-bit numbers), ``sequence_id`` and ``offset``.

    The pieces are tokenised once and stored; the plan has at most some thousand rows.
    """
    pieces = stored(_tokenised(docs, tokenizer_file, end_id, capacity))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    by_task = stored(pieces.groupBy("length", "task").agg(F.count("*").alias("n")))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_sequences(counts, capacity)
    first = plan.groupby("length")["place"].min()
    firsts = docs.sparkSession.createDataFrame(
        [(int(length), int(place)) for length, place in first.items()], "length long, first long")
    shifts = by_task.join(F.broadcast(firsts), "length").select(
        "length", "task", (F.col("first") + F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("shift"))

    @F.pandas_udf("sequence_id long, offset long")
    def slot(place: pd.Series) -> pd.DataFrame:
        at = plan.iloc[np.searchsorted(plan["place"], place, side="right") - 1]
        nth = place.to_numpy() - at["place"].to_numpy()
        each = at["each"].to_numpy()
        return pd.DataFrame({"sequence_id": at["sequence"].to_numpy() + nth // each,
                             "offset": at["offset"].to_numpy() + nth % each * at["length"].to_numpy()})

    if by_task.count() <= SMALL:
        shifts = F.broadcast(shifts)
    return (pieces.join(shifts, ["length", "task"]).withColumn("slot", slot(F.col("shift") + F.col("nth")))
            .select("doc_id", "piece", "start", "length", "ids", "slot.*"))


def run_planned_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the planned sequences, with a checksum of its ids."""
    packed = pack_by_plan(read_table(spark, folder, "documents"), default_tokenizer())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")
