"""Find stretches of text that repeat themselves, and collapse them to one turn.

A run is a stretch of words with a smallest period q (words q apart are identical) that
holds at least ``min_turns`` periods and ``min_length`` words, and that no neighbouring
word extends.  Runs are found by internal pattern matching:

* words become numbers, and doubling ranks all stretches of 1, 2, 4, ... words, which
  ends in a suffix array;
* every aligned block of 2^k words asks where it occurs again within the next 2^k to
  2^(k+1) words: a wavelet tree over the suffix array finds the next position in the
  block's range of suffixes.  A run with a period of that size always holds such a block;
* three or more answers form a progression, that is the block repeats itself with a small
  period; then only the distance between the ends of both small runs can be the period;
* comparing ranks extends every candidate to its full run.

A batch of documents is searched as one sequence with a separator of its own after each,
so matches never cross documents.  Only documents that hold some stretch of words twice,
as every run does, are ranked at all.

Null text has no words.  The order and number of rows stay, repeated rows included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.llm.common import set_aside

#: Characters split into words, and words searched as one sequence, at a time; a longer document goes alone.
CHARACTERS, PORTION = 2_000_000, 400_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class WaveletTree:
    """Order statistics of any range of a sequence of numbers, one bit level at a time."""

    def __init__(self, values: np.ndarray):
        self.bits = int(len(values)).bit_length()
        self.zeros = []  # per level, how many zero bits precede each position
        for level in reversed(range(self.bits)):
            ones = (values >> level) & 1
            self.zeros.append(np.concatenate([[0], np.cumsum(1 - ones)]).astype(np.int32))
            values = np.concatenate([values[ones == 0], values[ones == 1]])

    def count_below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many of the values from ``low`` to ``high`` are less than ``limit``."""
        count = np.zeros(len(low), dtype=np.int64)
        for level, zeros in zip(reversed(range(self.bits)), self.zeros):
            one = ((limit >> level) & 1).astype(bool)
            zl, zh = zeros[low], zeros[high]
            count += np.where(one, zh - zl, 0)
            low, high = np.where(one, zeros[-1] + low - zl, zl), np.where(one, zeros[-1] + high - zh, zh)
        return count

    def smallest(self, low: np.ndarray, high: np.ndarray, nth: np.ndarray) -> np.ndarray:
        """The value with ``nth`` lesser ones between ``low`` and ``high``."""
        value = np.zeros(len(low), dtype=np.int64)
        for level, zeros in zip(reversed(range(self.bits)), self.zeros):
            zl, zh = zeros[low], zeros[high]
            one = nth >= zh - zl
            value += one.astype(np.int64) << level
            nth = np.where(one, nth - (zh - zl), nth)
            low, high = np.where(one, zeros[-1] + low - zl, zl), np.where(one, zeros[-1] + high - zh, zh)
        return value


class RankedStretches:
    """Ranks of all stretches of 1, 2, 4, ... numbers of a sequence, up to a length at which all differ.

    The sequence ends with a number that occurs nowhere else.
    """

    def __init__(self, sequence: np.ndarray):
        size = len(sequence)
        self.ranks: list[np.ndarray] = []
        key = sequence.astype(np.int64)
        while True:
            order = np.argsort(key, kind="stable")
            fresh = np.concatenate([[True], np.diff(key[order]) != 0])
            rank = np.empty(size, dtype=np.int64)
            rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(size), 0))
            self.ranks.append(rank.astype(np.int32))
            if fresh.all():
                self.suffixes = order
                return
            step = 1 << len(self.ranks) - 1
            key = rank * (size + 1)
            key[:-step] += rank[step:] + 1

    def common(self, a: np.ndarray, b: np.ndarray, ahead: bool) -> np.ndarray:
        """How many numbers agree from ``a`` and ``b`` on, or just before them."""
        size, same = len(self.suffixes), np.zeros(len(a), dtype=np.int64)
        for level in reversed(range(len(self.ranks))):
            step, rank = 1 << level, self.ranks[level]
            x, y = (a + same, b + same) if ahead else (a - same - step, b - same - step)
            inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < size)
            same += np.where(inside & (rank[np.where(inside, x, 0)] == rank[np.where(inside, y, 0)]), step, 0)
        return same


def _candidates(text: RankedStretches, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods of possible runs, for periods up to ``longest``."""
    tree, size = WaveletTree(text.suffixes), len(text.suffixes)
    for level, rank in enumerate(text.ranks):
        block = 1 << level
        if block > longest:
            return
        at = np.arange(0, size - block, block)
        low = rank[at].astype(np.int64)  # a rank is the number of lesser suffixes
        ordered = rank[text.suffixes]
        high = np.searchsorted(ordered, low, side="right")
        at, low, high = (x[high - low > 1] for x in (at, low, high))
        before = tree.count_below(low, high, np.minimum(at + block, size))
        found = tree.count_below(low, high, np.minimum(at + 2 * block, size)) - before
        at, low, high, before, found = (x[found > 0] for x in (at, low, high, before, found))
        first = tree.smallest(low, high, before)
        few = found < 3
        yield at[few], (first - at)[few]
        two = found == 2
        yield at[two], tree.smallest(low[two], high[two], before[two] + 1) - at[two]
        at, low, high, before, first = (x[~few] for x in (at, low, high, before, first))
        small = tree.smallest(low, high, before + 1) - first
        for ahead in (True, False):
            ends = [text.common(x, x + small, ahead) for x in (at, first)]
            period = first - at + (ends[1] - ends[0] if ahead else ends[0] - ends[1])
            fits = (period >= block) & (period < 2 * block)
            yield at[fits], period[fits]


def find_runs(sequence: np.ndarray, min_length: int, min_turns: int, longest: int) -> pd.DataFrame:
    """``start``, ``length``, ``period`` of every run in ``sequence``, by start and period.

    The last number occurs nowhere else; ``longest`` bounds the periods.
    """
    text, found = RankedStretches(sequence), []
    for at, period in _candidates(text, longest):
        start = at - text.common(at, at + period, ahead=False)
        length = at + text.common(at, at + period, ahead=True) + period - start
        long = length >= np.maximum(min_length, min_turns * period)
        found.append(np.stack([start, length, period], axis=1)[long])
    runs = pd.DataFrame(np.concatenate(found), columns=["start", "length", "period"]) if found else \
        pd.DataFrame({"start": [], "length": [], "period": []}, dtype="int64")
    # a multiple of the smallest period spans the same words
    return runs.sort_values(["start", "length", "period"]).drop_duplicates(["start", "length"]) \
        .sort_values(["start", "period"], ignore_index=True)


def _repeats_itself(words: np.ndarray, doc: np.ndarray, docs: int, gram: int) -> np.ndarray:
    """For every document, whether some stretch of ``gram`` (a power of two) words may occur twice."""
    h, length = (words.astype(np.uint64) + np.uint64(1)) * _FACTOR, 1
    while length < gram and len(h) > length:
        h = (h[:-length] ^ (h[:-length] >> np.uint64(29))) * _FACTOR + h[length:]
        length *= 2
    if length < gram:
        return np.zeros(docs, dtype=bool)
    own = doc[:len(h)]
    whole = own == doc[len(doc) - len(h):]
    own = own[whole]
    h = h[whole] ^ (own.astype(np.uint64) + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F)
    order = np.argsort(h)
    twice = np.flatnonzero(h[order][1:] == h[order][:-1])
    return np.bincount(own[order[twice]], minlength=docs) > 0


def _runs_of_texts(texts: list[list[bytes]], min_length: int, min_turns: int) -> dict[int, pd.DataFrame]:
    """The runs of every text that has some, by the text's number."""
    numbers: dict[bytes, int] = {}
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    words = np.fromiter((numbers.setdefault(w, len(numbers)) for t in texts for w in t), np.int64, lengths.sum())
    # a run and its copy one period on share this many words at least
    shared = min_length - min_length // min_turns
    doc = np.repeat(np.arange(len(texts)), lengths)
    suspects = np.flatnonzero(_repeats_itself(words, doc, len(texts), 1 << shared.bit_length() - 1))
    starts, found = np.cumsum(lengths) - lengths, {}
    portions = np.cumsum(lengths[suspects]) // PORTION
    for portion in np.unique(portions):
        own = suspects[portions == portion]
        sequence = np.concatenate([np.append(words[starts[i]:starts[i] + lengths[i]], len(numbers) + i) for i in own])
        begins = np.cumsum(lengths[own] + 1) - lengths[own] - 1
        runs = find_runs(sequence, min_length, min_turns, int(lengths[own].max()) // min_turns)
        text = np.searchsorted(begins, runs["start"], side="right") - 1
        runs["start"] -= begins[text]
        found.update({int(own[i]): part for i, part in runs.groupby(text)})
    return found


def _collapsed(words: list[bytes], runs: pd.DataFrame) -> list[bytes]:
    """The words that are in no run, or only in the first turn of some."""
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(covered, runs["start"] + runs["period"], 1)
    np.add.at(covered, runs["start"] + runs["length"], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(covered)[:-1] == 0)]


def collapse_runs(docs: DataFrame, min_length: int = 24, min_turns: int = 3) -> DataFrame:
    """``docs`` with ``runs``, an array of ``start``, ``length`` and ``period`` counted in words, and
    ``collapsed``, the words outside repeated turns joined by single spaces.

    Columns already called ``runs`` or ``collapsed`` are replaced.  Blocks only find runs of three
    turns or more.
    """
    if min_turns < 3:
        raise ValueError("min_turns must be at least 3")
    docs, restored = set_aside(docs.drop("runs", "collapsed"), "text")

    def searched(batch: pd.Series) -> pd.DataFrame:
        # bytes are split at ASCII white space only
        texts = [(t or "").encode().split() for t in batch]
        found = _runs_of_texts(texts, min_length, min_turns)
        return pd.DataFrame({
            "runs": [found[i].to_dict("records") if i in found else [] for i in range(len(texts))],
            "collapsed": [b" ".join(_collapsed(t, found[i]) if i in found else t).decode()
                          for i, t in enumerate(texts)]})

    @F.pandas_udf("runs array<struct<start long, length long, period long>>, collapsed string")
    def search(batch: pd.Series) -> pd.DataFrame:
        portion = np.cumsum([len(t or "") for t in batch]) // CHARACTERS
        return pd.concat([searched(batch[:0]), *[searched(part) for _, part in batch.groupby(portion)]])

    return docs.withColumn("_found", search("text")).select(*restored, "_found.*")
