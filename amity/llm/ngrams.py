"""Hashed byte n-grams of texts, counted in tasks and summed by Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def hashed_ngrams(data: bytes, n: int, bits: int) -> np.ndarray:
    """The bucket, of ``2 ** bits``, of every ``n``-byte window of ``data`` (n up to 8)."""
    octets = np.frombuffer(data, dtype=np.uint8)
    if len(octets) < n:
        return np.zeros(0, dtype=np.int64)
    key = np.zeros(len(octets) - n + 1, dtype=np.uint64)
    for i in range(n):
        key = (key << np.uint64(8)) | octets[i:len(octets) - n + 1 + i]
    return ((key * _FACTOR) >> np.uint64(64 - bits)).astype(np.int64)


def ngram_totals(rows: DataFrame, buckets: Callable[[str | None], np.ndarray], size: int) -> pd.DataFrame:
    """``part``, ``bucket`` and ``n``: how often each n-gram occurs in the texts of each ``part``.

    ``rows`` has ``part`` (string) and ``text``; ``buckets`` gives a text's n-grams as
    numbers below ``size``.  Every task counts in arrays of fixed size, one per part,
    and hands over their non-zero cells, so the result is bounded by the parts times
    the buckets.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part, text in zip(batch["part"], batch["text"]):
                if part not in totals:
                    totals[part] = np.zeros(size, dtype=np.int64)
                totals[part] += np.bincount(buckets(text), minlength=size)
        for part, cells in totals.items():
            filled = np.flatnonzero(cells)
            yield pd.DataFrame({"part": part, "bucket": filled, "n": cells[filled]})

    return (rows.select("part", "text").mapInPandas(count, "part string, bucket long, n long")
            .groupBy("part", "bucket").agg(F.sum("n").alias("n")).toPandas())
