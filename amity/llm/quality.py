"""Quality filtering by importance resampling.

Two generative models over hashed n-grams, one of labelled good texts and one of
all texts, give every document an importance weight: the ratio of its chances
under the two, per n-gram, so that length does not matter.  A sample without
replacement in proportion to powers of the weights is drawn by Gumbel top-k: the
log-weight, times ``sharpness``, gets Gumbel noise and the k documents with the
largest sums are kept.  By default k is the number of documents above the weight
that best parts labelled good texts from labelled bad ones, where losing a good
text counts ``GOOD_COST`` times as much as keeping a bad one.  A high sharpness
makes the sample follow the weights closely.

Features are three-byte n-grams and, in a bucket of their own, words that repeat
the word before them.  Texts that are null or shorter than an n-gram have weight
0 in logarithms.  Everything is kept when no good text is labelled.  Repeated rows
share their fate.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.functions.hashing import unit_hash
from amity.llm.common import checkpointed
from amity.llm.ngrams import hashed_ngrams, ngram_totals
from amity.workspace import read_table

GRAM, BITS = 3, 14
SIZE = (1 << BITS) + 1
#: About this many labelled texts of each class are used; this also bounds what is broadcast.
LABELLED_TEXTS = 20_000
#: How many expected occurrences an n-gram needs before its ratio can move far from 1.
PRIOR = 5.0
GOOD_COST = 5
#: Bins per pass of the search for the k-th largest key.
BINS = 4096


def text_features(text: str | None) -> np.ndarray:
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    repeats = sum(map(eq, words, words[1:]))
    return np.append(hashed_ngrams(data, GRAM, BITS), np.full(repeats, SIZE - 1))


def label_sample(labels: DataFrame, size: int = LABELLED_TEXTS) -> DataFrame:
    """``doc_id`` and ``good`` of a sample, chosen by hash, of the rows whose ``quality`` is 1 or 0."""
    known = labels.where("quality IN (0, 1)").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    rates = {r["good"]: size / r["n"] for r in known.groupBy("good").agg(F.count("*").alias("n")).collect()}
    return known.where(unit_hash("doc_id") < F.when(F.col("good"), rates.get(True, 0.0)).otherwise(rates.get(False, 0.0)))


def importance_ratios(docs: DataFrame, sample: DataFrame) -> np.ndarray:
    """The log-ratio of each n-gram's chances in the sample's good texts and in all texts."""
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id", "left").select(
        F.when(F.col("good"), "good").otherwise("other").alias("part"), "text")
    totals = ngram_totals(rows, text_features, SIZE)
    counts = {part: np.zeros(SIZE) for part in ("good", "other")}
    for part, cells in totals.groupby("part"):
        counts[part][cells["bucket"]] = cells["n"]
    if not counts["good"].any():
        return np.zeros(SIZE)
    everything = counts["good"] + counts["other"]
    expected = everything * (counts["good"].sum() / everything.sum())
    return np.log((counts["good"] + PRIOR) / (expected + PRIOR))


def log_weights(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``docs`` with ``log_weight``, the importance of each row's text per n-gram."""
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = map(text_features, texts)
            yield pd.Series([float(ratios[f].mean()) if len(f) else 0.0 for f in found], dtype="float64")

    return docs.withColumn("log_weight", F.pandas_udf(weigh, "double")("text"))


def kth_largest(values: DataFrame, k: int) -> float:
    """The k-th largest of the doubles in column ``key``; every pass counts them in finer bins."""
    low, high = values.agg(F.min("key"), F.max("key")).first()
    while low < high:
        width = (high - low) / BINS
        if low + width <= low:
            break
        place = F.least(F.floor((F.col("key") - low) / width), F.lit(BINS - 1))
        bins = (values.where(F.col("key").between(low, high)).groupBy(place.alias("bin"))
                .agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
                .orderBy(F.desc("bin")).collect())
        for b in bins:
            if k <= b["n"]:
                low, high = b["low"], b["high"]
                break
            k -= b["n"]
    return low


def parting_weight(labelled: pd.DataFrame) -> float:
    """The lowest ``log_weight`` to keep so that the cost of errors on labelled rows is least."""
    rows = labelled.sort_values("log_weight", ignore_index=True)
    cost = (GOOD_COST * rows["good"].cumsum().shift(fill_value=0)
            + (~rows["good"])[::-1].cumsum()[::-1])
    best = int(cost.to_numpy().argmin())
    low = rows["log_weight"].iloc[best - 1] if best else rows["log_weight"].iloc[0]
    return float((low + rows["log_weight"].iloc[best]) / 2)


def resample(docs: DataFrame, labels: DataFrame, k: int | None = None, sharpness: float = 300.0,
             seed: str = "quality") -> DataFrame:
    """``doc_id``, ``log_weight``, ``key`` and ``kept`` for every row of ``docs``."""
    sample = checkpointed(label_sample(labels))
    weighed = log_weights(docs.select("doc_id", "text"), importance_ratios(docs, sample)).select("doc_id", "log_weight")
    luck = unit_hash("doc_id", F.lit(seed)) + 2.0**-54
    keyed = checkpointed(weighed.withColumn("key", F.col("log_weight") * sharpness - F.log(-F.log(luck))))
    labelled = keyed.join(F.broadcast(sample), "doc_id").select("log_weight", "good").toPandas()
    if k is None and not labelled["good"].any():
        return keyed.withColumn("kept", F.lit(True))
    k = keyed.where(F.col("log_weight") >= parting_weight(labelled)).count() if k is None else k
    return keyed.withColumn("kept", F.col("key") >= (kth_largest(keyed, k) if k else float("inf")))


def run_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's importance weight and whether the quality sample keeps it."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
