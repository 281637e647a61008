"""Language identification by multilingual mixture inference.

A language is a distribution over hashed byte n-grams of letters, learned from
labelled texts.  A document is explained as a mixture of languages: starting from
the single likeliest one, a language joins when it raises the likelihood by more
than a penalty that grows with the text's length; expectation-maximisation finds
the proportions each time.  The language with the largest share is predicted and
the share is its score.

Texts without a letter, null texts, and every text when nothing could be learned,
are ``und`` with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.functions.hashing import unit_hash
from amity.llm.ngrams import hashed_ngrams, ngram_totals
from amity.workspace import read_table

GRAM, BITS = 4, 15
#: Languages are learned from about this many labelled texts each.
TEXTS_PER_LANGUAGE = 4000
#: Neighbouring n-grams overlap, so a text holds fewer independent ones than it has positions.
OVERLAP = 4
_LETTER = regex.compile(r"\p{L}")
_LETTERS_ONLY = bytes(i if i >= 128 or chr(i).isalpha() else 32 for i in range(256))


def letters(text: str | None) -> bytes:
    """Lower-case UTF-8 with spaces for ASCII characters that are not letters."""
    return (text or "").lower().encode("utf-8", "replace").translate(_LETTERS_ONLY)


def letter_ngrams(text: str) -> np.ndarray:
    """The n-gram buckets of a text, its first and last word included."""
    return hashed_ngrams(letters(f"  {text}  "), GRAM, BITS)


@dataclass
class LanguageModel:
    """``chances`` has one row of n-gram probabilities per entry of ``languages``."""

    languages: list[str]
    chances: np.ndarray

    def mixture(self, text: str | None) -> dict[str, float]:
        """Languages of a text with their shares, the largest first; empty without letters."""
        if not self.languages or not text or not _LETTER.search(text):
            return {}
        counts = np.bincount(letter_ngrams(text), minlength=1 << BITS)
        seen = np.flatnonzero(counts)
        weight = counts[seen].astype(float)
        total, p = weight.sum(), self.chances[:, seen]
        chosen = [int((np.log(p) @ weight).argmax())]
        shares, fit = np.ones(1), p[chosen[0]]
        while len(chosen) < len(self.languages):
            pull = (p / fit) @ weight
            pull[chosen] = 0
            newcomer = int(pull.argmax())
            if pull[newcomer] <= total:  # no share of any other language raises the likelihood
                break
            trial = [*chosen, newcomer]
            start = np.append(shares * 0.9, 0.1)
            new_shares, new_fit = _proportions(p[trial], weight, start)
            gain = (weight @ np.log(new_fit / fit)) / OVERLAP
            if gain <= 0.5 * np.log(total) + 2:
                break
            chosen, shares, fit = trial, new_shares, new_fit
        order = np.argsort(-shares, kind="stable")
        return {self.languages[chosen[i]]: float(min(1.0, shares[i])) for i in order}


def _proportions(p: np.ndarray, weight: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mixture shares by expectation-maximisation, and the mixture's n-gram probabilities."""
    total = weight.sum()
    for _ in range(200):
        fit = shares @ p
        better = shares * (p @ (weight / fit)) / total
        moved = np.abs(better - shares).max()
        shares = better
        if moved < 1e-4:
            break
    return shares, shares @ p


def learn_languages(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """N-gram distributions of the languages in ``lang`` from a sample of the rows, chosen by hash."""
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    rates = rows.groupBy("lang").agg((texts_per_language / F.count("*")).alias("rate"))
    sample = (rows.join(rates, "lang").where(unit_hash("doc_id") < F.col("rate"))
              .select(F.col("lang").alias("part"), "text"))
    totals = ngram_totals(sample, letter_ngrams, 1 << BITS)
    languages = sorted(totals["part"].unique())
    counts = np.full((len(languages), 1 << BITS), 0.1)
    for row, language in enumerate(languages):
        own = totals[totals["part"] == language]
        counts[row, own["bucket"]] += own["n"]
    return LanguageModel(languages, counts / counts.sum(axis=1, keepdims=True))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``languages``, the shares of all languages found."""
    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            mixes = [model.mixture(t) for t in batch["text"]]
            best = [next(iter(m.items()), ("und", 0.0)) for m in mixes]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": [b[0] for b in best],
                                "score": [b[1] for b in best], "languages": mixes})

    return docs.select("doc_id", "text").mapInPandas(
        predict, "doc_id long, lang_pred string, score double, languages map<string,double>")


def run_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a fifth of them is never learned from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn_languages(docs.where(~held_out))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")
