"""Periodic runs against a search that tries every period (all texts are made up)."""

from __future__ import annotations

import random

import pytest

from amity.llm.periodic import collapse_runs


def plain_runs(words: list[str], min_length: int, min_turns: int) -> list[tuple[int, int, int]]:
    runs: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // min_turns + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at > start and at + period - start >= max(min_length, min_turns * period):
                runs.setdefault((start, at + period - start), period)
            at += 1
    return sorted(((s, n, p) for (s, n), p in runs.items()), key=lambda r: (r[0], r[2]))


def looping(rng: random.Random, words: int) -> list[str]:
    out: list[str] = []
    while len(out) < words:
        turn = [rng.choice("abcd"[:rng.randint(1, 4)]) for _ in range(rng.randint(1, 14))]
        out += (turn * rng.randint(1, 8) + turn[:rng.randint(0, len(turn))]) * rng.randint(1, 4)
    return out


@pytest.mark.parametrize("min_length, min_turns", [(24, 3), (6, 3), (9, 4)])
def test_runs_equal_a_search_of_all_periods(spark, min_length, min_turns):
    rng = random.Random(min_length)
    texts = [" ".join(looping(rng, rng.choice([1, 30, 300]))) for _ in range(150)]
    texts += [None, "", " \n ", "a", "a " * 5000, " x " * 40, " ".join(map(str, range(30_000))), texts[0]]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    for row in collapse_runs(docs.repartition(3), min_length, min_turns).collect():
        words = [w for w in (row["text"] or "").replace("\n", " ").split(" ") if w]
        runs = plain_runs(words, min_length, min_turns) if row["doc_id"] != len(texts) - 2 else []
        assert [tuple(r) for r in row["runs"]] == runs
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_no_rows_and_too_few_turns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert collapse_runs(docs).columns == ["doc_id", "text", "runs", "collapsed"] and collapse_runs(docs).count() == 0
    with pytest.raises(ValueError):
        collapse_runs(docs, min_turns=2)
