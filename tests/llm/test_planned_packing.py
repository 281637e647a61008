"""Planned packing: every id is placed once, and no sequence holds too much (all texts are made up)."""

from __future__ import annotations

import random
from bisect import bisect_left, insort

import numpy as np
import pytest

from amity.llm.packing import default_tokenizer
from amity.llm.planned_packing import pack_by_plan, plan_sequences, run_planned_packing


def best_fit(lengths: list[int], capacity: int) -> int:
    """How many sequences best fit needs when it takes one piece after another, longest first."""
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        at = bisect_left(rooms, length)
        insort(rooms, (rooms.pop(at) if at < len(rooms) else capacity) - length)
    return len(rooms)


def test_plan_fills_sequences_without_gaps():
    rng = random.Random(4)
    counts = {rng.randint(1, 50): rng.randint(1, 400) for _ in range(30)} | {50: 7}
    plan, used, places = plan_sequences(counts, 50), {}, 0
    for n, move in enumerate(plan.itertuples()):
        end = plan["place"][n + 1] if n + 1 < len(plan) else sum(counts.values())
        assert move.place == places
        for item in range(end - move.place):
            sequence = move.sequence + item // move.each
            assert used.get(sequence, 0) == move.offset + item % move.each * move.length
            used[sequence] = used.get(sequence, 0) + move.length
        places = end
    assert max(used.values()) <= 50 and sum(used.values()) == sum(length * n for length, n in counts.items())
    assert len(used) == best_fit([length for length, n in counts.items() for _ in range(n)], 50)


def test_plan_does_not_grow_with_the_number_of_documents():
    counts = {length: 10**12 + length for length in range(1, 2049)}
    assert len(plan_sequences(counts, 2048)) < 10_000


def test_every_id_lies_in_one_place(spark):
    from tokenizers import Tokenizer

    rng = random.Random(8)
    texts = [" ".join(rng.choices(["stone", "river", "émigré", "数"], k=rng.choice([1, 3, 3, 3, 80, 3000]))) for _ in range(90)]
    rows = [(2**60 + i, t) for i, t in enumerate([*texts, None, "", texts[0], "\n"])]
    plain = Tokenizer.from_file(default_tokenizer())
    docs = spark.createDataFrame([(*r, "s", 1) for r in rows], "doc_id long, text string, length string, task int")
    packed = pack_by_plan(docs.repartition(4), default_tokenizer(), capacity=500).toPandas().sort_values(["doc_id", "piece"])
    joined = packed.groupby("doc_id")["ids"].apply(lambda parts: b"".join(map(bytes, parts)))
    assert all(joined[i] == np.array(plain.encode(t or "", add_special_tokens=False).ids + [0], dtype="<u4").tobytes()
               for i, t in rows)
    assert (packed["start"] == packed["piece"] * 500).all()
    packed = packed.sort_values("offset")
    sequences = packed.groupby("sequence_id")["length"]
    assert (sequences.cumsum() - packed["length"] == packed["offset"]).all() and (sequences.sum() <= 500).all()
    assert len(sequences) <= packed["length"].sum() / 500 * 1.05 + 1


def test_unnamed_and_repeated_rows_and_no_rows(spark):
    schema = "doc_id long, text string"
    packed = pack_by_plan(spark.createDataFrame([(None, "a"), (None, None), (3, "b"), (3, "b")], schema),
                          default_tokenizer()).toPandas()
    assert packed["doc_id"].isna().sum() == 2 and packed["sequence_id"].nunique() == 1
    assert sorted(packed["offset"]) == list(np.cumsum([0, *packed.sort_values("offset")["length"]])[:-1])
    assert pack_by_plan(spark.createDataFrame([], schema), default_tokenizer()).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_table_is_packed(spark, sf0001, odd, folder):
    packed = run_planned_packing(spark, sf0001 if folder == "sf0.001" else odd).toPandas()
    docs = spark.read.parquet(f"{sf0001 if folder == 'sf0.001' else odd}/documents.parquet")
    assert (packed["piece"] == 0).sum() == docs.count()
    assert packed.groupby("sequence_id")["length"].sum().max() <= 2048
