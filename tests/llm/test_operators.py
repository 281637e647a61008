"""Every operator against a plain version of its rule, on small rows built here (all texts are made up)."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from amity.llm import (language, lines, mixing, neighbours, packing, personal_data, quality, simhash, spotsigs,
                       substrings)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, version string, size long, _mix string"
VOCABULARY = [a + b for a in ("ba", "do", "ki", "lu", "me", "so", "ta") for b in ("n", "r", "st", "lo", "mi", "pe")]


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(VOCABULARY) for _ in range(words))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Prose with copies, near copies, shared lines, nulls, blanks, ties and one very long text."""
    rng = random.Random(5)
    base = ["\n".join(prose(rng, rng.randint(3, 40)) for _ in range(rng.randint(1, 6))) for _ in range(40)]
    texts = [*base, *base[:6], None, "", " \n ", "x", "émigré 数 ñ" * 9, prose(rng, 40_000)]
    for text in base[6:12]:
        words = text.split(" ")
        words[len(words) // 2] = "changed"
        texts.append(" ".join(words))
    return [(i, t, None if i % 11 == 0 else "ab"[i % 2], None if i % 9 == 0 else f"s{i % 4}", 0, "v", 7, "m")
            for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_places_every_id_once(docs, rows):
    from tokenizers import Tokenizer

    path = packing.default_tokenizer()
    plain = Tokenizer.from_file(path)
    pieces = packing.pack_examples(docs, path).toPandas().sort_values(["doc_id", "start"])
    joined = pieces.groupby("doc_id")["ids"].apply(lambda parts: b"".join(map(bytes, parts)))
    for doc_id, text, *_ in rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert joined[doc_id] == np.array(ids, dtype="<u4").tobytes()
    sequences = pieces.sort_values("offset").groupby("sequence_id")
    assert all((g["length"].cumsum() - g["length"] == g["offset"]).all() for _, g in sequences)
    lengths = sequences["length"].sum()
    assert (lengths <= 2048).all() and all(n == 2048 or n & (n - 1) == 0 for n in lengths)


def test_packing_keeps_all_limits_for_uncut_examples(docs):
    limits = packing.Limits(tokens=300, segments=3, loss_tokens=200)
    pieces = packing.pack_examples(docs.withColumn("ask", docs["text"].substr(1, 50)), packing.default_tokenizer(),
                                   limits=limits, cut=False, prompt_col="ask").toPandas()
    used = pieces.groupby("sequence_id").agg({"length": "sum", "doc_id": "size", "loss_tokens": "sum"})
    assert (used <= [300, 3, 200]).all().all()


def test_mix_meets_targets(docs, rows):
    mixed = mixing.mix_sources(docs).select("doc_id", "source", "version", "_mix.*").toPandas()
    sizes = {i: len((t or "").split()) for i, t, *_ in rows}
    assert dict(zip(mixed["doc_id"], mixed["size"])) == sizes and set(mixed["version"]) == {"v"}
    assert mixed["copies"].between(0, 3).all()
    own = mixed.fillna({"source": "~"}).groupby("source")
    total = own["size"].sum()
    weights, targets = dict(zip(sorted(total.index), [5, 2, 1, 5, 2])), {}
    left, share = set(total.index), float(total.sum())
    while left:  # fill by weight, and share out again what a source cannot take
        level = share / sum(weights[s] for s in left)
        full = {s for s in left if level * weights[s] > 3 * total[s]}
        targets |= {s: 3.0 * total[s] for s in full} if full else {s: level * weights[s] for s in left}
        share -= sum(3 * total[s] for s in full)
        left = left - full if full else set()
    for source, group in own:
        assert group["target"].iloc[0] == pytest.approx(targets[source])
        taken = (group["size"] * group["copies"]).sum()
        assert abs(taken - targets[source]) <= group["size"].max() / 2 + 1


def test_nearest_neighbours_agree_with_all_distances(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 16)) * 3
    points = np.vstack([centres[i % 6] + rng.normal(size=16) for i in range(600)] + [centres[0]] * 5)
    data = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0] * 3)]
    table = spark.createDataFrame(data + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0")).toPandas()
    hits = 0
    for query, group in found.groupby("query_id"):
        distance = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        hits += len(set(np.lexsort((np.arange(len(points)), distance))[:10]) & set(group["vec_id"]))
        assert np.allclose(group["score"], distance[group["vec_id"]])
    assert hits >= 0.9 * 10 * found["query_id"].nunique() and found["query_id"].nunique() == 31


def test_language_of_mixed_and_empty_texts(spark):
    rng = random.Random(1)
    words = {"aa": ["kata", "mato", "sila", "voda"], "bb": ["thrum", "glyph", "crwth", "brynx"]}
    texts = [(i, " ".join(rng.choices(words[lang], k=60)), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    model = language.learn_languages(spark.createDataFrame(texts[:80], "doc_id long, text string, lang string"))
    probe = texts[80:] + [(200, None, "und"), (201, "12 !", "und"), (202, texts[0][1] * 3 + " " + texts[1][1], "aa")]
    found = language.predict_languages(spark.createDataFrame(probe, "doc_id long, text string, lang string"), model)
    found = {r["doc_id"]: r for r in found.collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in probe)
    assert set(found[202]["languages"]) == {"aa", "bb"} and 0.6 < found[202]["score"] < 0.9


def test_substrings_match_brute_force(docs, rows):
    found = {r["doc_id"]: r for r in substrings.remove_repeated_strings(docs).collect()}
    seen: set[bytes] = set()
    for doc_id, text, *_ in sorted(rows):
        data = (text or "").encode()
        windows = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = bytearray(len(data))
        for i, window in enumerate(windows):
            if window in seen:
                gone[i:i + 50] = b"\1" * 50
        seen.update(windows)
        assert bytes(found[doc_id]["kept"]) == bytes(b for b, g in zip(data, gone) if not g)
        runs = [r for r in bytes(gone).split(b"\0") if r]
        assert (found[doc_id]["n_removed"], found[doc_id]["n_spans"]) == (sum(gone), len(runs))


def test_substrings_are_found_in_every_bucket(spark, monkeypatch):
    monkeypatch.setattr(substrings, "BUCKET_BYTES", 1000)
    rng = random.Random(3)
    shared = [prose(rng, 30)[:80] for _ in range(40)]
    texts = [(i, f"{'<>'[i // 40]}{s}{'()'[i // 40]}") for i, s in enumerate(shared * 2)]
    found = {r["doc_id"]: r["n_removed"] for r in substrings.remove_repeated_strings(
        spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert found == {i: 80 * (i >= 40) for i in range(80)}


def test_lines_keep_the_earliest(spark):
    long = "one two three four five six seven eight nine ten eleven"
    texts = [(1, long + "\nshort line"), (2, long.replace("five", "5") + "\nshort line\nnew"), (3, None), (4, ""),
             (5, long + " twelve\n\n" + long.replace("five", "5").replace("nine", "9")), (6, long.replace("one ", "")),
             (7, "short lines"), (8, " ".join(reversed(long.split())))]
    found = {r["doc_id"]: r["text"] for r in lines.drop_repeated_lines(
        spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    # document 5 keeps its blank line
    assert found == {1: long + "\nshort line", 2: "new", 3: None, 4: "", 5: "", 6: "", 7: "short lines",
                     8: texts[-1][1]}


def test_near_lines_match_all_pairs(spark):
    rng = random.Random(11)
    texts = []
    for _ in range(25):
        base = [rng.choice("abc") + rng.choice("xyz") for _ in range(rng.randint(10, 14))]
        # the same pairs of neighbours in another order
        swapped = [*base[:4], "and", "p", "and", "q", "and", *base[4:]]
        family = [base, swapped, [{"p": "q", "q": "p"}.get(w, w) for w in swapped]]
        for _ in range(12):
            words = list(rng.choice(family[:3]))
            at = rng.randrange(len(words))
            words[at:at + rng.randint(0, 1)] = rng.choice([[], ["new"], ["and"]])
            family.append(words)
        rng.shuffle(family)
        texts += family
    rng.shuffle(texts)
    expected = {}
    for i, b in enumerate(texts):
        def near(a: list[str]) -> bool:
            front = next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
            return any(a[front + m:] == b[front + n:] for m, n in ((0, 0), (0, 1), (1, 0), (1, 1)))

        expected[i] = any(a == b or (min(len(a), len(b)) >= 10 and near(a)) for a in texts[:i])
    found = lines.drop_repeated_lines(
        spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"))
    assert {r["doc_id"]: r["text"] == "" for r in found.collect()} == expected


@pytest.mark.parametrize("bucket", [4096, 2])
def test_simhash_links_match_all_pairs(spark, docs, rows, bucket):
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs, bucket=bucket).collect()}
    marks = {i: found[i]["fingerprint"] % 2**64 for i, *_ in rows}
    words = (rows[0][1] or "").lower().split()
    shingles = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    assert marks[0] == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in shingles) > len(shingles))
    parent = {i: i for i in marks}
    for _ in marks:
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= 3:
                    parent[a] = parent[b] = min(parent[a], parent[b])
    assert {i: r["component_id"] for i, r in found.items()} == parent


def test_fingerprints_of_edited_texts(docs, rows):
    found = {r["doc_id"]: r for r in spotsigs.with_next(docs).collect()}
    order = sorted(rows, reverse=True)
    for row, following in zip(order, order[1:] + order[:1]):
        assert found[row[0]]["next_text"] == (following[1] or "")
    same = {}
    for r in found.values():
        assert same.setdefault(r["text"], r["found"]) == r["found"]


def test_fingerprints_link_near_copies_in_any_language(spark):
    # made-up words; few texts are Greek or Chinese, so their common words are rare among all
    rng = random.Random(6)
    greek = ["".join(rng.choices("αβγδεικλμνοπρστ", k=5)) for _ in range(400)]
    chinese = [chr(0x4E00 + i) for i in range(600)]
    texts = [prose(rng, 200) for _ in range(40)]
    for gap, words in ((" ", greek), ("", chinese)):
        for _ in range(5):
            text = rng.choices(words, k=200)
            texts += [gap.join(text), gap.join([*text[:100], words[0], *text[101:]])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in spotsigs.near_duplicates(spotsigs.with_next(docs)).collect()}
    assert found == {i: i if i < 40 else i - i % 2 for i in range(len(texts))}


@pytest.mark.parametrize("open_pairs", [1, 0])
def test_similar_signature_sets_match_all_pairs(spark, monkeypatch, open_pairs):
    monkeypatch.setattr(spotsigs, "OPEN_PAIRS", open_pairs)
    rng = random.Random(8)
    sets = [set(rng.sample(range(-500, 500), rng.randint(1, 30))) for _ in range(60)]
    for _ in range(150):  # chains of copies with a few changes each
        near = set(rng.choice(sets)) ^ set(rng.sample(range(-500, 500), rng.randint(0, 3)))
        sets.append(near or {1})
    table = spark.createDataFrame([(i, sorted(s)) for i, s in enumerate(sets)], "doc_id long, found array<int>")
    found = {r["doc_id"]: r["component_id"] for r in spotsigs.near_duplicates(table).collect()}
    lowest = list(range(len(sets)))
    similar = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if len(a & b) >= 0.8 * len(a | b)]
    for _ in sets:
        for i, j in similar:
            lowest[i] = lowest[j] = min(lowest[i], lowest[j])
    assert found == dict(enumerate(lowest)) and len(set(lowest)) < len(sets) - 50


def test_quality_keeps_good_texts(spark, rows):
    rng = random.Random(2)
    texts = [(i, prose(rng, 80)) for i in range(200)] + [(i, prose(rng, 40).replace("a", "#@")) for i in range(200, 240)]
    table = spark.createDataFrame(texts + [(300, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(0, 240, 3)] + [(1, None)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in quality.resample(table, labels).where("kept").collect()}
    assert kept >= set(range(200)) and not kept & set(range(200, 240))
    ten = quality.resample(table, labels, k=10, sharpness=1.0)
    assert ten.where("kept").count() == 10
    assert quality.resample(table, labels.limit(0)).where("NOT kept").isEmpty()


def test_personal_data_rules_and_looser_spellings(spark):
    # invented addresses and numbers; 4111111111111111 is the usual test card
    text = "write a.b@c.example.com, 10.0.0.300 or 10.0.0.30, pay 4111 1111 1111 1111, call +1 (555) 010-9999"
    assert personal_data.strict_spans(text) == [(0, 6, 23), (1, 39, 48), (2, 54, 73), (3, 80, 97)]
    rng = random.Random(4)
    rows = [(i, f"{prose(rng, 5)} write {rng.choice(VOCABULARY)}@{rng.choice(VOCABULARY)}.example {prose(rng, 3)} "
                f"{rng.randrange(10**4):04d}.{rng.randrange(10**4):04d}.1234.5670 end") for i in range(400)]
    rows += [(1000, "please write someone at place dot example today"), (1001, None), (1002, "")]
    found = {r["doc_id"]: r for r in personal_data.personal_data(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(s)[0] for s in found[1000]["spans"]] == [0] and not found[1000]["strict"]
    assert found[1001]["spans"] == found[1002]["spans"] == []


def test_personal_data_trees_learn_from_every_example(spark, monkeypatch):
    # made-up addresses
    texts = [(i, f"Please write to person{i}@mail{i % 7}.example.org before noon") for i in range(2500)]
    found = personal_data.propose(spark.createDataFrame(texts, "doc_id long, text string")).localCheckpoint()
    learnt, fit = [], personal_data.GBTClassifier.fit

    def counted(self, rows):
        learnt.append(rows.count())
        return fit(self, rows)

    monkeypatch.setattr(personal_data.GBTClassifier, "fit", counted)
    personal_data.accept_loose(found)
    given = found.where("xxhash64(doc_id) % 3 <> 0").selectExpr("sum(size(examples)) + sum(size(filter(impossible, x -> x)))")
    assert learnt == [given.first()[0]] and learnt[0] > 15_000


def test_personal_data_in_many_loose_spellings(spark):
    # all addresses and numbers are made up for the test
    rng = random.Random(5)

    def card(gap: str, valid: bool = True) -> str:
        start = "".join(rng.choices("0123456789", k=15))
        last = next(d for d in "0123456789" if personal_data.luhn(start + d) == valid)
        return gap.join((start + last)[i:i + 4] for i in range(0, 16, 4))

    def phone(form: str) -> str:
        return form.format(rng.randrange(200, 999), rng.randrange(200, 999), rng.randrange(10**4))

    def address(at: str, dot: str) -> str:
        return f"{rng.choice(VOCABULARY)}.{rng.randrange(10, 99)}{at}{rng.choice(VOCABULARY)}{dot}example{dot}com"

    def ip(dot: str, top: int = 255) -> str:
        return dot.join(str(rng.randint(top - 255, top)) for _ in range(4))

    strict = [lambda: address("@", "."), lambda: ip("."), lambda: card(""), lambda: phone("+1 ({}) {}-{:04d}")]
    loose = [lambda: address(*rng.choice([(" at ", " dot "), ("(at)", "(dot)")])), lambda: ip(" . "),
             lambda: card(rng.choice("./")), lambda: phone(rng.choice(["({}) {}-{:04d}", "{}-{}-{:04d}", "{}.{}.{:04d}"]))]
    wrong = [lambda: "us at example.com", lambda: ip(" . ", 600), lambda: card(".", False), lambda: "12-05-2021"]
    spans = [(group, kind, make[kind]()) for group, make in enumerate((strict, loose, wrong))
             for kind in range(4) for _ in range(300)]
    texts = [(i, f"{prose(rng, 5)} {span} {prose(rng, 3)}") for i, (_, _, span) in enumerate(spans)]
    found = {r["doc_id"]: [(s["kind"], texts[r["doc_id"]][1][s["start"]:s["end"]]) for s in r["spans"]]
             for r in personal_data.personal_data(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    for kind in range(4):
        hits = [sum(found[i] == [(k, span)] for i, (g, k, span) in enumerate(spans) if (g, k) == (group, kind))
                for group in range(2)]
        assert hits[0] == 300 and hits[1] >= 290, (kind, hits)
    assert sum(bool(found[i]) for i, (group, _, _) in enumerate(spans) if group == 2) <= 12


def test_empty_tables(spark, nothing):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    results = [packing.pack_examples(nothing, packing.default_tokenizer()), mixing.mix_sources(nothing),
               neighbours.nearest_neighbours(vectors, vectors), substrings.remove_repeated_strings(nothing),
               language.predict_languages(nothing, language.learn_languages(nothing)),
               lines.drop_repeated_lines(nothing), simhash.near_duplicates(nothing), spotsigs.with_next(nothing),
               spotsigs.near_duplicates(spark.createDataFrame([], "doc_id long, found array<int>")),
               quality.resample(nothing, labels), personal_data.personal_data(nothing)]
    assert [r.count() for r in results] == [0] * len(results)


def test_pipeline_packs_clean_documents(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() > 100


def test_line_search_is_quick_for_very_long_lines(spark):
    words = [str(i) for i in random.Random(9).sample(range(10**6), 20_000)]
    changed = [*words[:9_000], "changed", *words[9_001:]]
    found = lines.drop_repeated_lines(spark.createDataFrame(
        [(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")).select("doc_id", "_dropped")
    assert {r["doc_id"]: r["_dropped"] for r in found.collect()} == {1: [], 2: [0]}
