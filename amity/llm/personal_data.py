"""Find personal data: strict rules, and boosted trees for looser spellings.

Strict rules find e-mail addresses, IP addresses, card numbers and phone numbers by
pattern and check (number range, Luhn digit, digit count).  Generators with high
recall propose further, overlapping spans: spelt-out addresses, numbers with
other separators, phone numbers without a plus sign.  Gradient-boosted trees score
these by their format and surroundings.  They learn from the corpus itself: spans
found by the rules, rewritten in the looser spellings, are positive.  Negative are
the same spans spoilt on purpose, those of another kind, and proposals that cannot
be personal data, such as card numbers with a wrong check digit.  All other
proposals may be either and teach nothing.  For each kind the lowest threshold that
keeps the wanted precision on held-out examples decides.

Spans are counted in code points.  Null and empty texts have none; without
positive and negative examples only the rules apply.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.llm.common import checkpointed, text_or_empty
from amity.workspace import read_table

KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.99
#: Thresholds are told apart in steps of one part in this many.
STEPS = 10_000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

#: Generators of looser spellings, in the order of KINDS.
_LOOSE = (
    # a full stop and a space before anything but a small letter end a sentence
    re.compile(r"[\w.%+-]{1,64} ?(?:[(\[]at[)\]]| at |@) ?[\w-]{1,64}"
               r"(?:(?: ?[(\[]dot[)\]] ?| dot | \. |\. (?=[a-z])|\.)[\w-]{1,64})+"),
    re.compile(r"(?<![\w.])[0-9]{1,3}(?: ?[.,] ?[0-9]{1,3}){3}(?![\w.])"),
    re.compile(r"(?<!\w)[0-9]{4}(?:[ ._/-]?[0-9]{4}){3}(?:[ ._/-]?[0-9]{1,3})?(?!\w)"),
    re.compile(r"(?<![\w+])(?:\(?[0-9]{2,4}\)?[ .-]{1,2}){2,4}[0-9]{3,4}(?!\w)"),
)
_DATE = re.compile(r"(?:0[1-9]|[12][0-9]|3[01])([ .-])(?:0[1-9]|[12][0-9]|3[01])\1(?:19|20)[0-9]{2}")
_HINTS = tuple(re.compile(p, re.IGNORECASE) for p in (
    r"mail|contact|write", r"\bip\b|host|server|address", r"card|visa|pay", r"phone|tel|call|fax|mobile"))


def luhn(digits: str) -> bool:
    """Whether a number passes the check-digit rule of card numbers."""
    weighted = [int(d) * (1 + i % 2) for i, d in enumerate(digits[::-1])]
    return sum(v - 9 if v > 9 else v for v in weighted) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all spans that the rules accept, by kind and start."""
    spans = [(0, *s) for s in _emails(text)]
    if not _DIGIT.search(text):
        return spans
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            spans.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append((2, *m.span()))
    if "+" in text:
        spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_DIGIT.findall(m[0])) <= 15]
    return spans


def loose_spans(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Proposed spans that touch none of ``taken``."""
    kinds = [1, 2, 3] if _DIGIT.search(text) else []
    if "@" in text or "dot" in text or "(at" in text or "[at" in text:
        kinds = [0, *kinds]
    return [(k, *m.span()) for k in kinds for m in _LOOSE[k].finditer(text)
            if not any(s < m.end() and m.start() < e for _, s, e in taken)]


def impossible(kind: int, span: str) -> bool:
    """Whether a proposed span cannot be personal data of its kind."""
    groups = re.findall(r"[0-9]+", span)
    digits = "".join(groups)
    if kind == 0:
        top = re.split(r"[^\w-]+", span)[-1]
        return len(top) < 2 or top.isdecimal()
    if kind == 1:
        # numbers with a comma and a space between them are a list
        return ", " in span or max(map(int, groups)) > 255
    if kind == 2:
        return not luhn(digits)
    return not 8 <= len(digits) <= 15 or bool(_DATE.fullmatch(span))


def span_features(kind: int, before: str, span: str, after: str) -> list[float]:
    """Format and surroundings of a span as numbers."""
    digits = "".join(_DIGIT.findall(span))
    groups = re.findall(r"[0-9]+", span)
    return [float(v) for v in (
        kind, len(span), len(digits), len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0),
        max((int(g) for g in groups if len(g) < 5), default=0), len(digits) >= 12 and luhn(digits),
        sum(c.isalpha() for c in span), len(set(span) - set(digits)), span.count("."), "(" in span, " " in span,
        before[-1:].isalnum(), after[:1].isalnum(), bool(_HINTS[kind].search(before)),
        "@" in span, span.count(","), ". " in span.replace(" . ", ""), impossible(kind, span))]


def _respelt(kind: int, span: str) -> list[str]:
    """A strict span in looser spellings."""
    if kind == 0:
        name, host = span.split("@")
        return [name + at + host.replace(".", dot) for at, dot in (
            (" at ", " dot "), ("(at)", "(dot)"), (" [at] ", " [dot] "), (" at ", "."), (" (at) ", "."), ("@", " . "), ("@", ". "))]
    if kind == 1:
        return [span.replace(".", dot) for dot in (" . ", ". ", " .", ",")]
    digits = "".join(_DIGIT.findall(span))
    if kind == 2:
        return [gap.join(re.findall("[0-9]{1,4}", digits)) for gap in ("", " ", "-", ".", "/", "_")]
    groups = re.findall(r"[0-9]+", span)[1:]
    if sum(map(len, groups)) < 8 or max(map(len, groups)) > 4:
        groups = [digits[-10:-7], digits[-7:-4], digits[-4:]]
    return [f"({groups[0]}) {'-'.join(groups[1:])}", *[gap.join(groups) for gap in "-. "]]


def _spoilt(kind: int, span: str) -> list[str]:
    """A respelt span changed so that it is no personal data any more."""
    if kind == 0:
        # without a name, only a place is left
        host = re.split(r" ?[(\[]at[)\]] ?| at |@", span)[-1]
        labels = re.split(r" ?[(\[]dot[)\]] ?| dot | ?\. ?", host)
        return ["us at " + ".".join(labels), "look at " + ". ".join(labels)]
    if kind == 1:
        first = re.match("[0-9]+", span)[0]
        return [str(int(first) % 256 + 256 * (1 + len(span) % 2)) + span[len(first):], ", ".join(re.findall("[0-9]+", span))]
    if kind == 2:
        return [span[:-1] + str((int(span[-1]) + 1 + len(span) % 9) % 10)]
    digits = "".join(_DIGIT.findall(span))
    gap = span[-5] if span[-5] in " .-" else "-"
    date = f"{int(digits[:3]) % 28 + 1:02d}{gap}{int(digits[3:6]) % 12 + 1:02d}{gap}{1950 + int(digits[-4:]) % 80}"
    return [date, gap.join([span, digits[-4:], digits[:4]])]


def examples_of(kind: int, span: str) -> Iterator[tuple[float, int, str]]:
    """(label, kind, spelling) of the examples that a strict span gives, as the generators would propose them."""
    for respelt in _respelt(kind, span):
        for other, pattern in enumerate(_LOOSE):
            if pattern.fullmatch(respelt):
                yield float(other == kind), other, respelt
        if _LOOSE[kind].fullmatch(respelt):
            yield from ((0.0, kind, s) for s in _spoilt(kind, respelt) if _LOOSE[kind].fullmatch(s))


_SPAN = "array<struct<kind:int,start:long,end:long>>"
_FOUND = (f"doc_id long, strict {_SPAN}, loose {_SPAN}, features array<array<double>>, impossible array<boolean>, "
          "examples array<struct<label:double,x:array<double>>>")


def propose(docs: DataFrame) -> DataFrame:
    """Strict and loose spans of every row, with the features of the loose ones and of the examples that the strict ones give."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                strict = strict_spans(text)
                loose = loose_spans(text, strict)

                def features(kind, start, end, span=None):
                    return span_features(kind, text[max(0, start - 30):start], span or text[start:end], text[end:end + 5])

                rows.append((doc_id, strict, loose, [features(*s) for s in loose],
                             [impossible(k, text[start:end]) for k, start, end in loose],
                             [(label, features(k, start, end, span)) for kind, start, end in strict
                              for label, k, span in examples_of(kind, text[start:end])]))
            yield pd.DataFrame(rows, columns=["doc_id", "strict", "loose", "features", "impossible", "examples"])

    return docs.select("doc_id", text_or_empty().alias("text")).mapInPandas(find, _FOUND)


def accept_loose(found: DataFrame, precision: float = PRECISION) -> DataFrame | None:
    """``doc_id`` and ``span`` of the loose spans that the trees accept, or None without examples.

    The trees learn from the examples of two thirds of the documents; those of all others set the thresholds.
    """
    loose = found.select("doc_id", F.explode(F.arrays_zip("loose", "features", "impossible")).alias("c")).select(
        "doc_id", F.col("c.loose").alias("span"), F.col("c.features").alias("x"), "c.impossible")
    made = found.select("doc_id", F.explode("examples").alias("e")).select("doc_id", "e.*")
    impossible_ones = loose.where("impossible").select("doc_id", F.lit(0.0).alias("label"), "x")
    examples = checkpointed(made.select("doc_id", "label", "x").unionByName(impossible_ones).select(
        "label", F.col("x")[0].cast("int").alias("kind"), (F.xxhash64("doc_id") % 3 == 0).alias("held"),
        array_to_vector("x").alias("vector")))
    train = examples.where("NOT held")
    if train.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=15, maxDepth=4,
                          minInstancesPerNode=20, seed=7).fit(train)
    chance = vector_to_array("probability")[1]
    held = (model.transform(examples.where("held")).select("kind", "label", chance.alias("chance"))
            .groupBy("kind", F.floor(F.col("chance") * STEPS).alias("step"))
            .agg(F.min("chance").alias("chance"), F.sum("label").alias("right"), F.count("*").alias("n")).toPandas())
    limits = []
    for kind in range(len(KINDS)):
        own = held[held["kind"] == kind].sort_values("chance", ascending=False)
        good = own["chance"][own["right"].cumsum() / own["n"].cumsum() >= precision]
        limits.append(max(float(good.min()), 0.5) if len(good) else 2.0)
    limit = F.element_at(F.array(*map(F.lit, limits)), F.col("span.kind") + 1)
    scored = model.transform(loose.where("NOT impossible").withColumn("vector", array_to_vector("x")))
    return scored.where(chance >= limit).select("doc_id", "span")


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``strict`` spans and all ``spans``, each ordered by kind and start."""
    found = checkpointed(propose(docs))
    accepted = accept_loose(found)
    if accepted is None:
        return found.select("doc_id", "strict", F.col("strict").alias("spans"))
    more = accepted.groupBy("doc_id").agg(F.collect_set("span").alias("more"))
    return found.join(more, "doc_id", "left").select("doc_id", "strict", F.when(
        F.col("more").isNull(), F.col("strict")).otherwise(F.array_sort(F.concat("strict", "more"))).alias("spans"))


def spans_text(spans: str) -> Column:
    """Spans as comma-joined ``kind:start:end``."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by the strict rules, their digest, and all spans."""
    found = personal_data(read_table(spark, folder, "documents"))
    kinds = F.col("strict.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}")
              for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(spans_text("strict"), 256).alias("base_sha256"),
                        spans_text("spans").alias("spans"))
