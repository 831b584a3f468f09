"""Find personal data: fixed formats first, then whatever a trained model takes for the same kind of thing.

Fixed formats miss keys, numbers written in an unusual way and disguised
addresses. Generators with high recall propose such spans, overlaps
included. Boosted trees judge each one by its format and its neighbourhood.
They learn from proposals whose nature is certain, and a threshold per kind,
set on proposals kept back from learning, decides what is reported.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeflow.llm import boosting

#: Texts that the model learns from, and proposals in them, each the first by hash.
SAMPLE_ROWS, SAMPLE_SPANS = 20_000, 100_000
#: Share of reported proposals that must be right on the part kept back.
PRECISION = 0.95

FORMATS = ("email", "ip", "card", "phone")
PROPOSED = ("secret", "number", "address")

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Every format and proposal holds at least one of these characters.
SIGNS = re.compile(r"[0-9@=:(\[]")
AT = re.compile(r"(?i)@|[(\[]\s?at\s?[)\]]")
SECRET = re.compile(r"(?<![\w+/=-])[A-Za-z0-9+/_-]{16,}+={0,2}")
ASSIGNED = re.compile(r"""(?i)\b(?:token|secret|passw(?:or)?d|pwd|(?:api|access|private)[ _-]?key)\b["']?\s*[:=]\s*["']?([^\s"'<>]{6,})""")
NAMED = re.compile(r"""(?i)(?:token|secret|passw(?:or)?d|pwd|key)["']?\s*[:=]\s*["']?\Z""")
NUMBER = re.compile(r"(?<![\w.])[+(]?[0-9](?:[\x20().-]{0,3}[0-9]){6,}+")
ADDRESS = re.compile(
    r"(?i)(?<![\w.%+-])[a-z0-9._%+-]{1,64}\s?(?:@|[(\[]\s?at\s?[)\]])\s?[a-z0-9-]+(?:\s?(?:\.|[(\[]\s?dot\s?[)\]])\s?[a-z0-9-]+)+"
)

Span = tuple[int, int, str]
DIGITS = frozenset("0123456789")


def luhn(number: str) -> bool:
    """Whether the digits pass the check of payment cards."""
    digits = [int(c) for c in reversed(number) if c in DIGITS]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Works from each ``@`` outwards, in time linear in the text whatever stands between."""
    done, at = 0, text.find("@")
    while at >= 0:
        first = at
        while first > done and text[first - 1] in LOCAL:
            first -= 1
        domain = DOMAIN.match(text, at + 1)
        if first < at and domain:
            yield first, (done := domain.end())
        else:
            done = max(done, at + 1)
        at = text.find("@", max(at + 1, done))


def fixed_formats(text: str) -> list[Span]:
    """Valid email, network, card and phone spans, by start and then in that order of kinds."""
    found = [(a, b, "email") for a, b in _emails(text)]
    for m in IP.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append((*m.span(), "ip"))
    for m in CARD.finditer(text):
        if 14 <= sum(c.isdigit() for c in m[0]) <= 19 and luhn(m[0]):
            found.append((*m.span(), "card"))
    for m in PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((*m.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], FORMATS.index(s[2])))


def propose(text: str) -> list[Span]:
    """Anything that might be personal; spans may overlap."""
    found = {(*m.span(), "secret") for m in SECRET.finditer(text) if any(c.isdigit() for c in m[0])}
    found |= {(*m.span(1), "secret") for m in ASSIGNED.finditer(text)}
    found |= {(*m.span(), "number") for m in NUMBER.finditer(text)}
    if AT.search(text):
        found |= {(*m.span(), "address") for m in ADDRESS.finditer(text)}
    return sorted(found)


def describe(text: str, span: Span) -> list[float]:
    """Format and neighbourhood of a proposal as numbers."""
    a, b, kind = span
    body, before, after = text[a:b], text[max(0, a - 12) : a], text[b : b + 2]
    digits = sum(c in DIGITS for c in body)
    letters = sum(c.isalpha() for c in body)
    runs = re.findall(r"[0-9]+", body)
    turns = sum(x.isdigit() != y.isdigit() for x, y in zip(body, body[1:]))
    return [
        PROPOSED.index(kind), len(body), digits, letters / len(body), turns / len(body), len(set(body)),
        len(runs), max(map(len, runs), default=0), body.count("."), body.count("-") + body.count(" "),
        body.startswith("+"), "(" in body, luhn(body) if digits else 0, sum(c in "abcdefABCDEF" for c in body) / len(body),
        before[-1:] in ("'", '"'), "=" in before or ":" in before, after[:1] in ("'", '"'), before[-1:].isspace(),
    ]


class Cover:
    """Tells in little time whether any of many spans overlaps another one."""

    def __init__(self, spans: list[Span]):
        ordered = sorted(spans)
        self.starts = [s[0] for s in ordered]
        self.ends = list(accumulate((s[1] for s in ordered), max))

    def overlaps(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return before > 0 and self.ends[before - 1] > start


def outermost(known: list[Span], proposed: list[Span]) -> list[Span]:
    """The proposed spans that no known or larger one covers, by start; of equal ones the first."""
    reach, chosen = -1, []
    ranked = [*((a, -b, 0, kind) for a, b, kind in known), *((a, -b, 1, kind) for a, b, kind in proposed)]
    for a, b, new, kind in sorted(ranked):
        if -b > reach:
            reach = -b
            if new:
                chosen.append((a, -b, kind))
    return chosen


def certain(text: str, span: Span, known: Cover) -> int | None:
    """1 or 0 where the nature of a proposal is plain, else nothing.

    Valid fixed formats and values assigned to a named key are personal; card
    and network numbers that fail their check, dates and plain words are not.
    """
    a, b, kind = span
    if known.overlaps(a, b) or (kind == "secret" and NAMED.search(text[max(0, a - 24) : a])):
        return 1
    digits = sum(c in DIGITS for c in text[a:b])
    if kind == "number" and (digits == 8 or digits >= 14):
        return 0
    return 0 if kind == "secret" and digits <= 2 else None


@dataclass
class Detector:
    trees: boosting.BoostedTrees
    thresholds: dict[str, float]

    def find(self, text: str, known: list[Span]) -> list[Span]:
        """Proposals above their kind's threshold that no known or longer span covers."""
        spans = propose(text)
        if not spans:
            return []
        chance = self.trees.probability(np.array([describe(text, s) for s in spans], float))
        return outermost(known, [s for s, p in zip(spans, chance.tolist()) if p >= self.thresholds[s[2]]])


def learn_detector(docs: DataFrame) -> Detector | None:
    """Fit on the certain proposals of a bounded sample of texts; nothing if they are all of one nature.

    The sample is found by its hashes alone, so no task gathers the texts of
    others. Equal rows count once.
    """
    texts = docs.where(F.col("text").rlike(SIGNS.pattern))
    texts = texts.select(F.xxhash64("doc_id", "text").alias("turn"), "text")
    last = texts.select("turn").orderBy("turn").limit(SAMPLE_ROWS).agg(F.max("turn")).first()[0]
    sample = texts.where(F.col("turn") <= F.lit(last)).dropDuplicates(["turn"]).select("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, labels = [], []
            for text in batch.column("text").to_pylist():
                known = Cover(fixed_formats(text))
                for span in propose(text):
                    if (label := certain(text, span, known)) is not None:
                        rows.append([float(v) for v in describe(text, span)])
                        labels.append(label)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.list_(pa.float64())), pa.array(labels, pa.int32())], ["features", "label"]
            )

    found = sample.mapInArrow(run, "features array<double>, label int")
    found = found.orderBy(F.xxhash64("features", "label")).limit(SAMPLE_SPANS).toPandas()
    y = found["label"].to_numpy(float)
    if len(y) < 20 or y.min() == y.max():
        return None
    x = np.array(found["features"].tolist())
    order = np.lexsort(x.T)  # the same split whatever order the rows arrive in
    x, y, back = x[order], y[order], np.arange(len(y)) % 4 == 0
    trees = boosting.fit(x[~back], y[~back])
    chance, thresholds = trees.probability(x[back]), {}
    for i, kind in enumerate(PROPOSED):
        own = x[back][:, 0] == i
        thresholds[kind] = _threshold(chance[own], y[back][own])
    return Detector(trees, thresholds)


def _threshold(chance: np.ndarray, y: np.ndarray) -> float:
    """The lowest threshold from 0.5 on at which enough proposals are right."""
    for cut in np.arange(0.5, 1, 0.05):
        if (chance >= cut).any() and y[chance >= cut].mean() >= PRECISION:
            return float(cut)
    return 0.95


def find_personal_data(docs: DataFrame, detector: Detector | None, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep``, then ``known`` and ``found``: spans as structs of kind, start and end.

    Places count code points, the end exclusive. ``known`` are valid fixed
    formats, ``found`` what the detector adds. Null and empty texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(detector)
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, found = [], []
            for value in batch.column(len(keep)):
                body = value.as_py() or ""
                fixed = fixed_formats(body) if SIGNS.search(body) else []
                more = shared.value.find(body, fixed) if shared.value and SIGNS.search(body) else []
                for out, spans in ((known, fixed), (found, more)):
                    out.append([{"kind": k, "start": a, "end": b} for a, b, k in spans])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keep)], pa.array(known, span), pa.array(found, span)], [*keep, "known", "found"]
            )

    columns = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    spans = "array<struct<kind:string,start:int,end:int>>"
    return docs.select(*keep, docs[text].alias("_text")).mapInArrow(run, f"{columns}, known {spans}, found {spans}")

