"""Source audit, fingerprints and dataset proofs against brute force, on small invented tables with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from storeflow.llm import divergence, fingerprints, merkle

SCHEMA = "doc_id bigint, text string, lang string, source string, n int, tree int, size int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    words = [f"{a}{b}é" if a == "q" else f"{a}{b}" for a in "abcdefq" for b in "xyzXYZ"]
    made = [
        (i, " ".join(rng.choices(words[: 10 + i % 30], k=40)) + "; 12", rng.choice(["en", "de", None]), rng.choice(["web", "news", "", None]), i, 1, 2)
        for i in range(150)
    ]
    return [*made, made[3], (None, None, "xx", "a", 0, 1, 2), (151, "", "xx", "b", 0, 1, 2), (None, "one two", "en", "web", None, None, None)]


def _h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_divergence(spark, rows):
    uses, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        uses[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
        groups[lang or ""].add(source or "")
    want = set()
    for lang, sources in groups.items():
        terms = sorted(t for t, n in docs[lang].items() if n >= 10)

        def shares(counts):
            total = sum(counts[t] for t in terms)
            return [1 + 10**9 * (counts[t] + 2) // (total + 2 * len(terms)) for t in terms]

        of = {s: shares(uses[lang, s]) for s in sources}
        whole = shares(sum((uses[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(o, sum((p - q) ** 2 // (p + q) for p, q in zip(of[s], of[o]))) for o in sources - {s}]
            own = [(t, (p - q) ** 2 // (p + q)) for t, p, q in zip(terms, of[s], whole) if uses[lang, s][t] and p > q]
            for part, items, last in (("pair", pairs, None), ("term", own, 10)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:last]
                want |= {(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(ranked)}
    got = divergence.divergence(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_h("".join(levels[-1][i : i + 2])) for i in range(0, len(levels[-1]), 2)])
    return levels


@pytest.mark.parametrize("height", [2, 10])
def test_proofs(spark, rows, height):
    """Trees of one and of several records; a changed row no longer leads to the root."""
    values = ["doc_id", "lang", "text"]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = merkle.leaf_digest(F.col("doc_id"), F.col("lang"), F.when(F.col("doc_id") == 5, "other").otherwise(F.col("text")))
    got = merkle.prove(docs, values, found=found, height=height).collect()
    groups = defaultdict(list)
    for i, text, lang, *_ in rows:
        parts = ("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, lang, text))
        groups[lang].append((i is not None, i or 0, _h("".join(parts))))
    trees = [_levels([leaf for *_, leaf in sorted(groups[g])]) for g in sorted(groups, key=lambda g: (g is not None, g or ""))]
    top = _levels([t[-1][0] for t in trees])
    want = Counter()
    for number, tree in enumerate(trees):
        for place, leaf in enumerate(tree[0]):
            way = []
            for levels, at in ((tree, place), (top, number)):
                for level in levels[:-1]:
                    way.append(("<" if at % 2 else ">") + level[at ^ 1] if at ^ 1 < len(level) else "")
                    at //= 2
            want[leaf, tree[-1][0], top[-1][0], tuple(way)] += 1
    assert Counter((r.leaf, r.subroot, r.root, tuple(r.proof)) for r in got) == want
    assert {r.doc_id for r in got if not r.verified} == {5}


def test_an_empty_dataset_has_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert merkle.prove(none, ["doc_id", "text"]).count() == 0
    assert divergence.divergence(none).count() == 0
    assert fingerprints.fingerprints(none, {"text": "print"}, ["doc_id"]).count() == 0


def test_fingerprints(spark):
    """A quoted page is wholly inside the book; merging the parts gives the whole."""
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(3000)]
    book, page = " ".join(words), " ".join(words[1000:1200])
    pairs = [(1, book, page), (2, page, page.upper()), (3, None, ""), (4, "one two", "one three"), (5, "", "one"), (6, page, " ".join(words[1200:1400]))]
    docs = spark.createDataFrame(pairs, "doc_id int, text string, other string")
    found = fingerprints.fingerprints(docs, {"text": "a", "other": "b"}, ["doc_id"])
    got = {r.doc_id: r for r in found.withColumn("near", fingerprints.likeness(F.col("a"), F.col("b"))).collect()}
    assert {i: r.near for i, r in got.items()} == {1: 1, 2: 1, 3: 1, 4: 0, 5: 0, 6: 0}
    assert 300 < len(got[1].a) < 450 and got[2].a == got[2].b and got[3].a == []
    parts = [(" ".join(words[:1504]), " ".join(words[1500:]))]
    halves = fingerprints.fingerprints(spark.createDataFrame(parts, "text string, other string"), {"text": "a", "other": "b"}, [])
    assert halves.select(fingerprints.merged(F.col("a"), F.col("b"))).first()[0] == got[1].a
