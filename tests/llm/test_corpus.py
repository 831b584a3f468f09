"""Corpus operators against brute force, on small invented texts that include odd rows."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from storeflow.llm import (
    boosting,
    bpe,
    components,
    decontamination,
    language,
    line_repeats,
    near_duplicates,
    personal_data,
    quality,
    repeats,
    toxicity,
    url_filter,
)

WORD = re.compile(r"[^ \t-\r]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, _n bigint, items string"


def _texts() -> dict[int, str | None]:
    """Invented texts: plain ones, copies, near copies, shared passages, repeated lines, null, empty and very long."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 7))) for _ in range(400)]
    made = {i: "\n".join(" ".join(rng.choices(words, k=rng.randint(5, 20))) for _ in range(6)) for i in range(20)}
    made[20], made[21] = made[3], made[3].upper()
    made[22] = made[4].replace(" ", " changed ", 2)
    made[23] = made[5] + "\n" + made[6] + "\n" + made[5]
    made[24], made[25], made[26] = None, "", " \n\t\n "
    made[27], made[28] = "one two", "one two"
    made[29] = " ".join(rng.choices(words, k=20_000))
    made[30] = "same same same same " * 30
    return made


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with columns whose names an operator might use itself, and one row twice."""
    rows = [(i, t, "en" if i % 3 else None, "web", i, "x") for i, t in TEXTS.items()]
    return spark.createDataFrame([*rows, rows[7]], SCHEMA)


def _by_id(frame) -> dict:
    return {row["doc_id"]: row for row in frame.collect()}


def test_quality_counts(docs):
    got = _by_id(quality.quality_report(docs))
    for i, text in TEXTS.items():
        words = WORD.findall(text or "")
        windows = list(zip(words, words[1:], words[2:]))
        seen, twice = set(), set()
        for w in windows:
            (twice if w in seen else seen).add(w)
        covered = {p + k for p, w in enumerate(windows) if w in twice for k in range(3)}
        assert (got[i].n_words, got[i].n_repeat_words) == (len(words), len(covered))
        assert not (got[i].base_failed and got[i].kept)
    assert got[30].base_failed and got[0].kept


def test_limits_move_smoothly_with_the_size_of_a_group(spark):
    """A source with words of ten letters in a language with words of five."""
    def limits(n):
        long = F.col("id") < n
        counts = {"n_words": 100, "word_chars": F.when(long, 1000).otherwise(500), "n_symbols": 0, "n_dup_lines": 0, "n_lines": 9, "n_repeat_words": 0}
        measured = spark.range(2000).select(
            F.lit("en").alias("lang"),
            F.when(long, "forum").otherwise("web").alias("source"),
            F.struct(*((F.lit(v) if isinstance(v, int) else v).alias(k) for k, v in counts.items())).alias("_quality"),
        )
        return quality.group_limits(measured).where("_source = 'forum'").first().word_length

    few, more = limits(199), limits(201)
    assert 5 < (few.low + few.high) / 2 < (more.low + more.high) / 2 < 10
    assert more.high - few.high < 0.1


def test_empty_tables_pass_through(docs):
    none = docs.limit(0)
    assert quality.keep_good_documents(none).count() == 0
    assert line_repeats.delete_repeated_lines(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert near_duplicates.near_duplicates(none).count() == 0


def test_benchmark_passages(spark, docs):
    passage = " ".join(TEXTS[2].split()[4:30])
    items = spark.createDataFrame([("a", passage.upper()), ("b", "one, TWO"), ("c", None), ("d", "")], "item_id string, text string")
    got = _by_id(decontamination.contamination(docs, items))
    assert got[2].n_hit == 26 and got[2]["items"] == ["a"] and got[2].contaminated
    assert got[27].n_hit == 2 and got[27]["items"] == ["b"]
    assert got[0].n_hit == 0 and not got[0].contaminated and got[24].n_words == 0
    left = decontamination.remove_contaminated(docs, items)
    assert left.columns == docs.columns and left.count() == docs.count() - 3


def test_equal_hashes_of_other_words_are_no_hit(spark, monkeypatch):
    """Every window of these invented texts is given the hash of the benchmark's."""
    items = spark.createDataFrame([("a", "red green blue")], "item_id string, text string")
    known = decontamination.item_windows(items).first().hash
    monkeypatch.setattr(decontamination, "_window_hash", lambda words, start, length: F.lit(known))
    docs = spark.createDataFrame([(1, "one two three four"), (2, "one Red, green blue")], "doc_id int, text string")
    assert {i: r.n_hit for i, r in _by_id(decontamination.contamination(docs, items)).items()} == {1: 0, 2: 3}


def test_encoding_equals_the_tokenizers_library(docs):
    import os

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = bpe.encode(docs, ["doc_id"])
    ids, texts = _by_id(encoded), _by_id(bpe.decode(encoded, ["doc_id"]))
    for i, text in TEXTS.items():
        assert ids[i].ids == tokenizer.encode(text or "", add_special_tokens=False).ids
        assert texts[i].text == (text or "")
    coder = bpe.BytePairCoder(bpe.read_tokenizer())
    rng = random.Random(2)
    odd = ["<|endoftext|> a", "a" * 500, "½ 12½ ²", "it's  \n we'LL x", *("".join(rng.choices("ab é1'\n½E", k=40)) for _ in range(300))]
    want = [tokenizer.encode(t, add_special_tokens=False).ids for t in odd]
    assert [bpe.np.frombuffer(x, "<u4").tolist() for x in coder.encode(odd)] == want


def test_repeated_passages(docs):
    got, seen = _by_id(repeats.remove_repeats(docs)), set()
    for i, text in sorted(TEXTS.items()):
        words = WORD.findall(text or "")
        gone = set()
        for p in range(len(words) - 19):
            window = tuple(words[p : p + 20])
            if window in seen:
                gone.update(range(p, p + 20))
            seen.add(window)
        assert got[i].text == " ".join(w for p, w in enumerate(words) if p not in gone), i
        assert (got[i].n_words, got[i].n_removed) == (len(words), len(gone))


def test_repeated_lines(docs):
    left = line_repeats.delete_repeated_lines(docs)
    assert left.columns == docs.columns and left.count() == docs.count()
    got, seen = _by_id(left), set()
    for i, text in sorted(TEXTS.items()):
        lines, gone = (text or "").split("\n"), set()
        for p in range(len(lines) - 2):
            run = tuple(lines[p : p + 3])
            if run in seen:
                gone.update(range(p, p + 3))
            if any(WORD.search(line) for line in run):
                seen.add(run)
        assert (got[i].text or "") == "\n".join(line for p, line in enumerate(lines) if p not in gone), i


def test_long_lines_repeat_without_their_neighbours(spark):
    """Invented texts: paragraphs of 30 words, and two lines that only together are long."""
    a, b = (" ".join(f"{c}{i}" for i in range(30)) for c in "ab")
    half = "\n".join(" ".join(f"{c}{i}" for i in range(12)) for c in "cd")
    rows = [
        (1, f"one\n{a}\ntwo"), (2, f"three\n{a}\nfour"), (3, b), (4, b), (5, half), (6, half),
        (7, "short line"), (8, "short line"), (9, f"{b}\n"), (10, f"five\n{half}"), (11, f"e\n{half[:40]}"),
    ]
    got = _by_id(line_repeats.delete_repeated_lines(spark.createDataFrame(rows, "doc_id int, text string")))
    changed = {2: "three\nfour", 4: "", 6: "", 9: "", 10: "five"}
    assert {i: r.text for i, r in got.items()} == dict(rows) | changed


def _groups(texts: dict[int, str | None]) -> dict[int, tuple[int, int, bool]]:
    """Set size, component and verdict of every text, from comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[p : p + 5]) for p in range(max(1, len(words) - 4))} if words else set()
    links = [(i, j) for i, a in sets.items() for j, b in sets.items() if a and b and 100 * len(a & b) >= 75 * len(a | b)]
    first, before = {i: i for i in sets}, None
    while first != before:
        before = dict(first)
        for i, j in links:
            first[i] = min(first[i], first[j])
    return {i: (len(s), first[i], first[i] == i) for i, s in sets.items()}


def test_near_duplicates(docs):
    got = _by_id(near_duplicates.near_duplicates(docs))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == _groups(TEXTS)


def test_near_duplicates_among_texts_that_share_a_passage(spark):
    """Invented texts around the limit: one passage with more and more words of their own, and one text with more and more changes."""
    rng = random.Random(8)
    passage, base = ([f"{kind}{n}" for n in range(size)] for kind, size in (("p", 60), ("b", 150)))
    texts = {i: " ".join([*passage, *(f"own{i}x{n}" for n in range(i % 45 + 4))]) for i in range(120)}
    for i in range(120, 240):
        words = list(base)
        for place in rng.sample(range(len(words)), i % 12):
            words[place] = f"new{i}" if i % 5 else ""
        texts[i] = " ".join(words)
    expected = _groups(texts)
    assert len({component for _, component, _ in expected.values()}) > 50
    got = _by_id(near_duplicates.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == expected


def test_components_of_a_long_chain_and_a_star(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7)], "a int, b int")
    got = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert got == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)}


def test_personal_data_formats():
    """Addresses and numbers are invented; the card number is the usual test number."""
    text = "x.y@mail.example.org +1 (555) 010-9999, 10.0.0.300 x 10.0.0.3, 4111 1111 1111 1111, 4111 1111 1111 1112"
    found = [(k, text[a:b]) for a, b, k in personal_data.fixed_formats(text)]
    assert found == [
        ("email", "x.y@mail.example.org"),
        ("phone", "+1 (555) 010-9999"),
        ("ip", "10.0.0.3"),
        ("card", "4111 1111 1111 1111"),
    ]
    assert personal_data.fixed_formats("1" * 50_000 + "@" * 50_000) == []


def test_disguised_personal_data_is_found_without_other_signs(spark):
    """Addresses and passwords are invented; the detector takes every proposal for personal."""
    texts = {
        "write to jane [AT] example [DOT] com": "jane [AT] example [DOT] com",
        "write to jane ( at ) example.com": "jane ( at ) example.com",
        "password: correcthorse": "correcthorse",
        "nothing (at all) to find: here": None,
    }
    takes_all = personal_data.Detector(boosting.BoostedTrees(5.0), dict.fromkeys(personal_data.PROPOSED, 0.5))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = _by_id(personal_data.find_personal_data(docs, takes_all, ["doc_id"]))
    for i, (text, span) in enumerate(texts.items()):
        assert [text[s.start : s.end] for s in got[i].found] == ([span] if span else []), text


def test_languages(spark):
    """Two invented languages with letters of their own."""
    rng = random.Random(1)

    words = {c: ["".join(rng.choices(c, k=rng.randint(4, 8))) for _ in range(60)] for c in ("abcdef", "uvwxyz")}
    texts = [" ".join(rng.choices(words["abcdef" if i % 2 else "uvwxyz"], k=60)) for i in range(80)]
    rows = [(i, text, "aa" if i % 2 else "uu") for i, text in enumerate(texts)]
    learned = language.learn_languages(spark.createDataFrame(rows[:60], "doc_id int, text string, lang string"))
    odd = [(900, None, None), (901, "12 + 3", None), (902, "", None)]
    got = _by_id(language.predict_language(spark.createDataFrame(rows[60:] + odd, "doc_id int, text string, lang string"), learned, ["doc_id"]))
    assert all(got[i].lang_pred == lang for i, _, lang in rows[60:])
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3


def test_toxic_passage_is_found(spark):
    """``zog`` stands for an insult in these invented texts."""
    rng = random.Random(4)
    rows = []
    for i in range(200):
        words = rng.choices([f"{a}{b}" for a in "bcdfg" for b in "aeiou"], k=80)
        if i % 4 == 0:
            words[30:36] = ["zog", "ba", "zog", "zog", "be", "zog"]
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.learn_toxicity(docs, labels)
    got = _by_id(toxicity.find_passages(docs, model, ["doc_id"]))
    assert all((r.score >= 0.5) == (i % 4 == 0) for i, r in got.items())
    assert (got[0].passages[0].start, got[0].passages[0].end) == (30, 36)
    nothing = toxicity.learn_toxicity(docs, labels.where("toxic = 0"))
    assert toxicity.find_passages(docs, nothing, ["doc_id"]).where("score >= 0.5").count() == 0


def test_blocked_pages_take_their_aliases_along(spark):
    """Invented pages; some lead to a blocked or an allowed one, by any of their links."""
    link = '<link rel="canonical" href="{}">'
    rows = [
        (1, "https://shop.com/de/1", ""),
        (2, "http://copy.net/a?utm_source=x", link.format("https://shop.com/de/1")),
        (3, "http://copy.net/b", link.format("https://good.org/")),
        (4, "http://www.copy.net/a/", None),
        (5, None, None),
        (6, "no address", ""),
        (7, "https://sub.Example.org/en/12", ""),
        (8, "http://two.net/a", link.format("/c") + link.format("https://shop.com/de/1")),
        (9, "http://two.net/c", ""),
        (10, "http://two.net/d", link.format("http://two.net/e?k=1&amp;n=2")),
        (11, "http://two.net/e?k=1&n=2", '<meta http-equiv="refresh" content="0; url=/a">'),
    ]
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_pages(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got == {
        1: ("com/de/", "block"),
        2: (None, "block"),
        3: (None, "allow"),
        4: (None, "block"),
        5: (None, "allow"),
        6: (None, "allow"),
        7: ("example.org/en/1", "block"),
        **dict.fromkeys(range(8, 12), (None, "block")),
    }


CLASHING = "doc_id bigint, text string, lang string, source string, _id int, _text int, _words int, _page int, word_length int, _row int, _lines int"


def test_columns_with_clashing_names_pass_through_every_stage(spark):
    rows = [(i, TEXTS[i], "en", "web", *range(i, i + 7)) for i in range(24)]
    docs = spark.createDataFrame(rows, CLASHING)
    items = spark.createDataFrame([("a", "no such passage")], "item_id string, text string")
    stages = (
        quality.keep_good_documents,
        line_repeats.delete_repeated_lines,
        near_duplicates.keep_one_of_each,
        lambda d: decontamination.remove_contaminated(d, items),
    )
    for stage in stages:
        left = stage(docs)
        assert left.columns == docs.columns
        got = {tuple(r)[0:1] + tuple(r)[2:] for r in left.collect()}
        assert got and got <= {(r[0], *r[2:]) for r in rows}


def test_personal_data_in_odd_digits_and_long_numbers():
    assert personal_data.fixed_formats("0" * 5000 + "1.2.3.4")[0][2] == "ip"
    text = "password: abc²defg"  # made up
    assert [personal_data.describe(text, s)[2] for s in personal_data.propose(text)] == [0]


def test_outermost_spans_equal_a_search_of_all_pairs():
    rng = random.Random(3)
    for _ in range(300):
        known, new = ([(a := rng.randrange(20), a + rng.randint(1, 9), k) for _ in range(rng.randrange(6))] for k in ("ip", "number"))
        want = set()
        for s in new:
            others = [*known, *(o for o in new if (o[0], o[1]) != (s[0], s[1]))]
            if not any(o[0] <= s[0] and s[1] <= o[1] for o in others):
                want.add(s)
        assert personal_data.outermost(known, new) == sorted(want)


def test_toxic_segments_equal_a_search_of_all_stretches():
    def best(scores, a, b):
        """The highest stretch between two places, then those on both sides of it."""
        found = max(((sum(scores[i:j]), -i, -j) for i in range(a, b) for j in range(i + 1, b + 1)), default=(0, 0, 0))
        if found[0] <= 0:
            return []
        i, j = -found[1], -found[2]
        return [*best(scores, a, i), (i, j), *best(scores, j, b)]

    rng = random.Random(1)
    model = toxicity.ToxicityModel(toxicity.np.zeros(0, "u8"), toxicity.np.zeros(0), -0.7)
    for _ in range(100):
        scores = [rng.choice([-0.7, -0.7, 0.3, 1.7]) + (rng.random() / 100) for _ in range(rng.randint(1, 20))]
        scores = [x if x > 0 else -0.7 for x in scores]
        at = [i for i, x in enumerate(scores) if x > 0]
        got = model.segments(toxicity.np.array(at, int), toxicity.np.array([scores[i] for i in at]))
        assert [(a, b) for a, b, _ in got] == best(scores, 0, len(scores))


def test_languages_are_learned_from_long_texts_too(spark):
    """Two invented languages, one of which only has very long texts; a fraction is no letter."""
    rows = [(1, "abba acca adda " * 5000, "aa"), (2, "xuxu yuyu zuzu " * 20, "uu"), (3, "abba acca", None), (4, "½", None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    got = _by_id(language.predict_language(docs, language.learn_languages(docs), ["doc_id"]))
    assert {i: r.lang_pred for i, r in got.items()} == {1: "aa", 2: "uu", 3: "aa", 4: "und"}
