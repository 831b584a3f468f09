"""Audit how the sources of a language differ in their words.

Each source gives each term of its language a share, smoothed and scaled to
whole numbers. Two sources are as far apart as their shares are over all
terms, and the terms that a source has more of than its language as a whole
show why.

There are many terms but few different counts, and a term's value depends on
its counts alone. So terms are grouped into cells of equal counts, values are
computed once per cell and weighted by its number of terms, and only the cells
that can reach the first ranks are expanded to terms again. Arithmetic is in
whole numbers throughout, so results do not depend on the order of sums.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeflow.session import checkpointed

#: Documents of its language that a term must occur in.
MIN_DOCS = 10
SCALE, PSEUDO = 1_000_000_000, 2
#: Terms listed per source.
RANKS = 10

#: ASCII letters in lower case, blanks for the rest of ASCII; all other bytes belong to terms.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
#: Bytes of a text that are split at once, and counted terms that a task holds.
PIECE, HELD = 1 << 20, 500_000

GROUP = ["lang", "source"]
Batches = Iterator[pa.RecordBatch]


def terms_of(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a whole text, piece by piece."""
    data, start = (text or "").encode().translate(LETTERS), 0
    while start < len(data):
        end = data.find(b" ", start + PIECE)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def _counted(batches: Batches) -> Batches:
    """Occurrences and documents of terms per language and source, combined for as many rows as fit."""
    uses: dict[tuple, Counter] = defaultdict(Counter)
    docs: dict[tuple, Counter] = defaultdict(Counter)

    def packed() -> pa.RecordBatch:
        rows = [(*group, term, n, docs[group][term]) for group, terms in uses.items() for term, n in terms.items()]
        columns = [*zip(*rows)] or [[]] * 5
        kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
        arrays = [pa.array(c, kind) for c, kind in zip(columns, kinds)]
        arrays[2] = arrays[2].cast(pa.string())
        uses.clear(), docs.clear()
        return pa.RecordBatch.from_arrays(arrays, [*GROUP, "term", "n", "docs"])

    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            seen: set[bytes] = set()
            for terms in terms_of(text):
                uses[lang, source].update(terms)
                seen.update(terms)
            docs[lang, source].update(seen)
        if sum(map(len, uses.values())) > HELD:
            yield packed()
    yield packed()


def _share(n: Column, total: Column, terms: Column) -> Column:
    """The scaled share of a term used ``n`` times, where ``terms`` terms have ``total`` uses; exact at any size."""
    whole = "decimal(20,0)"
    top = F.lit(SCALE).cast("decimal(10,0)") * (n + PSEUDO).cast(whole)
    return F.call_function("div", top, (total + PSEUDO * terms).cast(whole)) + 1


def _counts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The kept terms of each language with their uses by source, and the totals of every language and source."""
    named = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in GROUP), "text")
    counted = named.mapInArrow(_counted, "lang string, source string, term string, n bigint, docs bigint")
    counted = counted.groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = counted.groupBy("lang", "term").agg(
        F.sum("n").alias("of"), F.sum("docs").alias("docs"), F.array_sort(F.collect_list(F.struct("source", "n"))).alias("uses")
    )
    terms = checkpointed(terms.where(F.col("docs") >= MIN_DOCS).drop("docs"), "terms")
    used = terms.select("lang", F.inline("uses")).groupBy(*GROUP).agg(F.sum("n").alias("uses"))
    whole = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("of").alias("all_uses"))
    groups = named.select(*GROUP).distinct().join(used, GROUP, "left").join(whole, "lang", "left")
    return terms, checkpointed(groups.fillna(0), "sources")


def _summed(batches: Batches) -> Batches:
    """Distances between all sources of a language, summed over the cells of a task."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for i, lang in enumerate(langs):
            share = batch.column("unused")[i].values.to_numpy().copy()
            share[batch.column("at")[i].values.to_numpy() - 1] = batch.column("shares")[i].values.to_numpy()
            total = sums.setdefault(lang, np.zeros((len(share), len(share)), np.int64))
            apart = share[:, None] - share
            total += apart * apart // (share[:, None] + share) * batch.column("n_terms")[i].as_py()
    for lang, total in sums.items():
        rows = pa.array(list(total), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(total)), pa.array(range(len(total)), pa.int32()), rows], ["lang", "at", "values"])


def source_distances(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source of the language) and the ``value`` between them.

    Terms that all sources use equally often form one cell. Each task adds up
    whole rows of distances, so no row per pair and term ever exists.
    """
    sources = groups.groupBy("lang").agg(F.first("terms").alias("terms"), F.array_sort(F.collect_list(F.struct("source", "uses"))).alias("sources"))
    cells = terms.groupBy("lang", "uses").agg(F.count(F.lit(1)).alias("n_terms"))
    cells = cells.join(sources, "lang").withColumn("names", F.col("sources.source"))
    at = F.transform("uses", lambda u: F.array_position("names", u["source"]).cast("int"))
    shares = F.zip_with("uses", at, lambda u, i: _share(u["n"], F.get("sources", i - 1)["uses"], F.col("terms")))
    unused = F.transform("sources", lambda s: _share(F.lit(0), s["uses"], F.col("terms")))
    sums = cells.select("lang", unused.alias("unused"), at.alias("at"), shares.alias("shares"), "n_terms").mapInArrow(
        _summed, "lang string, at int, values array<bigint>"
    )
    nothing = F.array().cast("array<bigint>")
    total = F.aggregate(
        F.collect_list("values"), nothing, lambda a, b: F.zip_with(a, b, lambda x, y: F.coalesce(x, F.lit(0).cast("bigint")) + y)
    )
    sums = sums.groupBy("lang", "at").agg(total.alias("values"))
    rows = sources.select("lang", "sources", F.posexplode("sources.source").alias("at", "source")).join(sums, ["lang", "at"], "left")
    others = rows.select("lang", "source", "values", F.posexplode("sources.source").alias("_i", "item"))
    return others.where("source != item").select(
        *GROUP, "item", F.coalesce(F.get("values", F.col("_i")), F.lit(0).cast("bigint")).alias("value")
    )


def telling_terms(terms: DataFrame, groups: DataFrame, ranks: int = RANKS) -> DataFrame:
    """``lang``, ``source``, ``item``, ``value`` and ``rank`` of the terms that a source uses more than its language."""
    uses = terms.select("lang", F.col("term").alias("item"), "of", F.inline("uses"))
    counts = [*GROUP, "n", "of"]
    cells = uses.groupBy(*counts).agg(F.count(F.lit(1)).alias("n_terms")).join(groups, GROUP)
    p, q = _share(F.col("n"), F.col("uses"), F.col("terms")), _share(F.col("of"), F.col("all_uses"), F.col("terms"))
    cells = cells.select(*counts, "n_terms", p.alias("p"), q.alias("q")).where("p > q")
    cells = checkpointed(cells.select(*counts, "n_terms", F.expr("(p - q) * (p - q) div (p + q)").alias("value")), "cells")
    falling = Window.partitionBy(*GROUP).orderBy(F.desc("value"))
    values = cells.groupBy(*GROUP, "value").agg(F.sum("n_terms").alias("n_terms"))
    values = values.withColumn("_row", F.row_number().over(falling)).where(F.col("_row") <= ranks)
    above = F.sum("n_terms").over(falling.rowsBetween(Window.unboundedPreceding, -1))
    values = values.select(*GROUP, "value", F.coalesce(above, F.lit(0)).alias("above")).where(F.col("above") < ranks)
    found = uses.join(cells.join(values, [*GROUP, "value"]).drop("n_terms"), counts)
    alike = F.row_number().over(Window.partitionBy(*GROUP, "value").orderBy("item"))
    found = found.withColumn("_row", alike).where(F.col("_row") <= ranks)
    return found.select(*GROUP, "item", "value", (F.col("above") + F.col("_row")).cast("int").alias("rank")).where(F.col("rank") <= ranks)


def divergence(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``, for each language and source.

    In part ``pair``, items are the other sources of the language and values
    their distances. In part ``term``, items are the first terms that the
    source uses more than its language does. Ranks begin at 1 with the highest
    value, equal values in the order of their items. Null languages, sources
    and texts count as empty ones. A language without terms in enough
    documents has distances of 0. Repeated rows count as often as they occur,
    and other columns do not matter.
    """
    terms, groups = _counts(docs)
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    pairs = source_distances(terms, groups).withColumn("rank", F.row_number().over(order))
    columns = [*GROUP, "part", "item", "value", "rank"]
    return (
        pairs.withColumn("part", F.lit("pair"))
        .select(*columns)
        .unionAll(telling_terms(terms, groups).withColumn("part", F.lit("term")).select(*columns))
    )
