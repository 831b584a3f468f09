"""Group documents that are nearly the same, without comparing all pairs.

Two documents are linked if their sets of five-word shingles overlap by 75 %
or more. Each set gets a signature of 32 short minimum hashes; two equal sets
agree in all, similar ones in most. The signature is split into eight chunks
of four. If two signatures differ in at most 15 places, one chunk differs in
at most one, so entering every chunk under each way of leaving one place out
makes them meet in a bucket for certain.

A bucket can hold very many documents, and they are not paired with each
other. All are compared with one of them, then with a few more, and what is
connected by then, through any bucket, needs no further comparison. A
document that was compared with all the others of a bucket leaves it, and a
bucket is settled when the rest of it is connected, so no link between
groups is lost. What is not settled after the first comparison is dealt anew
by rare shingles, which parts documents that only quote the same passage. How
many shingles two documents can still have in common there limits the sizes
that may be linked, so most of those that hold too much text of their own are
done without any comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeflow.llm.bits import key_filter, maybe_in
from storeflow.llm.components import downward, labels, rewired, straightened
from storeflow.llm.hashing import BLANKS, PLACES, byte_values, chunks, hash_words, mix, release_memory
from storeflow.session import checkpointed

SHINGLE = 5
#: Percent of common shingles from which two documents are linked.
SIMILARITY = 75
CHUNKS, CHUNK_SIZE = 8, 4
#: Documents that a bucket is compared with in the second round. From then on they grow by this factor.
HUBS = 32
#: Turns spent on connecting links between rounds, which only saves comparisons.
TURNS = 2

VALUES = byte_values(BLANKS, fold=True)
#: Each odd factor puts the shingles in an order of its own.
ORDERS = np.random.default_rng(1).integers(0, 1 << 63, CHUNKS * CHUNK_SIZE, dtype=np.uint64) << np.uint64(1) | np.uint64(1)


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text; a text of fewer words is one shingle, one without words has none."""
    for a, b in chunks(texts):
        words = hash_words(texts[a:b], VALUES)
        hashes, _ = words.windows(SHINGLE)
        for first, last in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            n = last - first
            if n >= SHINGLE:
                ordered = np.sort(hashes[first : last - SHINGLE + 1])
                yield ordered[np.diff(ordered, prepend=~ordered[:1]) != 0]
            elif n:
                yield mix(np.array([(words.hashes[first:last] * PLACES[:n]).sum() + np.uint64(n)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)


def signature_keys(shingles: np.ndarray) -> np.ndarray:
    """Bucket keys of a set: every chunk of its signature with each place left out once."""
    least = np.full(len(ORDERS), np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[i : i + 4096, None] * ORDERS).min(axis=0))
    places = (least & np.uint64(0xFFFF)).reshape(CHUNKS, CHUNK_SIZE) * PLACES[:CHUNK_SIZE]
    whole = places.sum(axis=1, keepdims=True, dtype=np.uint64)
    chunk = np.arange(1, CHUNKS * CHUNK_SIZE + 1, dtype=np.uint64).reshape(CHUNKS, CHUNK_SIZE)
    return mix(mix(whole - places) + chunk).ravel().view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, marks, keys = [], [], []
        for shingles in shingle_sets(batch.column(1).to_pylist()):
            sizes.append(len(shingles))
            sums = np.array([shingles.sum(), mix(shingles ^ PLACES[0]).sum()], np.uint64)
            marks.append(sums.tobytes())
            keys.append(signature_keys(shingles) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(marks, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "mark", "keys"],
        )
    release_memory()


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.view(np.int64) for s in shingle_sets(batch.column(1).to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs of ``a`` and ``b`` whose whole shingle sets overlap enough."""
    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("_a"))
    two = sets.select(F.col("id").alias("b"), F.col("shingles").alias("_b"))
    sizes = F.size("_a") + F.size("_b")
    compared = pairs.join(two, "b").join(one, "a").select("a", "b", F.size(F.array_intersect("_a", "_b")).alias("_both"), sizes.alias("_sizes"))
    return compared.where(100 * F.col("_both") >= SIMILARITY * (F.col("_sizes") - F.col("_both"))).select("a", "b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    ``component_id`` is the smallest id that can be reached over links, and
    only that document is kept. A-Z count as a-z. Texts without words are
    linked with nothing. Rows that repeat an id are one document; rows
    without an id take part in nothing and are kept.
    """
    sketches = checkpointed(
        docs.select("doc_id", "text").mapInArrow(
            _sketch, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles bigint, mark binary, keys array<bigint>"
        ),
        "sketches",
    )
    # Equal sets are one class from here on, so copies never meet each other.
    known = sketches.where("doc_id is not null and n_shingles > 0")
    classes = checkpointed(
        known.groupBy("mark").agg(
            F.min_by("keys", "doc_id").alias("keys"), F.min("doc_id").alias("id"), F.max("n_shingles").alias("size")
        ),
        "classes",
    )
    entries = classes.select("id", "size", _reach(F.col("size")).alias("reach"), F.explode("keys").alias("key"))
    shared = entries.groupBy("key").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("key")
    # Until documents are connected, each is a component of its own.
    buckets = checkpointed(entries.join(shared, "key").select("key", "id", F.col("id").alias("of"), "size", "reach"), "buckets")
    met = checkpointed(buckets.select("id").distinct(), "met")
    held = docs.where(F.col("doc_id").isNotNull() & maybe_in(key_filter(F.col("id"), met), F.col("doc_id")))
    sets = held.select("doc_id", "text").mapInArrow(_shingles, "id bigint, shingles array<bigint>")
    sets = checkpointed(sets.join(met, "id", "left_semi"), "shingle-sets")
    edges, shares, each, refined = None, 1, 1, False
    while not buckets.isEmpty():
        turn = F.xxhash64("id", F.lit(shares))
        # The farther a document reaches in a bucket of rare shingles, the less it adds to what all of them share.
        order = [F.desc("reach"), turn] if refined else [turn]
        place = F.row_number().over(Window.partitionBy("key", F.pmod(turn, F.lit(shares))).orderBy(*order))
        hubs = buckets.withColumn("_place", place).where(F.col("_place") <= each)
        hubs = hubs.select("key", F.col("id").alias("hub"), *(F.col(c).alias(f"_{c}") for c in ("of", "size", "reach")))
        hubs = checkpointed(hubs, "hubs")
        pairs = buckets.join(hubs, "key").where("of != _of and size <= _reach and _size <= reach")
        pairs = pairs.select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b"))
        found = downward(_similar(pairs.distinct(), sets))
        edges = checkpointed(found if edges is None else edges.unionAll(found).distinct(), "edges")
        for _ in range(TURNS):
            edges = rewired(edges)
        rest = _without_hubs(buckets, hubs, labels(edges))
        if not refined:
            # Documents that only quote the same passages would all have to be compared with each other.
            buckets, refined, shares, each = _by_rare_shingles(_unconnected(rest), sets), True, 2, 1
        else:
            buckets, shares, each = _unconnected(_within_reach(rest)), shares * each, HUBS
    if edges is not None:
        groups = labels(straightened(edges))
    else:
        groups = met.select(F.col("id").alias("node"), F.col("id").alias("component"))
    first = classes.join(groups, F.col("id") == F.col("node"), "left").select(
        F.col("mark").alias("_mark"), F.coalesce("component", "id").alias("_component")
    )
    own = F.when(F.col("n_shingles") > 0, F.col("_component")).otherwise(F.col("doc_id"))
    joined = sketches.join(first, (F.col("mark") == F.col("_mark")) & (F.col("n_shingles") > 0), "left")
    component = F.coalesce(own, F.col("doc_id"))
    return joined.select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def _reach(common: Column, size: Column | None = None) -> Column:
    """Size of the largest set that one of ``size`` can be linked with if they share at most ``common`` shingles."""
    return F.floor(common * (100 + SIMILARITY) / SIMILARITY) - (common if size is None else size)


def _without_hubs(buckets: DataFrame, hubs: DataFrame, groups: DataFrame) -> DataFrame:
    """Bucket entries that were not compared with their whole bucket, with the components known by now."""
    rest = buckets.join(hubs.select("key", F.col("hub").alias("id")), ["key", "id"], "left_anti").drop("of")
    rest = rest.join(groups.withColumnRenamed("node", "id"), "id", "left")
    return rest.select("key", "id", F.coalesce("component", "id").alias("of"), "size", "reach")


def _within_reach(buckets: DataFrame) -> DataFrame:
    """Bucket entries without those that are too large or too small to be linked with any other there."""
    limits = buckets.groupBy("key").agg(F.min("size").alias("_least"), F.max("reach").alias("_most"))
    return buckets.join(limits, "key").where("reach >= _least and size <= _most").select(*buckets.columns)


def _unconnected(buckets: DataFrame) -> DataFrame:
    """The buckets that hold documents of several components."""
    apart = buckets.groupBy("key").agg(F.min("of").alias("_low"), F.max("of").alias("_high")).where("_low != _high")
    return checkpointed(buckets.join(apart.select("key"), "key"), "buckets")


def _by_rare_shingles(buckets: DataFrame, sets: DataFrame) -> DataFrame:
    """The documents of ``buckets`` in new ones: a bucket for each shingle among their rarest.

    With shingles ordered by how many documents hold them, two sets can only
    overlap by ``SIMILARITY`` percent if the first ``100 - SIMILARITY``
    percent of one, and one more, share a shingle with those of the other. So
    linked documents meet again, while a passage that many others quote, being
    frequent, brings nobody together. Two sets have nothing in common before
    the rarest shingle they share, so what follows it in each limits how much
    they can share at all.
    """
    ids = checkpointed(buckets.groupBy("id").agg(F.first("of").alias("of")), "open-documents")
    rows = sets.join(ids, "id").select("id", "of", F.size("shingles").alias("_size"), F.explode("shingles").alias("key"))
    common = rows.groupBy("key").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    order = Window.partitionBy("id")
    # Shingles that no other document holds come first, but lead nowhere.
    place = F.row_number().over(order.orderBy("_n", "key")) + F.col("_size") - F.count(F.lit(1)).over(order)
    rows = rows.join(common, "key").withColumn("_place", place)
    rows = rows.where(F.col("_place") <= F.col("_size") - F.ceil(F.col("_size") * SIMILARITY / 100) + 1)
    reach = _reach(F.col("_size") - F.col("_place") + 1, F.col("_size"))
    rows = checkpointed(rows.select("key", "id", "of", F.col("_size").alias("size"), reach.alias("reach")), "rare-shingles")
    return _unconnected(_within_reach(rows))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that nearly repeat one with a smaller id."""
    gone = checkpointed(near_duplicates(docs).where("not kept").select("doc_id").distinct(), "near-duplicates")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
