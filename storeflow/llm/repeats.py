"""Remove passages that occur earlier in the corpus, word for word.

Comparing every passage with every other is out of reach, and so is
shuffling a row for each word. The search goes in two steps:

1. Anchors. Every text is cut into blocks of ten words, side by side. Any
   passage of twenty words holds a whole block of the text it was copied
   from, so every ten-word window of every text is looked up among the
   blocks. What is found more than once goes into a filter of fixed size.
2. Extension. Around the anchors, the twenty-word windows are compared
   exactly, and each one that also starts earlier marks its words. Windows
   that overlap join up to maximal repeats.

Hashes travel packed in arrays, and each task first merges what it has
itself, so a passage in every third document arrives once per task.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.functions.keys import key_slot
from storeflow.llm.bits import bit_filter, in_filter, key_filter, maybe_in
from storeflow.llm.common import same
from storeflow.llm.hashing import BLANKS, byte_values, chunks, hash_words, mix, release_memory
from storeflow.session import checkpointed

WINDOW, BLOCK = 20, 10
#: Bits of the anchor filter, which every task holds. When it fills up, more windows than needed are
#: compared exactly; results stay the same.
FILTER_BITS = 1 << 28

#: Windows that a task compares among themselves before it hands them on.
HELD = 1 << 20

GAP = re.compile(r"[ \t-\r]+")
VALUES = byte_values(BLANKS)
Packed = Iterator[pa.RecordBatch]


def _binary(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array([a.tobytes() for a in arrays], pa.binary())


def _joined(table: pa.Table, name: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def _dealt(bucket: np.ndarray, arrays: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per bucket, with each array's items of that bucket packed."""
    order = np.argsort(bucket, kind="stable")
    found, first = np.unique(bucket[order], return_index=True)
    split = {name: np.split(a[order], first[1:]) if len(found) else [] for name, a in arrays.items()}
    return pa.RecordBatch.from_arrays(
        [pa.array(found, pa.int32()), *map(_binary, split.values())], ["bucket", *arrays]
    )


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that sorts ``keys``, and where each distinct key begins in it."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    return order, np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(keys) else order


def _anchor_probes(buckets: int) -> Callable[[Packed], Packed]:
    def run(batches: Packed) -> Packed:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for a, b in chunks(texts):
                words = hash_words(texts[a:b], VALUES)
                hashes, whole = words.windows(BLOCK)
                place = np.arange(len(hashes)) - np.repeat(words.bounds[:-1], np.diff(words.bounds))
                hashes, block = hashes[whole], place[whole] % BLOCK == 0
                order, first = _groups(hashes)
                if not len(order):
                    continue
                block = np.logical_or.reduceat(block[order], first)
                again = np.diff(first, append=len(order)) > 1
                hashes = hashes[order[first]]
                yield _dealt(
                    (hashes >> np.uint64(40)).astype(np.int64) % buckets,
                    {
                        "low": hashes.astype(np.uint32),
                        "high": (hashes >> np.uint64(32)).astype(np.uint8),
                        "marks": np.packbits(np.column_stack([block, again]), axis=1)[:, 0],
                    },
                )
        release_memory()

    return run


def _anchors(probes: pa.Table) -> pa.Table:
    """Hash slots that hold a block and occur more than once."""
    keys = _joined(probes, "high", "u1").astype(np.uint64) << np.uint64(32) | _joined(probes, "low", "<u4")
    order, first = _groups(keys)
    marks = np.bitwise_or.reduceat(_joined(probes, "marks", "u1")[order], first)
    found = (marks & 128 != 0) & ((marks & 64 != 0) | (np.diff(first, append=len(order)) > 1))
    slots = np.unique(keys[order[first[found]]] & np.uint64(FILTER_BITS - 1)).astype(np.int64)
    return pa.table({"slot": pa.array(slots)})


OWNER = {"id": "<i8", "twin": "<i8", "place": "<i4"}


def _later(keys: np.ndarray, owner: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Rows that hold the first start of their key, one each, and rows that start later."""
    order = np.lexsort((owner["place"], owner["twin"], owner["id"], keys))
    ordered = keys[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]]) if len(keys) else np.zeros(0, bool)
    first = order[new][np.cumsum(new) - 1]
    late = np.zeros(len(keys), bool)
    for name in OWNER:
        late |= owner[name][order] != owner[name][first]
    return order[new], order[late]


def _least_blocks(blocks: np.ndarray) -> np.ndarray:
    """For the window from each word on, the least hash of a block inside it.

    Equal windows have the same one, and so have most neighbours, so what is
    dealt by it keeps passages together.
    """
    least = blocks.copy()
    for i in range(1, WINDOW - BLOCK + 1):
        np.minimum(least[:-i], blocks[i:], out=least[:-i])
    return least


def _window_probes(buckets: int, anchors: Broadcast) -> Callable[[Packed], Packed]:
    def packed(held: list[dict[str, np.ndarray]]) -> pa.RecordBatch:
        rows = {name: np.concatenate([h[name] for h in held]) for name in held[0]}
        first, late = _later(rows["key"], rows)
        # What starts later among these is settled and goes straight to its document.
        document = mix(rows["id"][late].view(np.uint64))
        bucket = np.concatenate([rows["least"][first], document]) >> np.uint64(40)
        keys = np.concatenate([rows["key"][first], np.zeros(len(late), np.uint64)])
        order = np.concatenate([first, late])
        return _dealt(bucket.astype(np.int64) % buckets, {"key": keys} | {n: rows[n][order] for n in OWNER})

    def run(batches: Packed) -> Packed:
        held: list[dict[str, np.ndarray]] = []
        for batch in batches:
            ids, twins = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            texts = batch.column(2).to_pylist()
            for a, b in chunks(texts):
                words = hash_words(texts[a:b], VALUES)
                if not len(words.hashes):
                    continue
                blocks = words.windows(BLOCK)[0]
                hit = in_filter(anchors.value, (blocks & np.uint64(FILTER_BITS - 1)).astype(np.int64))
                total = np.concatenate([[0], np.cumsum(hit)])
                upto = np.minimum(np.arange(len(hit)) + WINDOW - BLOCK + 1, len(hit))
                hashes, whole = words.windows(WINDOW)
                at = np.flatnonzero(whole & (total[upto] > total[:-1]))
                of = np.searchsorted(words.bounds, at, side="right") - 1
                place = (at - words.bounds[of]).astype(np.int32)
                held.append(
                    {"key": hashes[at], "least": _least_blocks(blocks)[at], "id": ids[a:b][of], "twin": twins[a:b][of], "place": place}
                )
                if sum(len(h["key"]) for h in held) > HELD:
                    yield packed(held)
                    held = []
        if held:
            yield packed(held)
        release_memory()

    return run


def _repeats(probes: pa.Table) -> pa.Table:
    """Per document, the places where a window starts that also starts earlier."""
    keys = _joined(probes, "key", "<u8")
    owner = {name: _joined(probes, name, kind) for name, kind in OWNER.items()}
    open_ = np.flatnonzero(keys)
    order, first = _groups(keys[open_])
    shared = np.repeat(np.diff(first, append=len(order)) > 1, np.diff(first, append=len(order)))
    open_ = open_[order[shared]]
    _, late = _later(keys[open_], {n: a[open_] for n, a in owner.items()})
    rows = np.concatenate([np.flatnonzero(keys == 0), open_[late]])
    rows = rows[np.lexsort((owner["twin"][rows], owner["id"][rows]))]
    ids, twins = owner["id"][rows], owner["twin"][rows]
    new = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (twins[1:] != twins[:-1])])) if len(ids) else rows
    places = pa.ListArray.from_arrays(pa.array([*new, len(ids)], pa.int32()), pa.array(owner["place"][rows]))
    return pa.table({"_id": pa.array(ids[new]), "_twin": pa.array(twins[new]), "_places": places})


def _without_repeats(batches: Packed) -> Packed:
    for batch in batches:
        texts, places = batch.column(batch.num_columns - 2).to_pylist(), batch.column(batch.num_columns - 1)
        kept, sizes, removed = [], [], []
        for text, starts in zip(texts, places):
            words = [w for w in GAP.split(text or "") if w]
            stay = np.ones(len(words) + WINDOW, bool)
            if starts.is_valid:
                edges = np.zeros(len(words) + WINDOW + 1, np.int64)
                at = np.unique(starts.values.to_numpy())
                edges[at] += 1
                edges[at + WINDOW] -= 1
                stay = np.cumsum(edges) == 0
            kept.append(" ".join(w for w, s in zip(words, stay) if s))
            sizes.append(len(words))
            removed.append(len(words) - int(stay[: len(words)].sum()))
        names = batch.schema.names[:-2]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-2], pa.array(kept, pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())],
            [*names, "text", "n_words", "n_removed"],
        )
    release_memory()


def _untouched(held: Broadcast) -> Callable[[Packed], Packed]:
    """The result for documents that surely have no repeats; the others are left out."""

    def run(batches: Packed) -> Packed:
        def free() -> Packed:
            for batch in batches:
                rest = batch.filter(pa.array(~in_filter(held.value, batch.column(1).to_numpy())))
                none = pa.nulls(rest.num_rows, pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([rest.column(0), rest.column(2), none], ["doc_id", "text", "_places"])

        return _without_repeats(free())

    return run


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, the remaining ``text``, ``n_words`` and ``n_removed`` of every document.

    A word goes if it lies in twenty consecutive words of its document that
    also start earlier: in a document with a smaller id, or earlier in the
    same one. Kept words are joined by one blank. Null and empty texts have
    no words. A null id counts as the smallest. Rows that repeat an id are
    told apart by their text and stand in the order of its hash; exact copies
    of a row with the same id are one document and keep the same words.
    """
    spark = docs.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    smallest = F.lit(-(1 << 63)).cast("bigint")
    rows = docs.select(
        "doc_id", F.coalesce(F.col("doc_id").cast("bigint"), smallest).alias("_id"), F.xxhash64("text").alias("_twin"), "text"
    )
    probes = rows.select("text").mapInArrow(
        _anchor_probes(buckets), "bucket int, low binary, high binary, marks binary"
    )
    anchors = bit_filter(probes.groupBy("bucket").applyInArrow(_anchors, "slot bigint"), "slot", FILTER_BITS)
    windows = rows.select("_id", "_twin", "text").mapInArrow(
        _window_probes(buckets, anchors), "bucket int, key binary, id binary, twin binary, place binary"
    )
    late = windows.groupBy("bucket").applyInArrow(_repeats, "_id bigint, _twin bigint, _places array<int>")
    places = late.groupBy("_id", "_twin").agg(F.flatten(F.collect_list("_places")).alias("_places"))
    places = checkpointed(places, "repeats")
    held = key_filter(F.col("_twin"), places)
    shuffled = rows.where(maybe_in(held, F.col("_twin")))
    shuffled = shuffled.join(places, same(shuffled, places, ["_id", "_twin"]), "left").select("doc_id", "text", "_places")
    result = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, n_words bigint, n_removed bigint"
    rest = rows.select("doc_id", key_slot(F.col("_twin")).alias("_slot"), "text").mapInArrow(_untouched(held), result)
    return shuffled.mapInArrow(_without_repeats, result).unionAll(rest)
