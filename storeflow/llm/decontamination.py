"""Find and remove benchmark passages in training documents.

The benchmark is small and the corpus is not, so the windows of the test
items are hashed into one table that every task can hold, and each document
slides its own window over it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.llm.common import same, small, words_of
from storeflow.session import checkpointed

WINDOW = 13
#: A document is contaminated when at least one word in so many lies in a benchmark window.
MAX_SHARE = 20

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything in ASCII but digits and letters parts words; other alphabets belong to words.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def normal_words(text: Column) -> Column:
    return words_of(F.translate(text, UPPER, LOWER), GAP)


def _window_hash(words: str, start: Column, length: int) -> Column:
    return F.xxhash64(*(F.get(F.col(words), start + i) for i in range(length)))


def item_windows(items: DataFrame, item_id: str = "item_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Every window of every test item as ``length``, ``hash``, ``passage`` (its words) and ``item``.

    An item shorter than the window is one window of its own length; an item
    without words has none.
    """
    words = items.select(F.col(item_id).alias("item"), normal_words(F.col(text)).alias("_words")).where(
        F.size("_words") > 0
    )
    placed = words.withColumn("length", F.least(F.size("_words"), F.lit(window))).withColumn(
        "_at", F.explode(F.sequence(F.lit(0), F.size("_words") - F.col("length")))
    )
    passage = F.slice("_words", F.col("_at") + 1, F.col("length"))
    return placed.select("length", F.xxhash64(passage).alias("hash"), passage.alias("passage"), "item").distinct()


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document with ``n_words``, ``n_hit``, ``items`` and ``contaminated``.

    ``n_hit`` counts words inside any occurrence of a benchmark window, each
    once; ``items`` holds the ids of the items found. Null and empty texts
    have no words and are clean. Rows that repeat an id are told apart by
    their text; exact repeats get the same result.

    The scan produces one number per word position and joins it with the
    window table inside the same task; only hits are shuffled. Words are
    compared where the numbers match.
    """
    windows = checkpointed(item_windows(items, window=window), "benchmark-windows")
    lengths = sorted(row["length"] for row in windows.select("length").distinct().collect())  # at most `window`
    key = docs.select("doc_id", F.xxhash64("text").alias("_text"), "text")
    sized = key.select("doc_id", "_text", F.size(words_of(F.col("text"), GAP)).cast("bigint").alias("n_words"))
    placed = key.select("doc_id", "_text", normal_words(F.col("text")).alias("_words")).where(F.size("_words") > 0)
    placed = placed.select("*", F.explode(F.sequence(F.lit(0), F.size("_words") - 1)).alias("_at"))
    probes = [
        F.struct(F.lit(n).alias("length"), _window_hash("_words", F.col("_at"), n).alias("hash")) for n in lengths
    ]
    if len(probes) == 1:
        probed = placed.select("doc_id", "_text", "_at", "_words", *(probes[0][c].alias(c) for c in ("length", "hash")))
    else:
        probed = placed.select("doc_id", "_text", "_at", "_words", F.inline(F.array(*probes)))
    hits = (
        probed.where(F.col("_at") + F.col("length") <= F.size("_words"))
        .select("doc_id", "_text", "_at", "length", "hash", F.slice("_words", F.col("_at") + 1, F.col("length")).alias("passage"))
        .join(small(windows.select("length", "hash").distinct()), ["length", "hash"])
        .join(windows, ["length", "hash", "passage"])
        .groupBy("doc_id", "_text")
        .agg(
            F.collect_set(F.struct("_at", "length")).alias("_spans"),
            F.sort_array(F.collect_set("item")).alias("items"),
        )
    )
    covered = F.flatten(F.transform("_spans", lambda s: F.sequence(s["_at"], s["_at"] + s["length"] - 1)))
    hits = hits.select("doc_id", "_text", F.size(F.array_distinct(covered)).cast("bigint").alias("n_hit"), "items")
    found = sized.join(hits, same(sized, hits, ["doc_id", "_text"]), "left").select(
        sized["doc_id"],
        sized["_text"].alias("_text"),
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce("items", F.array().cast(hits.schema["items"].dataType)).alias("items"),
    )
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (MAX_SHARE * F.col("n_hit") >= F.col("n_words")))


def remove_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the contaminated ones; the rest keep their text and all columns, whatever their names."""
    bad = contamination(docs, items, window).where("contaminated").select("doc_id", "_text").distinct()
    bad = checkpointed(bad, "contaminated")
    keyed = docs.select(F.struct("*").alias("_row"), "doc_id", F.xxhash64("text").alias("_text"))
    return keyed.join(bad, same(keyed, bad, ["doc_id", "_text"]), "left_anti").select("_row.*")
