"""Delete runs of lines that occur earlier in the corpus.

Menus, notices and whole quoted articles come back as runs of lines, and
quoted paragraphs as one long line. A stretch therefore counts from ``RUN``
lines or from ``WORDS`` words on. Each document offers a few fingerprints: in
every such stretch, the line with the smallest hash. Two equal stretches
choose the same line, so every repeated stretch is sure to share a
fingerprint. Only around fingerprints that occur more than once are lines
compared, upwards and downwards, and stretches that overlap join into whole
runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.functions.keys import split_by_keys
from storeflow.llm.common import same
from storeflow.session import checkpointed

#: Lines of the shortest run that counts as repeated whatever its length in words.
RUN = 3
#: Words from which on fewer lines count too, a single one included.
WORDS = 20
#: Stands for a blank line, which is never a fingerprint.
BLANK = (1 << 63) - 1

OWNER = ["_id", "_twin", "_at"]


def _counts(start: Column, size: int, run: int, words: int) -> Column:
    """Whether the ``size`` lines from ``start`` on, with their words in ``_n``, all exist and are enough to compare."""
    total = sum((F.get("_n", start + i) for i in range(1, size)), F.get("_n", start))
    return total >= (1 if size == run else words)


def fingerprints(docs: DataFrame, run: int = RUN, words: int = WORDS) -> DataFrame:
    """``_id``, ``_twin``, ``_mark``, its line number ``_line``, and hashes ``_h`` and words ``_n`` of the lines around it."""
    lines = F.split(F.coalesce(F.col("text"), F.lit("")), "\n")
    hashed = docs.select(
        F.col("doc_id").alias("_id"),
        F.xxhash64("text").alias("_twin"),
        F.transform(
            lines, lambda line: F.when(line.rlike(r"[^\x20\x09-\x0D]"), F.xxhash64(line)).otherwise(F.lit(BLANK))
        ).alias("_h"),
        F.transform(lines, lambda line: F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+"))).alias("_n"),
    )

    def lowest(start, size):
        return F.array_min(
            F.array(*(F.struct(F.get("_h", start + i).alias("mark"), (start + i).alias("line")) for i in range(size)))
        )

    def marks(start):
        return F.array(*(F.when(_counts(start, size, run, words), lowest(start, size)) for size in range(1, run + 1)))

    chosen = F.array_distinct(F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), F.size("_h") - 1), marks))))
    found = hashed.select("_id", "_twin", "_h", "_n", F.explode(chosen).alias("_chosen"))
    return found.select(
        "_id",
        "_twin",
        F.col("_chosen.mark").alias("_mark"),
        F.col("_chosen.line").alias("_line"),
        *(F.array(*(F.get(c, F.col("_chosen.line") + i) for i in range(1 - run, run))).alias(c) for c in ("_h", "_n")),
    )


def repeated_lines(docs: DataFrame, run: int = RUN, words: int = WORDS) -> DataFrame:
    """``_id``, ``_twin`` and ``_lines``, the numbers from 0 of the lines that lie in a later copy.

    A stretch of ``run`` lines, not all blank, or of fewer lines with at least
    ``words`` words together, is a later copy if the same lines in the same
    order also start earlier: in a document with a smaller id, or further up
    in the same one. Fingerprints are counted and first places found by
    grouped sums and minima, so a notice in every document costs no more than
    any other line.
    """
    marks = checkpointed(fingerprints(docs, run, words), "line-fingerprints")
    common = marks.groupBy("_mark").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_mark")
    around = marks.join(common, "_mark", "left_semi").select(
        "_id",
        "_twin",
        F.explode(
            F.array(
                *(
                    F.struct(
                        (F.col("_line") - run + 1 + i).alias("at"),
                        F.lit(size).alias("size"),
                        _counts(F.lit(i), size, run, words).alias("counts"),
                        F.xxhash64(*(F.get("_h", F.lit(i + j)) for j in range(size))).alias("key"),
                    )
                    for size in range(1, run + 1)
                    for i in range(run - size, run)
                )
            )
        ).alias("_s"),
    )
    stretches = checkpointed(
        around.where("_s.counts")
        .select("_id", "_twin", *(F.col(f"_s.{c}").alias(f"_{c}") for c in ("at", "size", "key")))
        .distinct(),
        "line-stretches",
    )
    first = (
        stretches.groupBy("_key")
        .agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct(*OWNER)).alias("_first"))
        .where("_n > 1")
        .select("_key", "_first")
    )
    later = stretches.join(first, "_key").where(~F.struct(*OWNER).eqNullSafe(F.col("_first")))
    starts = later.groupBy("_id", "_twin").agg(F.collect_set(F.struct("_at", "_size")).alias("_starts"))
    covered = F.flatten(F.transform("_starts", lambda s: F.sequence(s["_at"], s["_at"] + s["_size"] - 1)))
    return starts.select("_id", "_twin", F.array_distinct(covered).alias("_lines"))


def delete_repeated_lines(docs: DataFrame, run: int = RUN, words: int = WORDS) -> DataFrame:
    """``docs`` with the same columns, whatever their names, their texts without the lines of later copies.

    Every row stays: a text that is one whole copy becomes empty. Null texts
    stay null. Rows that repeat an id are told apart by their text and stand
    in the order of its hash; exact copies of a row with the same id are one
    document. Texts of fewer than ``run`` lines and ``words`` words do not change.
    """
    gone = checkpointed(repeated_lines(docs, run, words), "repeated-lines")
    rows = docs.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_twin"))
    keyed, untouched = split_by_keys(rows, gone, "_twin")
    lines = F.split("_row.text", "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_lines"))
    joined = keyed.join(gone, same(keyed, gone, ["_id", "_twin"]), "left").select("_row", "_lines", lines.alias("_all"), stay.alias("_stay"))
    text = F.when(F.col("_lines").isNull(), F.col("_row.text")).otherwise(
        F.array_join(F.transform("_stay", lambda i: F.get("_all", i)), "\n")
    )
    changed = joined.select(F.col("_row").withField("text", text).alias("_row"))
    return changed.unionAll(untouched.select("_row")).select("_row.*")
