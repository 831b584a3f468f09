"""Quality rules whose limits follow the corpus: per language and source, from quantile sketches.

A fixed cutoff that suits English web pages throws away good German forum
posts. Here every document is measured once, the measures of each language
and source are summarised in mergeable quantile sketches, and a document is
rejected when it lies far outside the usual range of its own group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.llm.common import words_of
from storeflow.session import checkpointed

#: Characters that fill up broken tables and markup.
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
#: Percent of words in repeated three-word windows beyond which a text is rejected anywhere.
MAX_REPEATED = 50

#: Shares judged per group, each with the least distance from the median that counts as unusual.
MEASURES = {"symbol_share": 0.05, "repeated_line_share": 0.5, "repeated_word_share": 0.2, "word_length": 3.0}
#: Distance from the median, in spreads between the 25 % and 75 % quantiles, that still passes.
SPREADS = 4.0
#: Documents at which a group counts as much as its language; smaller groups lean on the language.
EVEN_GROUP = 200
SKETCH_SIZE = 1000

MEASURED = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``_quality`` of counts over each whole text.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that repeat an earlier line) and
    ``n_repeat_words`` (words inside three-word windows that occur more than
    once in the text). All are 0 for a null or empty text. Work per document
    grows as n log n with its words, so very long texts are no special case.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    # Each step keeps only what the next one needs: the word arrays are as large as the texts.
    step = docs.select(
        "*",
        words_of(F.col(text)).alias("_words"),
        F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
        (F.size(F.split(body, SYMBOLS)) - 1).alias("_symbols"),
    )
    windows = F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)))
    step = step.select(
        *docs.columns,
        F.struct(
            F.size("_words").cast("bigint").alias("n_words"),
            F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
            F.col("_symbols").cast("bigint").alias("n_symbols"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
            F.size("_lines").cast("bigint").alias("n_lines"),
        ).alias("_counts"),
        F.slice(windows, 1, F.greatest(F.size("_words") - 2, F.lit(0))).alias("_windows"),
    )
    # Only texts with a repeated window need their windows in order.
    ordered = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    step = step.select(
        *docs.columns,
        "_counts",
        F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), ordered).alias("_sorted"),
    )
    repeated = F.filter(
        "_sorted",
        lambda e, i: (e["h"] == F.get("_sorted", i - 1)["h"]) | (e["h"] == F.get("_sorted", i + 1)["h"]),
    )
    step = step.select(*docs.columns, "_counts", F.sort_array(F.transform(repeated, lambda e: e["i"])).alias("_starts"))
    new_words = F.transform(
        "_starts", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("_starts", i + 1) - p, F.lit(3)))
    )
    n_repeat = F.coalesce(F.aggregate(new_words, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("bigint")
    return step.select(*docs.columns, F.col("_counts").withField("n_repeat_words", n_repeat).alias("_quality"))


def _shares() -> dict[str, Column]:
    q = F.col("_quality")
    return {
        "symbol_share": q["n_symbols"] / F.nullif(q["word_chars"], F.lit(0)),
        "repeated_line_share": q["n_dup_lines"] / F.nullif(q["n_lines"], F.lit(0)),
        "repeated_word_share": q["n_repeat_words"] / F.nullif(q["n_words"], F.lit(0)),
        "word_length": q["word_chars"] / F.nullif(q["n_words"], F.lit(0)),
    }


def group_limits(measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Lower and upper limit of every measure for each language and source.

    Sketches are built per group, each task combining its own rows first, and
    merged into one sketch per language. The quantiles of both are weighted by
    the size of the group, so one document more never moves its limits far.
    """
    groups = measured.groupBy(F.col(lang).alias("_lang"), F.col(source).alias("_source")).agg(
        F.count(F.lit(1)).alias("_n"),
        *(F.kll_sketch_agg_double(share, F.lit(SKETCH_SIZE)).alias(name) for name, share in _shares().items()),
    )
    groups = checkpointed(groups, "quality-sketches")
    languages = groups.groupBy(F.col("_lang").alias("_of")).agg(
        *(F.kll_merge_agg_double(name, F.lit(SKETCH_SIZE)).alias(f"all_{name}") for name in MEASURES)
    )
    limits = groups.join(languages, groups["_lang"].eqNullSafe(languages["_of"]))
    own_weight = F.col("_n") / (F.col("_n") + EVEN_GROUP)
    columns = []

    def quantile(name, q):
        own, whole = (
            F.when(F.kll_sketch_get_n_double(sketch) > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(q)))
            for sketch in (name, f"all_{name}")
        )
        return whole + own_weight * (F.coalesce(own, whole) - whole)

    for name, least in MEASURES.items():
        low, mid, high = (quantile(name, q) for q in (0.25, 0.5, 0.75))
        reach = F.greatest(F.lit(least), F.lit(SPREADS) * (high - low))
        columns.append(F.struct((mid - reach).alias("low"), (mid + reach).alias("high")).alias(name))
    return checkpointed(limits.select("_lang", "_source", *columns), "quality-limits")


def judge(measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Add ``_base_failed`` and ``_kept`` to rows that carry ``_quality``.

    Texts of fewer than ``MIN_WORDS`` words or mostly made of repeated
    windows fail everywhere; the others must lie within their group's limits.
    Null languages and sources form groups of their own.
    """
    limits = group_limits(measured, lang, source)
    q = F.col("_quality")
    failed = (q["n_words"] < MIN_WORDS) | (100 * q["n_repeat_words"] > MAX_REPEATED * q["n_words"])
    inside = F.lit(True)
    for name, share in _shares().items():
        inside = inside & F.coalesce(share.between(F.col(name)["low"], F.col(name)["high"]), F.lit(True))
    joined = measured.join(
        limits.select(*(F.col(c) for c in ("_lang", "_source")), *MEASURES),
        measured[lang].eqNullSafe(limits["_lang"]) & measured[source].eqNullSafe(limits["_source"]),
        "left",
    )
    return joined.withColumn("_base_failed", failed).withColumn("_kept", ~failed & inside).drop(
        "_lang", "_source", *MEASURES
    )


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per document with its counts and verdict; texts themselves are not stored."""
    docs = docs.select("doc_id", "lang", "source", "text")
    measured = checkpointed(with_measures(docs).select("doc_id", "lang", "source", "_quality"), "quality-measures")
    return judge(measured).select(
        "doc_id",
        *(F.col("_quality")[name].alias(name) for name in MEASURED),
        F.col("_base_failed").alias("base_failed"),
        F.col("_kept").alias("kept"),
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with the columns they came with, whatever their names; repeated rows are judged alike."""
    measured = checkpointed(with_measures(docs.select(F.struct("*").alias("_row")), "_row.text"), "quality-measured-texts")
    return judge(measured, "_row.lang", "_row.source").where("_kept").select("_row.*")
