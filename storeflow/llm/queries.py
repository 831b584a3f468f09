"""Corpus reports over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.llm import (
    bpe,
    decontamination,
    divergence,
    language,
    line_repeats,
    near_duplicates,
    personal_data,
    quality,
    repeats,
    toxicity,
    url_filter,
)
from storeflow.llm.common import read_documents, sha256


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the adaptive quality rules for every document."""
    return quality.quality_report(read_documents(spark, tables_dir))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and the items found."""
    items = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    found = decontamination.contamination(read_documents(spark, tables_dir), items)
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        sha256(F.array_join(names, ",")).alias("items_sha256"),
        "contaminated",
    )


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    encoded = bpe.encode(read_documents(spark, tables_dir), ["doc_id"], decoded="decoded")
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids_sha256", sha256(F.col("decoded")).alias("decoded_sha256")
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that occur earlier."""
    left = repeats.remove_repeats(read_documents(spark, tables_dir))
    return left.select("doc_id", "n_words", "n_removed", sha256(F.col("text")).alias("kept_sha256"))


def _remainder(divisor: int) -> Column:
    """Splits documents into folds by a checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor, F.lit(0))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out from learning."""
    docs = read_documents(spark, tables_dir)
    held_out = _remainder(3) == 1
    dictionaries = language.learn_languages(docs.where(~held_out))
    found = language.predict_language(docs, dictionaries, ["doc_id", held_out.alias("held_out")])
    return found.select("doc_id", "held_out", "lang_pred", "score", "reliable")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document and its toxic passages; a fifth of the labels is held out from learning."""
    docs = read_documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    held_out = _remainder(5) == 0
    model = toxicity.learn_toxicity(docs, labels.where(~held_out))
    found = toxicity.find_passages(docs, model, ["doc_id", held_out.alias("held_out")])
    return found.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by the address rules and the rules of its aliases."""
    return url_filter.judge_pages(spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of the fixed formats and digests of all spans."""
    docs = read_documents(spark, tables_dir)
    found = personal_data.find_personal_data(docs, personal_data.learn_detector(docs), ["doc_id"])

    def listed(spans: Column) -> Column:
        order = F.array(*(F.lit(k) for k in (*personal_data.FORMATS, *personal_data.PROPOSED)))
        ranked = F.transform(spans, lambda s: F.struct(s["start"], F.array_position(order, s["kind"]), s["end"], s["kind"].alias("kind")))
        return F.array_join(
            F.transform(F.array_sort(ranked), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
        )

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, personal_data.FORMATS), sha256(listed(F.col("known"))).alias("base_sha256"), listed(F.concat("known", "found")).alias("spans")
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and digest of every document after repeated runs of lines are deleted."""
    left = line_repeats.delete_repeated_lines(read_documents(spark, tables_dir))
    lines = F.when(F.col("text") == "", 0).otherwise(F.size(F.split(F.coalesce("text", F.lit("")), "\n")))
    return left.select("doc_id", lines.cast("bigint").alias("n_lines"), sha256(F.coalesce("text", F.lit(""))).alias("text_sha256"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of nearly equal documents that each document belongs to."""
    return near_duplicates.near_duplicates(read_documents(spark, tables_dir))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words."""
    return divergence.divergence(read_documents(spark, tables_dir))
