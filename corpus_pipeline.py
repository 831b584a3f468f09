"""From raw documents to training tokens, in stages that each work on what the one before has kept.

    quality           drop documents that fail the quality rules of their language and source
    line dedup        delete runs of lines that occur earlier
    near duplicates   keep one document of each group of nearly equal ones
    decontamination   drop documents that hold benchmark passages
    tokens            encode the texts and check that decoding restores them

Every stage but the last returns the columns of its input. Each result is
stored as Parquet before the next stage starts, so a lost machine costs no
more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.llm import bpe, decontamination, line_repeats, near_duplicates, quality
from storeflow.llm.common import read_documents
from storeflow.session import checkpointed


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return quality.keep_good_documents(docs)


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return line_repeats.delete_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return near_duplicates.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    items = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return decontamination.remove_contaminated(docs, items)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id``, ``lang``, ``source``, ``ids``, ``n_tokens`` and whether decoding gives the text back."""
    kept = ["doc_id", "lang", "source"]
    encoded = bpe.encode(docs, [*kept, "text"], decoded="decoded")
    return encoded.select(
        *kept,
        "ids",
        F.size("ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"),
    )


STAGES = [
    ("quality", keep_good),
    ("line dedup", delete_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = checkpointed(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
