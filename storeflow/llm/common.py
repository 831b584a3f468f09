"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: One or more of the characters that part words: blank, tab, line feed, vertical tab, form feed, return.
BLANKS = r"[\x20\x09-\x0D]+"

#: Rows of a side table that may be broadcast. Beyond it Spark plans the join by itself.
BROADCAST_ROWS = 2_000_000


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def words_of(text: Column, gap: str = BLANKS) -> Column:
    """The words of a text as an array; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), gap), "")


def sha256(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def same(left: DataFrame, right: DataFrame, names: list[str]) -> Column:
    """Equality of the named columns of two tables, with nulls equal."""
    match = F.lit(True)
    for name in names:
        match = match & left[name].eqNullSafe(right[name])
    return match


def small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``table`` with a broadcast hint if it has at most ``rows`` rows of a few numbers each.

    Counting stops just beyond the limit, so a large table costs little here.
    """
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table
