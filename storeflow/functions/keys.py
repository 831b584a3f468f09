"""Which rows of a large table may have a partner in another one, told before any shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAGE = 1 << 15
#: Bits of a set of keys, 8 MB.
KEY_BITS = 1 << 26


def key_pages(slots: DataFrame, name: str) -> DataFrame:
    """The numbers in column ``name`` as bit sets of ``PAGE`` bits each."""
    return slots.groupBy(F.floor(F.col(name) / PAGE).cast("int").alias("page")).agg(
        F.bitmap_construct_agg(F.col(name) % PAGE).alias("bits")
    )


def key_slot(key: Column) -> Column:
    """The place of a key in a set of keys."""
    return F.pmod(F.xxhash64(key), F.lit(KEY_BITS))


def split_by_keys(rows: DataFrame, table: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose column ``name`` may be among that of ``table``, and the rows where it surely is not.

    Only the first part needs a join with ``table``. The set is broadcast in
    pages, 8 MB at most, and looked up without leaving the JVM.
    """
    pages = key_pages(table.select(key_slot(F.col(name)).alias("slot")), "slot").toDF("_page", "_bits")
    slot = key_slot(F.col(name))
    placed = rows.withColumn("_page", F.floor(slot / PAGE).cast("int")).join(F.broadcast(pages), "_page", "left")
    byte = F.conv(F.hex(F.substring("_bits", (slot % PAGE / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    held = F.coalesce(F.getbit(byte, (slot % 8).cast("int")) == 1, F.lit(False))
    return placed.where(held).select(*rows.columns), placed.where(~held).select(*rows.columns)
