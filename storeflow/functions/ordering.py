"""Ordering helpers: total orders, positions and first rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeflow.session import checkpointed


def with_position(df: DataFrame, order: list[Column], name: str = "ord") -> DataFrame:
    """Add the 1-based position of each row in a total ``order``, without one-task windows.

    A global ``row_number()`` would move every row into a single task. Here
    the rows are range-partitioned and sorted by ``order`` (a distributed
    sort) and stored once; each row's index inside its sorted partition comes from
    ``monotonically_increasing_id``, and each partition's offset from a
    running sum over the per-partition row counts, a table with one row per
    partition. ``order`` must be a total order so the sort is deterministic
    when recomputed.
    """
    sorted_df = df.orderBy(*order)
    tagged = sorted_df.withColumn("_part", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    tagged = tagged.withColumn(
        "_local", F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    )
    # Counts and numbers must come from one and the same sort.
    tagged = checkpointed(tagged, "sorted")
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local") + F.lit(1))
        .drop("_part", "_mid", "_local", "_offset")
    )


def first_rows(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order``; planned as a per-partition top-n and a merge."""
    return df.orderBy(*order).limit(n)
