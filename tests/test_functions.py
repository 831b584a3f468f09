"""Column helpers and ordering helpers against brute-force Python versions."""

from __future__ import annotations

from pyspark.sql import functions as F

from storeflow.functions.columns import lenient_int, percent_of, strict_int
from storeflow.functions.ordering import first_rows, with_position


def test_positions_match_a_python_sort(spark):
    df = spark.range(1000).select(
        F.col("id"), (F.xxhash64("id") % 37).alias("v")
    ).repartition(13)
    got = {r.id: r.ord for r in with_position(df, [F.col("v").desc(), F.col("id").asc()]).collect()}
    rows = sorted(((r.v, r.id) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    want = {rid: i + 1 for i, (_, rid) in enumerate(rows)}
    assert got == want


def test_first_rows_are_the_smallest(spark):
    df = spark.range(500).select((F.xxhash64("id") % 1000).alias("v"), "id").repartition(7)
    got = [r.id for r in first_rows(df, [F.col("v"), F.col("id")], 10).collect()]
    want = [rid for _, rid in sorted((r.v, r.id) for r in df.collect())[:10]]
    assert got == want


def test_lenient_and_strict_ints(spark):
    # Invented text values covering signs, fractions, blanks and overflow.
    values = ["12", " 12.0 ", "+7", "-3.99", "12.", ".5", "abc", "", None, "2147483647", "2147483648", "0012"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select(lenient_int("t").alias("l"), strict_int("t").alias("s")).collect()
    assert [r.l for r in rows] == [12, 12, 7, -3, 12, None, None, None, None, 2147483647, None, 12]
    assert [r.s for r in rows] == [12, None, 7, None, None, None, None, None, None, 2147483647, None, 12]


def test_percent_rounds_half_up(spark):
    df = spark.createDataFrame([(1450,), (1449,), (5,), (None,)], "amount bigint")
    got = [r.p for r in df.select(percent_of("amount").alias("p")).collect()]
    assert [None if g is None else float(g) for g in got] == [14.5, 14.49, 0.05, None]
