"""Sinks, publishing and the layered run: round trips, layouts, reruns, schema checks."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from oracle import assert_same, spark_rows
from pyspark.sql import functions as F

from storeflow import schemas
from storeflow.plans import retail, roundtrips, roundtrips_sql
from storeflow.session import checkpoint_root, local_path
from storeflow.sinks import files as sinks
from storeflow.sinks.publish import StorageTarget, publish_layer
from storeflow.sources.tables import RetailTables

EMBEDDED = {"driver": roundtrips.EMBEDDED_DRIVER}


@pytest.mark.parametrize(
    "name",
    [
        "csv_write",
        "csv_infer",
        "parquet_declared",
        "tsv_single_file",
        "object_store_read",
        "jdbc_write",
        "jdbc_read",
        "parquet_scan",
        "parquet_write",
    ],
)
def test_round_trips(spark, odd_dir, name):
    assert_same(getattr(roundtrips, name)(spark, odd_dir), odd_dir, getattr(roundtrips_sql, name.upper()))


def test_csv_keeps_line_breaks_quotes_and_blanks(spark, scratch):
    # Invented notes with a line break, quotes, a comma and padding.
    notes = ["two\nlines", 'say "hi", then', "  padded  ", None]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(notes)], "k int, note string")
    sinks.write_csv(df, f"{scratch}/c")
    sinks.write_csv(df, f"{scratch}/c")
    back = (
        spark.read.schema("k int, note string")
        .option("header", "true")
        .option("multiLine", "true")
        .option("escape", '"')
        .csv(f"{scratch}/c")
    )
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_of_one_task_is_split_into_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "CSV_FILE_ROWS", 10)
    df = spark.range(95).coalesce(1)
    sinks.write_csv(df, f"{scratch}/c")
    assert len([f for f in os.listdir(f"{scratch}/c") if f.startswith("part-")]) == 10
    assert spark_rows(spark.read.schema("id bigint").option("header", "true").csv(f"{scratch}/c")) == spark_rows(df)


def test_parquet_is_converted_from_csv_files_of_bounded_size(spark, scratch, monkeypatch):
    # Invented sales, all read by one task.
    sales = spark.range(95).selectExpr("id as customer_id", "date'2024-01-01' as sales_date", "'two\\nlines' as additional_column")
    missing = [f for f in schemas.SALES.fields if f.name not in sales.columns]
    sales = sales.select("*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in missing)).select(*schemas.SALES.fieldNames())
    sales.coalesce(1).write.parquet(f"{scratch}/fact_sales.parquet")
    copies = Path(local_path(checkpoint_root(spark))) / "storeflow"
    before = set(copies.glob("parquet_write-*"))
    monkeypatch.setattr(sinks, "CSV_FILE_ROWS", 10)
    assert spark_rows(roundtrips.parquet_write(spark, scratch)) == spark_rows(sales)
    (root,) = set(copies.glob("parquet_write-*")) - before
    assert len(list(root.glob("csv/part-*"))) == 10


def test_file_manifest_lists_more_files_for_more_sales(spark, small_dir, scratch):
    sales = spark.read.parquet(f"{small_dir}/fact_sales.parquet")
    sales.repartition(10).write.parquet(f"{scratch}/fact_sales.parquet")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        assert roundtrips.file_manifest(spark, scratch).count() == 40
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_single_tsv_is_one_file(spark, scratch):
    df = spark.range(100).repartition(7).selectExpr("id", "cast(id as string) as s")
    sinks.write_single_tsv(df, f"{scratch}/t")
    data = [f for f in os.listdir(f"{scratch}/t") if f.startswith("part-")]
    assert len(data) == 1
    with open(f"{scratch}/t/{data[0]}") as fh:
        assert fh.readline().strip() == "id\ts"


def test_single_tsv_is_written_from_a_small_copy(spark, scratch):
    copies = Path(local_path(checkpoint_root(spark))) / "storeflow"
    before = set(copies.glob("single-file-*"))
    df = spark.range(20000).repartition(7).selectExpr("id", "repeat(cast(id as string), 20) as s")
    sinks.write_single_tsv(df, f"{scratch}/t")
    (copy,) = set(copies.glob("single-file-*")) - before
    stored, (written,) = list(copy.glob("part-*")), Path(scratch, "t").glob("part-*")
    assert len(stored) == 7 and 4 * sum(f.stat().st_size for f in stored) < written.stat().st_size
    back = spark.read.schema(df.schema).option("header", "true").option("sep", "\t").csv(f"{scratch}/t")
    assert spark_rows(back) == spark_rows(df)


def test_single_tsv_of_no_rows_has_its_header(spark, scratch):
    sinks.write_single_tsv(spark.range(10).where("id > 10"), f"{scratch}/t")
    (written,) = Path(scratch, "t").glob("part-*")
    assert written.read_text() == "id\n"


def test_partitioned_layout_month_then_store(spark, small_dir, scratch):
    mart = retail.sales_team_mart(spark, small_dir)
    sinks.write_partitioned(mart, f"{scratch}/p", ["sales_month", "store_id"])
    months = [d for d in os.listdir(f"{scratch}/p") if d.startswith("sales_month=")]
    assert months and all(
        all(s.startswith("store_id=") for s in os.listdir(f"{scratch}/p/{m}") if not s.startswith("."))
        for m in months
    )
    back = spark.read.schema(schemas.SALES_TEAM_MART).parquet(f"{scratch}/p")
    assert spark_rows(back.select(*mart.columns)) == spark_rows(mart)
    one = months[0].split("=", 1)[1]
    assert back.filter(f"sales_month = '{one}'").count() == mart.filter(f"sales_month = '{one}'").count()


def test_publish_feeds_every_target_from_one_write(spark, small_dir, scratch):
    t = RetailTables(spark, small_dir)
    targets = [StorageTarget(f"{scratch}/files"), StorageTarget(f"{scratch}/store", "csv")]
    summary = publish_layer(spark, {"dim_store": t.stores}, targets).collect()
    assert {r.row_count for r in summary} == {t.stores.count()}
    back = targets[1].read(spark, "dim_store", schema=schemas.STORE)
    assert spark_rows(back) == spark_rows(t.stores)
