"""Streaming restarts, generators and fault injectors."""

from __future__ import annotations

import datetime
from pathlib import Path

from oracle import spark_rows
from pyspark.sql import functions as F

from storeflow import schemas
from storeflow.operators import cleaning, dirty, synth
from storeflow.sources.tables import RetailTables
from storeflow.session import checkpoint_root, checkpointed, local_path
from storeflow.sources.tables import read_table
from storeflow.streaming import customers as customer_stream
from storeflow.streaming import sales as sales_stream

T0 = datetime.datetime(2024, 1, 1, 10, 0, 0)


def _sales_rows(start: int, count: int, repeat_every: int = 5):
    """Invented sales arriving one minute apart, every fifth row delivered twice."""
    rows = []
    for i in range(start, start + count):
        row = (100 + i % 3, 1, "Tea", datetime.date(2023, 12, 1 + i % 28), 7, 10, 2, 20 + i, None,
               T0 + datetime.timedelta(minutes=i))
        rows.append(row)
        if i % repeat_every == 0:
            rows.append(row)
    return rows


def test_sales_stream_restart_stores_each_row_once(spark, scratch):
    landing, table, checkpoint = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ck"
    first = spark.createDataFrame(_sales_rows(0, 20), schemas.SALES)
    first.coalesce(1).write.mode("append").parquet(landing)
    sales_stream.run_sales_ingest(spark, landing, table, checkpoint)
    second = spark.createDataFrame(_sales_rows(20, 20), schemas.SALES)
    second.coalesce(1).write.mode("append").parquet(landing)
    sales_stream.run_sales_ingest(spark, landing, table, checkpoint)
    sales_stream.run_sales_ingest(spark, landing, table, checkpoint)
    stored = sales_stream.read_ingested(spark, table)
    expected = first.unionByName(second).distinct()
    assert spark_rows(stored) == spark_rows(expected)


def test_unordered_overlapping_files_lose_no_row(spark, scratch, small_dir):
    """Twenty files in no order of time, a restart, a second delivery of half of them, and a replayed batch."""
    landing, table, checkpoint = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ck"
    sales = read_table(spark, small_dir, "fact_sales")
    sales.repartition(20, "customer_id", "store_id").write.parquet(landing)
    sales_stream.run_sales_ingest(spark, landing, table, checkpoint)
    again = sales.where("quantity > 10")
    again.repartition(5).write.mode("append").parquet(landing)
    sales_stream.run_sales_ingest(spark, landing, table, checkpoint)
    expected = spark_rows(sales.distinct())
    assert spark_rows(sales_stream.read_ingested(spark, table)) == expected
    last = spark.read.schema(schemas.SALES).parquet(table).where("batch = 0").select(*sales.columns)
    sales_stream.store_new_rows(checkpointed(last), 0, table)
    assert spark_rows(sales_stream.read_ingested(spark, table)) == expected


def test_a_batch_is_stored_without_a_copy_on_the_way(spark, scratch):
    copies = Path(local_path(checkpoint_root(spark))) / "storeflow"
    before = set(copies.glob("*"))
    rows = spark.createDataFrame(_sales_rows(0, 20), schemas.SALES)
    sales_stream.create_table(spark, f"{scratch}/table")
    for batch_id in (0, 1):
        sales_stream.store_new_rows(rows, batch_id, f"{scratch}/table")
    assert spark_rows(sales_stream.read_ingested(spark, f"{scratch}/table")) == spark_rows(rows.distinct())
    assert set(copies.glob("*")) == before


def test_only_possible_repeats_of_a_batch_are_shuffled_whole(spark):
    batch = spark.range(0, 4000, numPartitions=4).selectExpr("id", "if(id % 2 = 0, null, 'x') as note")
    earlier = batch.where("id % 1000 < 10")
    new = sales_stream.rows_not_in(batch.unionAll(batch.where("id % 1000 = 500")), earlier)
    assert spark_rows(new) == spark_rows(batch.where("id % 1000 >= 10"))
    stayed = new.where("id % 1000 != 500").select(F.expr("id div 1000"), F.spark_partition_id()).distinct()
    assert stayed.count() == 4


def test_rows_with_equal_hashes_are_told_apart(spark):
    # The hash passes over NULLs, so these two rows have the same one.
    batch = spark.createDataFrame([(None, 1), (1, None), (1, None)], "a int, b int")
    assert batch.select(F.xxhash64("a", "b")).distinct().count() == 1
    new = sales_stream.rows_not_in(batch, batch.where("a is null"))
    assert [tuple(row) for row in new.collect()] == [(1, None)]


def test_monthly_spend_counts_late_rows(spark, scratch):
    landing, table, checkpoint = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ck"
    rows = _sales_rows(0, 10)
    # One invented sale that arrives a year after it happened.
    late = (100, 1, "Tea", datetime.date(2022, 12, 1), 7, 10, 2, 999, None, T0 + datetime.timedelta(days=1))
    spark.createDataFrame(rows, schemas.SALES).coalesce(1).write.parquet(landing)
    sales_stream.run_monthly_spend(spark, landing, table, checkpoint)
    spark.createDataFrame([late], schemas.SALES).write.mode("append").parquet(landing)
    sales_stream.run_monthly_spend(spark, landing, table, checkpoint)
    got = {(r.customer_id, r.Year, r.Month): (r.spend, r.sale_rows) for r in sales_stream.monthly_spend(spark, table).collect()}
    assert got[(100, 2022, 12)] == (999, 1)
    distinct = {r for r in rows}
    want = {}
    for r in distinct:
        key = (r[0], r[3].year, r[3].month)
        spend, n = want.get(key, (0, 0))
        want[key] = (spend + r[7], n + 1)
    want[(100, 2022, 12)] = (999, 1)
    assert got == want


def test_customer_stream_equals_batch_cleaning(spark, small_dir, scratch):
    raw = RetailTables(spark, small_dir).customers
    landing = f"{scratch}/landing"
    bucket = F.pmod(F.xxhash64(*raw.columns), F.lit(3))
    for i in range(3):
        raw.filter(bucket == i).write.mode("append").parquet(landing)
        customer_stream.run_customer_cleaning(spark, landing, f"{scratch}/out", f"{scratch}/ck")
    got = customer_stream.cleaned_customers(spark, f"{scratch}/out")
    assert spark_rows(got) == spark_rows(cleaning.clean_customers(raw))
    rejected = customer_stream.rejected_customers(spark, f"{scratch}/out").count()
    assert got.count() + rejected == raw.count()


def test_generators_do_not_depend_on_partitioning(spark):
    a = synth.gen_customers(spark, 500, seed=3)
    b = synth.gen_customers(spark, 500, seed=3).repartition(7)
    assert spark_rows(a) == spark_rows(b)
    assert spark_rows(a) != spark_rows(synth.gen_customers(spark, 500, seed=4))


def test_generated_customers_follow_their_rules(spark):
    rows = synth.gen_customers(spark, 2000, seed=1).collect()
    ids = [r.customer_id for r in rows]
    assert len(set(ids)) == 2000 and min(ids) >= 1000 and max(ids) <= 9999
    for r in rows:
        assert r.first_name.isalpha() and r.last_name.isalpha()
        assert r.pincode.isdigit() and len(r.pincode) == 6
        assert r.phone_number.isdigit() and len(r.phone_number) == 10
        assert r.address[-6:].isdigit() and r.address[-7] in ", -"
        assert datetime.date(2020, 1, 1) <= r.customer_joining_date <= datetime.date(2023, 8, 20)


def test_generated_team_and_products(spark):
    team = synth.gen_sales_team(spark, 300, seed=2).collect()
    assert [r.id for r in sorted(team)] == list(range(1, 301))
    for r in team:
        assert (r.manager_id is None) == (r.is_manager == "Y")
        assert r.manager_id is None or 1 <= r.manager_id <= 300
    products = synth.gen_products(spark, 400, seed=2, as_of="2023-08-20").collect()
    as_of = datetime.datetime(2023, 8, 20)
    for p in products:
        assert 10 <= p.current_price <= 500 and 5 <= round(p.old_price - p.current_price, 2) <= 100
        assert p.created_date <= p.updated_date <= as_of
        assert as_of - datetime.timedelta(days=3 * 366) <= p.created_date
        assert datetime.date(2023, 8, 20) <= p.expiry_date <= datetime.date(2024, 8, 19)


def test_generated_sales_use_dimension_keys(spark, small_dir):
    t = RetailTables(spark, small_dir)
    sales = synth.gen_sales(spark, 1000, 5, t.customers, t.products, t.stores, t.sales_team)
    assert sales.count() == 1000
    assert sales.filter(F.col("total_cost") != F.col("price") * F.col("quantity")).count() == 0
    stores = {r.id for r in t.stores.select("id").collect()}
    assert {r.store_id for r in sales.select("store_id").distinct().collect()} <= stores
    first_price = {}
    for r in t.products.select("name", "current_price").collect():
        first_price.setdefault(r.name, int(r.current_price))
    for r in sales.select("product_name", "price").distinct().collect():
        assert first_price[r.product_name] == r.price


def test_injectors_keep_their_laws(spark, small_dir):
    stores = RetailTables(spark, small_dir).stores
    text = stores.select(*dirty.as_text(stores))
    nulls = dirty.inject_nulls(stores, 0.3, 1)
    for clean, dirty_row in zip(text.collect(), nulls.collect()):
        assert all(d is None or d == c for c, d in zip(clean, dirty_row))
    swaps = dirty.inject_swaps(stores, 0.5, 1)
    changed = 0
    for clean, dirty_row in zip(text.collect(), swaps.collect()):
        assert sorted(map(str, clean)) == sorted(map(str, dirty_row))
        changed += clean != dirty_row
    assert changed > 0
    typed = dirty.inject_type_errors(stores, 0.5, 1).collect()
    words = {r.store_pincode for r in typed if not (r.store_pincode or "0").isdigit()}
    assert len(words) == 1 and words.pop().isalpha()
