"""Audits, statistics and manager chains."""

from __future__ import annotations

import pytest
from oracle import assert_same
from pyspark.sql import functions as F

from storeflow import schemas
from storeflow.operators import hierarchy
from storeflow.plans import audits, audits_sql
from storeflow.sources.tables import RetailTables


@pytest.mark.parametrize(
    "name",
    [
        "duplicate_keys",
        "orphan_sales",
        "distinct_rows",
        "distinct_values",
        "describe_schema",
        "store_monthly_sales",
        "store_months",
        "sort_desc",
        "preview_rows",
        "late_sales_audit",
        "sales_after_expiry",
        "sales_team_hierarchy",
    ],
)
def test_matches_reference_sql(spark, odd_dir, name):
    assert_same(getattr(audits, name)(spark, odd_dir), odd_dir, getattr(audits_sql, name.upper()))


def test_sort_positions_are_a_total_order(spark, small_dir):
    rows = audits.sort_desc(spark, small_dir).orderBy("ord").collect()
    assert [r.ord for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-(r.monthly_sales if r.monthly_sales is not None else -(10**18)), r.store_id, r.sales_month) for r in rows]
    assert keys == sorted(keys)


def test_approx_distinct_within_bounds(spark, check_dir):
    approx = {(r.store_id, r.sales_month): r.customers for r in audits.approx_distinct_customers(spark, check_dir).collect()}
    sales = RetailTables(spark, check_dir).sales
    exact = {
        (r[0], r[1]): r[2]
        for r in sales.selectExpr("store_id", "date_format(sales_date, 'yyyy-MM') AS m", "customer_id")
        .groupBy("store_id", "m")
        .agg(F.countDistinct("customer_id"))
        .collect()
    }
    assert set(approx) == set(exact)
    for key, true in exact.items():
        if true >= 100:
            assert abs(approx[key] - true) <= 0.05 * true
        else:
            assert abs(approx[key] - true) <= 2


def test_approx_quantiles_rank_error(spark, check_dir):
    got = {r.store_id: (r.p50, r.p95) for r in audits.approx_sale_quantiles(spark, check_dir).collect()}
    values = {}
    for r in RetailTables(spark, check_dir).sales.select("store_id", "total_cost").collect():
        if r.total_cost is not None:
            values.setdefault(r.store_id, []).append(r.total_cost)
    for store, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, v in zip((0.5, 0.95), got[store]):
            assert v in vals
            lo = vals.index(v)
            hi = n - 1 - vals[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_manager_chains_with_loops(spark):
    # Invented team: 1 <- 2 <- 3 (top 1), 4 <-> 5 loop, 6 points at itself, 7 at an unknown id.
    team = spark.createDataFrame(
        [
            (1, None),
            (2, 1.0),
            (3, 2.0),
            (4, 5.0),
            (5, 4.0),
            (6, 6.0),
            (7, 99.0),
        ],
        "id bigint, manager_id double",
    )
    got = {r.id: (r.top_id, r.depth, r.cycle) for r in hierarchy.resolve_chains(team).collect()}
    assert got == {
        1: (1, 0, False),
        2: (1, 1, False),
        3: (1, 2, False),
        4: (5, 1, True),
        5: (4, 1, True),
        6: (6, 0, True),
        7: (7, 0, False),
    }


def test_describe_schema_reports_declared_types(spark, small_dir):
    rows = audits.describe_schema(spark, small_dir).filter("table_name = 'fact_sales'").orderBy("position").collect()
    assert [r.column_name for r in rows] == schemas.SALES.fieldNames()
    assert rows[-1].data_type == "timestamp"


def test_orphans_with_hot_customers_salted(spark, odd_dir, monkeypatch):
    from storeflow.operators import star

    monkeypatch.setattr(star, "HOT_KEY_ROWS", 5)
    assert_same(audits.orphan_sales(spark, odd_dir), odd_dir, audits_sql.ORPHAN_SALES)
