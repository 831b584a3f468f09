"""Star join and gold reports: hand-written cases and agreement with the reference SQL."""

from __future__ import annotations

import datetime

import pytest
from oracle import assert_same, spark_rows

from storeflow import schemas
from storeflow.operators import star
from storeflow.plans import retail, retail_sql

D = datetime.date
T = datetime.datetime(2024, 1, 1)


def _dims(spark, products=None, stores=None, team=None, customers=None):
    """Small invented dimension tables; defaults give one product, one store, one seller."""
    products = products or [(1, "Tea", 5.0, None, T, T, D(2025, 1, 1))]
    stores = stores or [(1, "1 Main Road", 560001, "Mo Li", D(2010, 1, 1), None)]
    team = team or [(7, "Sam", "Ray", None, "Y", "9 Hill Road", 560002, D(2015, 1, 1))]
    customers = customers or [(1, "Ada", "Stone", "4 Mill Road 560001", 560001, 0, D(2021, 1, 1))]
    return (
        spark.createDataFrame(customers, schemas.CLEAN_CUSTOMER),
        spark.createDataFrame(products, schemas.PRODUCT),
        spark.createDataFrame(stores, schemas.STORE),
        spark.createDataFrame(team, schemas.SALES_TEAM),
    )


def _sales(spark, rows):
    """Sales rows as (customer, store, product, date, seller, total)."""
    full = [(c, s, p, d, t, tot, 1, tot, None, T) for c, s, p, d, t, tot in rows]
    return spark.createDataFrame(full, schemas.SALES)


def _inputs(spark, sales, **dims):
    customers, products, stores, team = _dims(spark, **dims)
    return _sales(spark, sales), customers, products, stores, team


def test_fixed_spend_sums_to_matched_total(spark, small_dir):
    fixed = retail.customer_monthly_purchase_fixed(spark, small_dir)
    total = fixed.agg({"Monthly_Purchase": "sum"}).first()[0]
    wide = retail.wide_sales_fixed(spark, small_dir)
    assert float(total) == float(wide.agg({"total_cost": "sum"}).first()[0])


@pytest.mark.parametrize(
    "name",
    [
        "customer_monthly_purchase_fixed",
        "sales_incentive_fixed",
        "monthly_incentive",
        "spend_by_calendar_month",
        "customer_month_total",
        "seller_month_rank",
        "top_customers_per_month",
        "store_monthly_sales_fixed",
        "seller_month_total",
    ],
)
def test_matches_reference_sql(spark, odd_dir, name):
    assert_same(getattr(retail, name)(spark, odd_dir), odd_dir, getattr(retail_sql, name.upper()))


def test_report_is_sorted_descending(spark, small_dir):
    values = [r.Monthly_Purchase for r in retail.customer_monthly_purchase(spark, small_dir).collect()]
    assert values == sorted(values, key=lambda v: (v is None, -(v or 0)))


def test_salted_join_matches_plain_join(spark, small_dir, monkeypatch):
    """With a tiny hot-key threshold the walk-in and other busy customers take the salted path."""
    inputs = retail._inputs(spark, small_dir)
    plain = spark_rows(star.wide_join(*inputs))
    monkeypatch.setattr(star, "HOT_KEY_ROWS", 5)
    hot = star.hot_keys(inputs[0], "customer_id", 5, fraction=1.0).count()
    assert hot > 0
    salted = star.salted_join(
        inputs[0].select(*star.SALES_COLUMNS), star.customer_side(inputs[1]), "customer_id", min_rows=5
    )
    joined = spark_rows(
        star.join_store(
            star.join_product(star.join_sales_team(salted, star.team_side(inputs[4])), star.product_side(inputs[2])),
            star.store_side(inputs[3]),
        ).select(*star.WIDE_COLUMNS)
    )
    assert joined == plain


def test_wide_join_with_hot_customers_salted(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(star, "HOT_KEY_ROWS", 5)
    assert_same(retail.wide_sales(spark, odd_dir), odd_dir, retail_sql.WIDE_SALES)
    assert_same(retail.wide_sales_fixed(spark, odd_dir), odd_dir, retail_sql.WIDE_SALES_FIXED)


def test_month_totals_with_hot_names_salted(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(star, "HOT_KEY_ROWS", 3)
    assert_same(retail.customer_month_total(spark, odd_dir), odd_dir, retail_sql.CUSTOMER_MONTH_TOTAL)
