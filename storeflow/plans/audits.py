"""Audit and statistics queries over a folder of stored retail tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from storeflow.operators import cleaning, hierarchy, quality, reconciliation, sales_stats
from storeflow.sources.tables import RetailTables, read_sales_wall_clock, table_path


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension join keys that occur more than once and so multiply sales."""
    t = RetailTables(spark, tables_dir)
    return quality.duplicate_keys(
        t.products, t.stores, t.sales_team, cleaning.clean_customers(t.customers)
    )


def orphan_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales the star join loses, with a flag for each key that has no match."""
    t = RetailTables(spark, tables_dir)
    return quality.orphan_sales(
        t.sales, cleaning.clean_customers(t.customers), t.products, t.stores, t.sales_team
    )


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales with exact repeats (re-sent deliveries) removed."""
    return sales_stats.distinct_sales(RetailTables(spark, tables_dir).sales)


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings of the manager flag and of product names, with row counts."""
    t = RetailTables(spark, tables_dir)
    return reduce(
        DataFrame.unionByName,
        [
            quality.value_counts(t.sales_team, "dim_sales_team", "is_manager"),
            quality.value_counts(t.sales, "fact_sales", "product_name"),
        ],
    )


def describe_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names, types and nullability of the five retail tables as their stored files have them."""
    names = ("fact_sales", "dim_product", "dim_store", "dim_sales_team", "dim_customer")
    found = {name: spark.read.parquet(table_path(tables_dir, name)).schema for name in names}
    return quality.describe_schema(spark, found)


def store_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total cost and rows per store and month; every sale counts."""
    return sales_stats.store_monthly_sales(RetailTables(spark, tables_dir).sales)


def store_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store and month pairs that have sales."""
    return sales_stats.store_months(RetailTables(spark, tables_dir).sales)


def sort_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store monthly totals numbered in descending order with a total tie-break."""
    return sales_stats.sorted_store_months(RetailTables(spark, tables_dir).sales)


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` sales by arrival time, then a total tie-break."""
    return sales_stats.preview_sales(RetailTables(spark, tables_dir).sales, n)


def late_sales_audit(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Late arrivals per store and arrival month, on the stored wall-clock arrival times."""
    return sales_stats.late_sales_audit(read_sales_wall_clock(spark, tables_dir), days)


def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per store and month."""
    return sales_stats.approx_distinct_customers(RetailTables(spark, tables_dir).sales)


def approx_sale_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of sale value per store."""
    return sales_stats.approx_sale_quantiles(RetailTables(spark, tables_dir).sales)


def sales_after_expiry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales dated on or after the expiry of the product sold."""
    t = RetailTables(spark, tables_dir)
    return sales_stats.sales_after_expiry(t.sales, t.products)


def sales_team_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each salesperson's top manager, chain depth and whether the chain loops."""
    return hierarchy.resolve_chains(RetailTables(spark, tables_dir).sales_team)


def sales_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why the reports' monthly totals differ from the recorded sales: lost, multiplied and resent cost."""
    t = RetailTables(spark, tables_dir)
    return reconciliation.sales_reconciliation(t.sales, cleaning.clean_customers(t.customers), t.products, t.stores, t.sales_team)


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers of each month of first purchase come back in later months."""
    return sales_stats.customer_retention(RetailTables(spark, tables_dir).sales)


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and customers by store, product and month, with all subtotals."""
    return sales_stats.sales_cube(RetailTables(spark, tables_dir).sales)
