"""Retail queries over a folder of stored tables.

Each function takes a Spark session and the folder holding the raw retail
tables (``dim_customer``, ``dim_product``, ``dim_store``, ``dim_sales_team``,
``fact_sales`` as Parquet) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeflow.operators import cleaning, reports, star
from storeflow.sources.tables import RetailTables


def _inputs(spark: SparkSession, tables_dir: str):
    t = RetailTables(spark, tables_dir)
    customers = cleaning.clean_customers(t.customers)
    return t.sales, customers, t.products, t.stores, t.sales_team


def clean_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw customers cleaned with the historic bronze rules."""
    return cleaning.clean_customers(RetailTables(spark, tables_dir).customers)


def clean_customers_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw customers cleaned with the corrected rules."""
    return cleaning.clean_customers_fixed(RetailTables(spark, tables_dir).customers)


def customer_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw customers the historic rules drop, each with its first failed rule."""
    return cleaning.customer_rejects(RetailTables(spark, tables_dir).customers)


def cleaning_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows before cleaning, after each historic rule, and kept."""
    return cleaning.rule_row_counts(cleaning.tag_plain(RetailTables(spark, tables_dir).customers))


def wide_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales joined to cleaned customers, products by name, stores and sellers."""
    return star.wide_join(*_inputs(spark, tables_dir))


def wide_sales_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The star join with one row per dimension key, so no sale is multiplied."""
    return star.wide_join_fixed(*_inputs(spark, tables_dir))


def customer_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer mart: eight customer and sale columns, one row per wide row."""
    return star.customer_mart(wide_sales(spark, tables_dir))


def sales_team_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales-team mart: store, seller and manager columns with each sale's cost and month."""
    return star.sales_team_mart(wide_sales(spark, tables_dir))


def customer_monthly_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly customer spend pooled by full name, largest first."""
    return reports.customer_monthly_purchase(*_inputs(spark, tables_dir))


def customer_monthly_purchase_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly customer spend keyed by id, each sale once."""
    return reports.customer_monthly_purchase_fixed(*_inputs(spark, tables_dir))


def spend_by_calendar_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per full name and month number, years pooled, largest first."""
    return reports.spend_by_calendar_month(*_inputs(spark, tables_dir))


def customer_month_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer-mart row with its full name's spend in that month."""
    return reports.customer_month_total(customer_mart(spark, tables_dir))


def top_customers_per_month(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The top ``k`` customers by spend in each month, ties kept."""
    return reports.top_customers_per_month(*_inputs(spark, tables_dir), k=k)


def sales_incentive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1% of each seller name's best month, one row per store of that month."""
    return reports.sales_incentive(*_inputs(spark, tables_dir))


def sales_incentive_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1% of each seller's own best month, one row per tied month."""
    return reports.sales_incentive_fixed(*_inputs(spark, tables_dir))


def monthly_incentive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1% of every month's total for each seller name, one row per store."""
    return reports.monthly_incentive(*_inputs(spark, tables_dir))


def seller_month_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sales-team mart row ranked within its seller name by monthly total."""
    return reports.seller_month_rank(sales_team_mart(spark, tables_dir))



def customer_rejects_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw customers the corrected rules drop, each with its first failed rule."""
    return cleaning.select_rejected(cleaning.tag_fixed(RetailTables(spark, tables_dir).customers))


def cleaning_row_counts_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows before cleaning, after each corrected rule, and kept."""
    tagged = cleaning.tag_fixed(RetailTables(spark, tables_dir).customers)
    return cleaning.rule_row_counts(tagged, cleaning.FIXED_RULES)


def store_monthly_sales_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store totals per month over fully matched sales, each sale counted once."""
    return reports.store_month_totals_fixed(*_inputs(spark, tables_dir))


def seller_month_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sales-team mart row with its seller name's total for that month."""
    return reports.seller_month_rank(sales_team_mart(spark, tables_dir)).drop("rnk")
