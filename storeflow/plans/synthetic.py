"""Generate retail tables and dirty copies sized like the tables of a folder.

Sizes default to the row counts of the given tables; the generated tables
are new data, drawn from a seed, and feed the cleaning and star-join jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeflow.operators import dirty, synth
from storeflow.session import workspace
from storeflow.sinks import files as sinks
from storeflow.sources.tables import RetailTables, read_table

SEED = 42
AS_OF = "2023-08-20"


def gen_customers(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """As many clean customers as the stored table holds, drawn from ``seed``."""
    n = RetailTables(spark, tables_dir).customers.count()
    return synth.gen_customers(spark, n, seed)


def gen_products(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Products with names drawn from the stored product names."""
    products = RetailTables(spark, tables_dir).products
    return synth.gen_products(spark, products.count(), seed, AS_OF, products.select("name"))


def gen_stores(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """As many stores as the stored table holds, drawn from ``seed``."""
    n = RetailTables(spark, tables_dir).stores.count()
    return synth.gen_stores(spark, n, seed)


def gen_sales_team(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """As many salespeople as the stored table holds, drawn from ``seed``."""
    n = RetailTables(spark, tables_dir).sales_team.count()
    return synth.gen_sales_team(spark, n, seed)


def gen_sales(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Sales drawn from the stored dimension tables, as many as the stored sales."""
    t = RetailTables(spark, tables_dir)
    return synth.gen_sales(
        spark, t.sales.count(), seed, t.customers, t.products, t.stores, t.sales_team
    )


def generate_retail_tables(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """All five tables from one seed, sales keys drawn from the generated dimensions.

    Sizes follow the stored tables. The tables are written as Parquet under a
    fresh folder and the generated sales are returned from there.
    """
    t = RetailTables(spark, tables_dir)
    root = workspace(spark, "generate_retail_tables")
    dims = {
        "dim_customer": synth.gen_customers(spark, t.customers.count(), seed),
        "dim_product": synth.gen_products(spark, t.products.count(), seed, AS_OF),
        "dim_store": synth.gen_stores(spark, t.stores.count(), seed),
        "dim_sales_team": synth.gen_sales_team(spark, t.sales_team.count(), seed),
    }
    for name, df in dims.items():
        sinks.write_parquet(df, f"{root}/{name}")
    read = {name: spark.read.parquet(f"{root}/{name}") for name in dims}
    sales = synth.gen_sales(
        spark,
        t.sales.count(),
        seed,
        read["dim_customer"],
        read["dim_product"],
        read["dim_store"],
        read["dim_sales_team"],
    )
    sinks.write_parquet(sales, f"{root}/fact_sales")
    return spark.read.parquet(f"{root}/fact_sales")


def inject_nulls(spark: SparkSession, tables_dir: str, p: float = 0.07, seed: int = SEED) -> DataFrame:
    """A copy of the stores with cells blanked at rate ``p``."""
    return dirty.inject_nulls(read_table(spark, tables_dir, "dim_store"), p, seed)


def inject_swaps(spark: SparkSession, tables_dir: str, p: float = 0.07, seed: int = SEED) -> DataFrame:
    """A copy of the stores with two columns swapped in rows chosen at rate ``p``."""
    return dirty.inject_swaps(read_table(spark, tables_dir, "dim_store"), p, seed)


def inject_type_errors(
    spark: SparkSession, tables_dir: str, p: float = 0.07, seed: int = SEED
) -> DataFrame:
    """A copy of the stores with wrong-typed cells at rate ``p``."""
    return dirty.inject_type_errors(read_table(spark, tables_dir, "dim_store"), p, seed)


def make_tables_dirty(spark: SparkSession, tables_dir: str, p: float = 0.07, seed: int = SEED) -> DataFrame:
    """Dirty copies of the five retail tables written as text; returns rows per table."""
    root = workspace(spark, "make_tables_dirty")
    t = RetailTables(spark, tables_dir)
    tables = {
        "dim_customer": t.customers,
        "dim_product": t.products,
        "dim_store": t.stores,
        "dim_sales_team": t.sales_team,
        "fact_sales": t.sales,
    }
    counts = []
    for name, df in tables.items():
        sinks.write_parquet(dirty.make_dirty(df, p, seed), f"{root}/{name}")
        counts.append((name, spark.read.parquet(f"{root}/{name}").count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
