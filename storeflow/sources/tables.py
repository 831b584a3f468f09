"""Read the stored retail and landing tables through their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeflow import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table by name with its declared schema.

    Declaring the schema skips footer-driven inference and pins types such as
    ``received_at`` to a session-zone timestamp whatever the writer used.
    """
    schema = schemas.ALL_TABLES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


class RetailTables:
    """The five raw retail tables of one folder, read lazily on access."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def customers(self) -> DataFrame:
        return self._read("dim_customer")

    @property
    def products(self) -> DataFrame:
        return self._read("dim_product")

    @property
    def stores(self) -> DataFrame:
        return self._read("dim_store")

    @property
    def sales_team(self) -> DataFrame:
        return self._read("dim_sales_team")

    @property
    def sales(self) -> DataFrame:
        return self._read("fact_sales")


def read_sales_wall_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales with ``received_at`` as the stored wall-clock time (no time zone)."""
    return spark.read.schema(schemas.SALES_WALL_CLOCK).parquet(table_path(tables_dir, "fact_sales"))
