"""Product-delivery queries over the ``product_feed`` landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeflow.operators import nested
from storeflow.session import workspace
from storeflow.sinks import files as sinks
from storeflow.sources.tables import read_table


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nested.parse_feed(read_table(spark, tables_dir, "product_feed"))


def product_feed_job(spark: SparkSession, feed: DataFrame, out_dir: str) -> DataFrame:
    """Parse deliveries, quarantine invalid bodies, write and return one row per product."""
    parsed = nested.parse_feed(feed)
    sinks.write_parquet(nested.invalid_bodies(parsed), f"{out_dir}/quarantine")
    sinks.write_parquet(nested.feed_products(parsed), f"{out_dir}/products")
    return spark.read.parquet(f"{out_dir}/products")


def product_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per delivered product; invalid bodies written to a quarantine table."""
    feed = read_table(spark, tables_dir, "product_feed")
    return product_feed_job(spark, feed, workspace(spark, "product_feed_ingest"))


def array_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product names of each valid delivery as one array."""
    return nested.product_names(_parsed(spark, tables_dir))


def nested_filter(spark: SparkSession, tables_dir: str, ram: str = "8GB") -> DataFrame:
    """Delivered products whose RAM feature equals ``ram``."""
    return nested.products_with_ram(nested.feed_products(_parsed(spark, tables_dir)), ram)


def feed_schema_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fields that deliveries really hold, compared with the declared ones."""
    return nested.field_audit(read_table(spark, tables_dir, "product_feed"))
