"""Write-and-read-back queries for every sink: CSV, Parquet, layouts, databases, stores.

Each query writes a table from the given folder to a fresh location under
the session's checkpoint root and returns what reading it back gives, so
the query proves the round trip. Production callers use the sink functions
in ``storeflow.sinks`` directly, with their own locations and database URLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeflow import schemas
from storeflow.operators import catalog, star
from storeflow.plans import retail
from storeflow.session import local_path, workspace
from storeflow.sinks import files as sinks
from storeflow.sinks import jdbc as jdbc_sink
from storeflow.sinks.publish import DatabaseTarget, StorageTarget, publish_layer
from storeflow.sources import files as sources
from storeflow.sources import jdbc as jdbc_source
from storeflow.sources.tables import RetailTables, read_table

# Microsecond timestamps survive a CSV round trip only with an explicit format.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
EMBEDDED_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def scratch_database(spark: SparkSession, name: str) -> DatabaseTarget:
    """An embedded database inside the Spark process, for local runs and tests.

    Only a local-mode session can share it between tasks; on a cluster pass
    a ``DatabaseTarget`` for a real server instead.
    """
    folder = local_path(workspace(spark, name))
    return DatabaseTarget(f"jdbc:derby:{folder}/db;create=true", {"driver": EMBEDDED_DRIVER})


def _write_sales_csv(sales: DataFrame, path: str) -> None:
    sinks.write_csv(sales, path, timestampFormat=CSV_TIMESTAMP_FORMAT)


def csv_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales written as CSV twice (overwrite), read back with the declared schema."""
    sales = RetailTables(spark, tables_dir).sales
    path = workspace(spark, "csv_write")
    _write_sales_csv(sales, path)
    _write_sales_csv(sales, path)
    return (
        spark.read.schema(schemas.SALES)
        .option("header", "true")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .csv(path)
    )


def csv_infer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales written as CSV and read back with inferred types, multi-line notes intact."""
    sales = RetailTables(spark, tables_dir).sales
    path = workspace(spark, "csv_infer")
    _write_sales_csv(sales, path)
    return (
        spark.read.option("header", "true")
        .option("inferSchema", "true")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .csv(path)
    )


def parquet_declared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales team written as Parquet and read through a reordered declared schema."""
    path = workspace(spark, "parquet_declared")
    sinks.write_parquet(RetailTables(spark, tables_dir).sales_team, path)
    declared = "pincode bigint, id bigint, is_manager string, manager_id double"
    return spark.read.schema(declared).parquet(path)


def parquet_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales-team mart laid out by month then store, read back whole."""
    path = workspace(spark, "parquet_partitioned")
    sinks.write_partitioned(retail.sales_team_mart(spark, tables_dir), path, ["sales_month", "store_id"])
    return spark.read.schema(schemas.SALES_TEAM_MART).parquet(path).select(
        *star.SALES_TEAM_MART_COLUMNS
    )


def tsv_single_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned catalogue exported as one tab-separated file, read back as text."""
    path = workspace(spark, "tsv_single_file")
    cleaned = catalog.clean_catalog(read_table(spark, tables_dir, "catalog_lines"))
    sinks.write_single_tsv(cleaned, path)
    return spark.read.option("header", "true").option("sep", "\t").option("escape", '"').csv(path)


def object_store_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales published under a storage location in Parquet; returns each part file."""
    target = StorageTarget(workspace(spark, "object_store_write"), "parquet")
    target.write(RetailTables(spark, tables_dir).sales, "fact_sales")
    return sources.file_manifest(spark, target.path("fact_sales"), extension=".parquet")


def object_store_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products written under a location in several parts, then loaded from it."""
    target = StorageTarget(workspace(spark, "object_store_read"), "parquet")
    target.write(RetailTables(spark, tables_dir).products.repartition(4), "dim_product")
    return sources.read_dataset(spark, target.path("dim_product"), "parquet")


def file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales written as part files, then listed by prefix and extension with sizes."""
    root = workspace(spark, "file_manifest")
    sales = RetailTables(spark, tables_dir).sales
    # Four files for each split of the input, so more sales give more files, not larger tasks.
    sinks.write_parquet(sales.repartition(4 * sales.rdd.getNumPartitions()), root)
    return sources.file_manifest(spark, root, prefix="part-", extension=".parquet")


def jdbc_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores appended to a database table twice, then read back: every row twice."""
    db = scratch_database(spark, "jdbc_write")
    stores = RetailTables(spark, tables_dir).stores
    for _ in range(2):
        jdbc_sink.write_table(stores, db.url, "dim_store", mode="append", properties=db.properties)
    return jdbc_source.read_table(spark, db.url, "dim_store", properties=db.properties)


def jdbc_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales written to a database, read back in parallel ranges of the seller id."""
    db = scratch_database(spark, "jdbc_read")
    jdbc_sink.write_table(
        RetailTables(spark, tables_dir).sales, db.url, "fact_sales", properties=db.properties
    )
    return jdbc_source.read_table(
        spark,
        db.url,
        "fact_sales",
        partition_column="sales_person_id",
        num_partitions=8,
        properties=db.properties,
    )


def layer_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five raw retail tables published to files, a database and object storage."""
    t = RetailTables(spark, tables_dir)
    tables = {
        "dim_customer": t.customers,
        "dim_product": t.products,
        "dim_store": t.stores,
        "dim_sales_team": t.sales_team,
        "fact_sales": t.sales,
    }
    targets = [
        StorageTarget(workspace(spark, "layer_publish-files"), "parquet"),
        scratch_database(spark, "layer_publish-db"),
        StorageTarget(workspace(spark, "layer_publish-store"), "csv"),
    ]
    return publish_layer(spark, tables, targets)


def parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales read straight from their Parquet folder, types from the file footers."""
    return sources.read_dataset(spark, f"{tables_dir.rstrip('/')}/fact_sales.parquet", "parquet")


def parquet_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales converted from CSV to Parquet: written as CSV, read with the declared schema, written as Parquet."""
    root = workspace(spark, "parquet_write")
    _write_sales_csv(RetailTables(spark, tables_dir).sales, f"{root}/csv")
    from_csv = (
        spark.read.schema(schemas.SALES)
        .option("header", "true")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .csv(f"{root}/csv")
    )
    sinks.write_parquet(from_csv, f"{root}/parquet")
    return spark.read.parquet(f"{root}/parquet")
