"""Streaming ingestion of sales and incremental monthly spend.

Sales arrive as Parquet files dropped into a landing folder. Both jobs are
Structured Streaming queries with their progress in a checkpoint folder, so
a stopped job resumes where it left off: files already committed are not
read again, and a batch that was interrupted is replayed.

Each row is stored once, whenever and in whatever file it arrives again. A
batch drops its own repeats and then the rows that earlier batches stored,
compared in all columns with NULLs equal. Repeats carry the same
``received_at``, so only the stored periods that the batch touches are read. No
row is ever too late.

Every batch is written by ``foreachBatch`` into its own folder named by the
batch id, with overwrite, and never compared with that folder. A replayed
batch therefore replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storeflow import schemas
from storeflow.functions.keys import split_by_keys
from storeflow.streaming.runs import finish, trigger_options


def period_of(time: str, days: int) -> Column:
    """The stretch of ``days`` days in UTC, counted from 1970, by which stored rows are laid out."""
    return F.coalesce(F.floor(F.unix_seconds(time) / (days * 86_400)).cast("int"), F.lit(-1))


def sales_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 8) -> DataFrame:
    """Sales files of the landing folder as a stream, oldest files first."""
    return (
        spark.readStream.schema(schemas.SALES)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
    )


def _stored(spark: SparkSession, table_dir: str, schema: StructType = schemas.SALES) -> DataFrame:
    return spark.read.schema(schema).parquet(table_dir)


def create_table(spark: SparkSession, table_dir: str, schema: StructType = schemas.SALES) -> None:
    """Lay down an empty batch, so the table can be read before its first row."""
    empty = spark.createDataFrame([], schema)
    empty.write.mode("overwrite").parquet(f"{table_dir}/batch=-1/period=-1")


def rows_not_in(batch: DataFrame, earlier: DataFrame) -> DataFrame:
    """The distinct rows of ``batch`` that ``earlier`` does not hold, compared in all columns with NULLs equal.

    For most rows only a hash is shuffled. A row whose hash occurs once in both
    tables is no repeat and stays where it was read; the others are compared whole.
    """
    names = batch.columns
    both = batch.withColumn("_stored", F.lit(False)).unionAll(earlier.select(*names, F.lit(True).alias("_stored")))
    both = both.withColumn("_hash", F.xxhash64(*names))
    shared = both.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    doubtful, single = split_by_keys(both, shared, "_hash")
    compared = doubtful.groupBy(*names).agg(F.max("_stored").alias("_stored"))
    return single.select(*names, "_stored").unionAll(compared).where("not _stored").drop("_stored")


def store_new_rows(
    batch: DataFrame, batch_id: int, table_dir: str, schema: StructType = schemas.SALES, time: str = "received_at", days: int = 30
) -> DataFrame:
    """Store the distinct rows of a batch that no other batch has stored, and return them."""
    spark = batch.sparkSession
    names = batch.columns
    periods = [row[0] for row in batch.select(period_of(time, days)).distinct().collect()]
    earlier = _stored(spark, table_dir, schema).where((F.col("batch") != batch_id) & F.col("period").isin(periods))
    new = rows_not_in(batch, earlier)
    new.withColumn("period", period_of(time, days)).write.mode("overwrite").partitionBy("period").parquet(
        f"{table_dir}/batch={batch_id}"
    )
    return _stored(spark, table_dir, schema).where(F.col("batch") == batch_id).select(*names)


def run_sales_ingest(
    spark: SparkSession, landing: str, table_dir: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append newly delivered distinct sales to the bronze table: once (then stop) or every ``every``."""
    create_table(spark, table_dir)

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        store_new_rows(batch, batch_id, table_dir)

    query = (
        sales_stream(spark, landing)
        .writeStream.foreachBatch(add_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(every))
        .start()
    )
    return finish(query, every)


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The bronze sales table written by ``run_sales_ingest``."""
    return _stored(spark, table_dir).select(*schemas.SALES.fieldNames())


def _monthly_partials(batch: DataFrame) -> DataFrame:
    return (
        batch.filter(F.col("customer_id").isNotNull())
        .groupBy(
            "customer_id",
            F.year("sales_date").alias("Year"),
            F.month("sales_date").alias("Month"),
        )
        .agg(
            F.sum("total_cost").cast("bigint").alias("spend"),
            F.count(F.lit(1)).alias("sale_rows"),
        )
    )


def run_monthly_spend(
    spark: SparkSession, landing: str, table_dir: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Add each batch's distinct sales to per-customer monthly partial totals.

    Each batch stores its new rows under ``rows`` and one partial row per
    customer and month it touched under ``totals``.
    A sale counts whenever it arrives, however late after its sale date,
    because nothing is finalised by event time; ``monthly_spend`` sums the
    partials when read.
    """
    rows_dir = f"{table_dir}/rows"
    create_table(spark, rows_dir)

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        partials = _monthly_partials(store_new_rows(batch, batch_id, rows_dir))
        partials.write.mode("overwrite").parquet(f"{table_dir}/totals/batch={batch_id}")

    query = (
        sales_stream(spark, landing)
        .writeStream.foreachBatch(add_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(every))
        .start()
    )
    return finish(query, every)


def monthly_spend(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current monthly spend per customer from the stored partial totals."""
    partials = spark.read.parquet(f"{table_dir}/totals")
    return partials.groupBy("customer_id", "Year", "Month").agg(
        F.sum("spend").cast("bigint").alias("spend"),
        F.sum("sale_rows").cast("bigint").alias("sale_rows"),
    ).select(
        "customer_id",
        F.col("Year").cast("int"),
        F.col("Month").cast("int"),
        "spend",
        "sale_rows",
    )
