"""Clean raw customer rows as they arrive, with the bronze rules.

The rules are row-local, so the stream needs no state: each batch is tagged
once and written to the cleaned table and the quarantine in folders named by
the batch id (overwrite), which makes a replayed batch replace its own
output after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from storeflow import schemas
from storeflow.streaming.runs import finish, trigger_options
from storeflow.operators import cleaning


def customer_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 8) -> DataFrame:
    return (
        spark.readStream.schema(schemas.RAW_CUSTOMER)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
    )


def run_customer_cleaning(
    spark: SparkSession, landing: str, out_dir: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Clean newly arrived customer files: once (then stop) or every ``every``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = cleaning.tag_plain(batch).persist()
        try:
            cleaning.select_kept_plain(tagged).write.mode("overwrite").parquet(
                f"{out_dir}/customers/batch={batch_id}"
            )
            cleaning.select_rejected(tagged).write.mode("overwrite").parquet(
                f"{out_dir}/rejects/batch={batch_id}"
            )
        finally:
            tagged.unpersist()

    query = (
        customer_stream(spark, landing)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(every))
        .start()
    )
    return finish(query, every)


def cleaned_customers(spark: SparkSession, out_dir: str) -> DataFrame:
    columns = schemas.CLEAN_CUSTOMER.fieldNames()
    return spark.read.schema(schemas.CLEAN_CUSTOMER).parquet(f"{out_dir}/customers").select(*columns)


def rejected_customers(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/rejects").drop("batch")
