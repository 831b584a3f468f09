"""Publish a named set of tables to one or more targets.

A target is a storage location (a folder or object-store URI, in Parquet or
CSV) or a database reached over JDBC. When a table goes to several targets
its plan runs once: the first file target is written, and every further
target is fed from that written copy instead of recomputing the plan or
caching it in executor memory.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from storeflow.sinks import files, jdbc


@dataclass(frozen=True)
class StorageTarget:
    """A folder or object-store location (``file://``, ``s3a://``, ``hdfs://`` ...)."""

    root: str
    fmt: str = "parquet"
    mode: str = "overwrite"

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def write(self, df: DataFrame, name: str) -> None:
        if self.fmt == "csv":
            files.write_csv(df, self.path(name), self.mode)
        else:
            df.write.mode(self.mode).format(self.fmt).save(self.path(name))

    def read(self, spark: SparkSession, name: str, schema=None) -> DataFrame:
        reader = spark.read.format(self.fmt)
        if self.fmt == "csv":
            reader = reader.option("header", "true").option("multiLine", "true").option("escape", '"')
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(self.path(name))


@dataclass(frozen=True)
class DatabaseTarget:
    """A database reached over JDBC; tables are overwritten unless ``mode`` says otherwise."""

    url: str
    properties: dict = field(default_factory=dict)
    mode: str = "overwrite"

    def write(self, df: DataFrame, name: str) -> None:
        jdbc.write_table(df, self.url, name, mode=self.mode, properties=self.properties)


def publish_layer(
    spark: SparkSession, tables: dict[str, DataFrame], targets: list, parallel: int = 4
) -> DataFrame:
    """Write every table to every target; return ``table_name, target, row_count``.

    Counts are taken from the first written file copy, which is also the
    source for the remaining targets. Tables are published as independent
    Spark jobs, up to ``parallel`` at a time, so small tables do not leave
    the cluster idle while one of them is written.
    """
    storage = [t for t in targets if isinstance(t, StorageTarget)]

    def publish(name: str, df: DataFrame) -> list[tuple]:
        source = df
        if storage:
            first = storage[0]
            first.write(df, name)
            source = first.read(spark, name, schema=df.schema if first.fmt == "csv" else None)
        for target in targets:
            if storage and target is storage[0]:
                continue
            target.write(source, name)
        count = source.count()
        return [
            (name, target.path(name) if isinstance(target, StorageTarget) else f"{target.url} {name}", count)
            for target in targets
        ]

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        results = list(pool.map(lambda item: publish(*item), tables.items()))
    summary = [row for rows in results for row in rows]
    return spark.createDataFrame(summary, "table_name string, target string, row_count bigint")
