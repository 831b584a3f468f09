"""File sinks: Parquet, CSV, single-file exports, partitioned layouts, text files.

CSV writers keep leading and trailing blanks (Spark trims them on write by
default) and quote fields holding separators, quotes or line breaks, so a
read with ``multiLine`` gives back the same text. Every writer overwrites by
default, so rerunning a job replaces its output instead of duplicating it. Writes run on the executors, one file per task;
only ``write_single_tsv`` funnels its input through one task, because a
single output file is its purpose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeflow.session import checkpointed

#: Rows of one CSV file. A file whose fields may hold line breaks is read by a single task.
CSV_FILE_ROWS = 250_000


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", sep: str = ",", **options) -> None:
    """CSV with a header; fields holding separators, quotes or line breaks are quoted.

    A task starts a new file after ``CSV_FILE_ROWS`` rows, so that reading them
    back stays parallel however much one task writes.
    """
    (
        df.write.mode(mode)
        .options(maxRecordsPerFile=CSV_FILE_ROWS, **options)
        .option("header", "true")
        .option("sep", sep)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def write_single_tsv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Exactly one tab-separated data file with a header line.

    Parallel tasks produce the rows and store them as compressed columns under
    the checkpoint folder. A single task turns that copy into the file; it reads
    far less than if whole rows were shuffled to it. Use it for exports meant to
    be one file.
    """
    (
        checkpointed(df, "single-file", compression="zstd")
        .coalesce(1)
        .write.mode(mode)
        .option("header", "true")
        .option("sep", "\t")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def write_partitioned(df: DataFrame, path: str, columns: list[str], mode: str = "overwrite") -> None:
    """Parquet laid out as one directory per value of each column, in the given order.

    Rows are rebalanced by the layout columns first: each directory is
    written by few tasks instead of every task writing into every directory,
    and adaptive execution splits a directory that holds a very large share
    of the rows (a busy store in a busy month) over several tasks and files.
    """
    df.hint("rebalance", *columns).write.mode(mode).partitionBy(*columns).parquet(path)


def write_text_files(
    lines: DataFrame,
    path: str,
    *,
    file_column: str = "file_name",
    order_column: str = "line_no",
    text_column: str = "line",
    compression: str | None = None,
    mode: str = "overwrite",
) -> None:
    """Write lines as text files, one folder per ``file_column`` value, lines in order.

    All lines of one file go to one task and are sorted there, so each
    folder holds a single part file with the lines in their original order.
    """
    writer = (
        lines.repartition(F.col(file_column))
        .sortWithinPartitions(file_column, order_column)
        .select(file_column, text_column)
        .write.mode(mode)
        .partitionBy(file_column)
    )
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)
