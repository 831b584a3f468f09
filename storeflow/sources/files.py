"""File sources: text lines, CSV in every error mode, JSON, object stores, manifests.

Readers take a path, a glob or any Hadoop URI (``file://``, ``hdfs://``,
``s3a://`` ...), so the same call reads a local folder or a bucket. Delivered
files may sit in nested folders; they are found recursively and folder names
are never turned into columns. Schemas are declared wherever the layout is
known; inference is offered only for the jobs that explicitly ask for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT_COLUMN = "corrupt_record"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path`` with the file it came from.

    gzip and other Hadoop codecs are decompressed by extension. A gzip file
    cannot be split, so each file is one task: many files parallelise, one
    huge file does not.
    """
    return (
        spark.read.option("recursiveFileLookup", "true")
        .text(path)
        .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))
    )


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Whole lines as one ``value`` column, blank lines skipped."""
    return spark.read.option("recursiveFileLookup", "true").text(path).filter(F.col("value") != "")


def read_blank_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines without any visible character, empty ones included, as one ``value`` column."""
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    return lines.filter(F.col("value").rlike(r"^[\x00-\x20]*$"))


def read_positional_tsv(spark: SparkSession, path: str, width: int) -> DataFrame:
    """Headerless tab-separated files as ``_c0 .. _c{width-1}`` string columns.

    Every non-empty line gives a row, one of nothing but tabs or blanks too.
    Extra fields are cut, missing and empty ones are NULL, and a quote is an
    ordinary character as in the source files.
    """
    fields = F.split("value", "\t", -1)
    lines = read_raw_lines(spark, path)
    return lines.select(*(F.nullif(F.get(fields, F.lit(i)), F.lit("")).alias(f"_c{i}") for i in range(width)))


def _with_corrupt(schema: StructType, corrupt: str) -> StructType:
    return StructType(list(schema.fields) + [StructField(corrupt, StringType())])


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    mode: str = "PERMISSIVE",
    header: bool = True,
    corrupt_column: str | None = None,
    multi_line: bool = False,
    sep: str = ",",
) -> DataFrame:
    """CSV with a declared schema, matched by position, in one of Spark's error modes.

    ``PERMISSIVE`` keeps malformed rows (extra fields cut, missing ones
    NULL) and, with ``corrupt_column``, stores the raw line of each malformed
    row there. ``DROPMALFORMED`` skips them and ``FAILFAST`` raises at the
    first one. Malformed-row detection runs on the columns the query needs,
    so callers that act on it must keep every column; see
    ``storeflow.ingest.files.parse_with_quarantine``.
    """
    full = _with_corrupt(schema, corrupt_column) if corrupt_column else schema
    reader = (
        spark.read.schema(full)
        .option("recursiveFileLookup", "true")
        .option("header", str(header).lower())
        .option("mode", mode)
        .option("sep", sep)
        .option("multiLine", str(multi_line).lower())
        .option("escape", '"')
    )
    if corrupt_column:
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    return reader.csv(path)


def read_csv_inferred(spark: SparkSession, path: str, *, multi_line: bool = True) -> DataFrame:
    """CSV with a header and types inferred from the data (an extra pass over the files)."""
    return (
        spark.read.option("header", "true")
        .option("inferSchema", "true")
        .option("multiLine", str(multi_line).lower())
        .option("escape", '"')
        .csv(path)
    )


def read_json_lines(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """One JSON object per line; the schema is the union of all records unless declared.

    Lines that are not a whole JSON object keep their text in
    ``corrupt_record`` with every other field NULL.
    """
    reader = (
        spark.read.option("recursiveFileLookup", "true")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        .option("mode", "PERMISSIVE")
    )
    if schema is not None:
        reader = reader.schema(_with_corrupt(schema, CORRUPT_COLUMN))
    return reader.json(path)


def read_json_array(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Files each holding one JSON document (such as a top-level array) across lines.

    A top-level array gives one row per element. Each file is parsed whole
    by one task.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_dataset(spark: SparkSession, uri: str, fmt: str, **options) -> DataFrame:
    """Load a CSV or Parquet dataset from any storage location, all part files included."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(header="true", inferSchema="true", multiLine="true", escape='"')
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(uri)


def file_manifest(
    spark: SparkSession, uri: str, *, prefix: str | None = None, extension: str | None = None
) -> DataFrame:
    """Data files under a location with path and size, filtered by name prefix or extension.

    Uses the binary-file source for its listing only: the file contents are
    never selected, so they are never read.
    """
    pattern = f"{prefix or ''}*{extension or ''}"
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .load(uri)
    )
    return listing.select(
        "path",
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
        F.col("length").alias("size_bytes"),
        "modificationTime",
    ).filter(~F.col("file_name").startswith(".") & ~F.col("file_name").startswith("_"))
