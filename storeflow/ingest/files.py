"""Jobs that ingest delivered files: employee CSV, product JSON, catalogue TSV.

Each job takes the location of the delivered files and, where it writes, an
output folder. Malformed records are never dropped silently: they are
written to a quarantine table with their raw text, and the good and
quarantined rows together account for every delivered record.

Spark detects malformed CSV and JSON records lazily, only for the columns a
query reads. The jobs therefore write the complete parse once (every
column, plus the raw-record column) and split good from quarantined rows
from that written table, so the verdicts cannot change with a later
projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from storeflow.operators import catalog
from storeflow.schemas import flat_schema
from storeflow.sinks import files as sinks
from storeflow.sources import files as sources

EMPLOYEE_SCHEMA = flat_schema(
    "id int, name string, age int, salary int, address string, nominee string"
)
EMPLOYEE_TEXT_SCHEMA = StructType([StructField(f.name, StringType()) for f in EMPLOYEE_SCHEMA.fields])
CORRUPT = sources.CORRUPT_COLUMN


def _every_line(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """CSV records with their raw text where malformed, lines without text included.

    Spark's CSV reader skips lines that are empty or blank. They hold none of
    the fields, so they are added as malformed records.
    """
    parsed = sources.read_csv(spark, path, schema, corrupt_column=CORRUPT)
    empty = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema.fields]
    blank = sources.read_blank_lines(spark, path).select(*empty, F.col("value").alias(CORRUPT))
    return parsed.unionByName(blank)


def parse_with_quarantine(
    spark: SparkSession, path: str, schema: StructType, out_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Parse CSV files once, completely, and split well-formed from malformed records.

    Writes the parse partitioned by a malformed flag under ``out_dir`` and
    returns ``(good, quarantined)`` read back from it: good rows typed by
    ``schema``, quarantined rows as the raw ``corrupt_record`` text.
    """
    parsed = _every_line(spark, path, schema)
    flagged = parsed.withColumn("malformed", F.col(CORRUPT).isNotNull())
    sinks.write_parquet(flagged, f"{out_dir}/parsed", partition_by=["malformed"])
    table = spark.read.parquet(f"{out_dir}/parsed")
    malformed = F.col("malformed").cast("boolean")
    good = table.filter(~malformed).select(*schema.fieldNames())
    bad = table.filter(malformed).select(CORRUPT)
    return good, bad


def employee_csv_ingest(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Typed well-formed employees; malformed lines go to ``out_dir/quarantine``."""
    good, bad = parse_with_quarantine(spark, path, EMPLOYEE_SCHEMA, out_dir)
    sinks.write_parquet(bad, f"{out_dir}/quarantine")
    sinks.write_parquet(good, f"{out_dir}/employees")
    return spark.read.parquet(f"{out_dir}/employees")


def quarantine_corrupt(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Raw text of the employee lines the declared-schema read marks as corrupt."""
    _, bad = parse_with_quarantine(spark, path, EMPLOYEE_SCHEMA, out_dir)
    return bad


def quarantine_reasons(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Malformed employee lines as they were delivered, each with why: ``field_count`` or ``bad_integer``.

    They are the lines that :func:`employee_csv_ingest` leaves out. Commas
    between double quotes part no fields; a line with both faults has a wrong
    field count. The rows are stored in ``out_dir/quarantine``, overwriting.
    """
    _, bad = parse_with_quarantine(spark, path, EMPLOYEE_SCHEMA, out_dir)
    fields = F.size(F.split(F.regexp_replace(CORRUPT, '"[^"]*("|$)', ""), ","))
    reason = F.when(fields != len(EMPLOYEE_SCHEMA), "field_count").otherwise("bad_integer")
    sinks.write_parquet(bad.withColumn("reason", reason), f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/quarantine")


def _lenient(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A row for every data line. Spark's reader skips blank ones, which hold nothing but the start of the first field."""
    first, *rest = schema.fields
    blank = sources.read_blank_lines(spark, path).select(
        F.nullif("value", F.lit("")).try_cast(first.dataType).alias(first.name),
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in rest),
    )
    return sources.read_csv(spark, path, schema, mode="PERMISSIVE").unionByName(blank)


def csv_permissive(spark: SparkSession, path: str) -> DataFrame:
    """Employee files all as strings: malformed and blank lines kept, extra fields cut, missing NULL."""
    return _lenient(spark, path, EMPLOYEE_TEXT_SCHEMA)


def csv_dropmalformed(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Employee files all as strings, rows with the wrong field count skipped.

    The reader's own DROPMALFORMED mode is used, and the result is written
    with every column before it is returned, so its row count is the count
    of rows actually kept.
    """
    kept = sources.read_csv(spark, path, EMPLOYEE_TEXT_SCHEMA, mode="DROPMALFORMED")
    sinks.write_parquet(kept, f"{out_dir}/kept")
    return spark.read.parquet(f"{out_dir}/kept")


def csv_failfast(spark: SparkSession, path: str) -> DataFrame:
    """Strictly validate employee files: parse everything, stop at the first malformed row.

    Returns one row: ``ok`` and, when the read stopped, the error it stopped
    with. Any error other than a malformed record is raised as it is. The
    full parse runs on the executors through the no-op sink.
    """
    strict = sources.read_csv(spark, path, EMPLOYEE_SCHEMA, mode="FAILFAST")
    try:
        strict.write.format("noop").mode("overwrite").save()
        verdict = (True, None)
    except Exception as err:
        if "malformed" not in str(err).lower():
            raise
        verdict = (False, _first_reason(str(err)))
    return spark.createDataFrame([verdict], "ok boolean, error string")


def _first_reason(message: str) -> str:
    """The line of an error report that names the malformed record, else its first line."""
    lines = [line.strip() for line in message.splitlines() if line.strip()]
    for line in lines:
        if "Malformed" in line or "FAILFAST" in line:
            return line
    return lines[0] if lines else ""


def csv_declared(spark: SparkSession, path: str) -> DataFrame:
    """Employee files read by position with other column names; bad int cells NULL."""
    schema = flat_schema(
        "emp_id int, full_name string, age_years int, pay int, home string, heir string"
    )
    return _lenient(spark, path, schema)


def json_lines(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """JSON-lines deliveries with the union of their fields inferred.

    Lines that are not a whole JSON object keep their text in
    ``corrupt_record``. The complete parse is written to ``out_dir`` and
    returned from there, so later queries may select or filter the
    raw-record column on its own.
    """
    df = sources.read_json_lines(spark, path)
    cols = [c for c in ("products", "source", CORRUPT) if c in df.columns]
    sinks.write_parquet(df.select(*cols), f"{out_dir}/parsed")
    return spark.read.parquet(f"{out_dir}/parsed")


def json_multiline(spark: SparkSession, path: str) -> DataFrame:
    """Deliveries stored as one top-level JSON array per file, one row per element."""
    df = sources.read_json_array(spark, path)
    return df.select(*[c for c in ("products", "source") if c in df.columns])


def raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as whole lines, blank lines skipped."""
    return sources.read_raw_lines(spark, path)


def tsv_gzip_glob(spark: SparkSession, path: str) -> DataFrame:
    """Headerless gzip-compressed catalogue files as twelve positional string columns."""
    return sources.read_positional_tsv(spark, path, catalog.FIELD_COUNT)


def catalog_cleaning(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Clean catalogue files into a table.

    Reads the (gzip-compressed) tab-separated files as lines, writes lines
    with a wrong field count to ``rejected``, writes the typed and imputed
    rows as Parquet to ``catalog`` and exports them as a single
    tab-separated file with a header to ``export``. Returns the written
    table read back.
    """
    lines = sources.read_lines(spark, path)
    sinks.write_parquet(catalog.rejected_lines(lines), f"{out_dir}/rejected")
    sinks.write_parquet(catalog.clean_catalog(lines), f"{out_dir}/catalog")
    table = spark.read.parquet(f"{out_dir}/catalog")
    sinks.write_single_tsv(table, f"{out_dir}/export")
    return table


def csv_corrupt_capture(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Employee files with a declared schema and the raw text of malformed lines kept alongside.

    Every line gives a row: typed values (NULL where unparsable) and
    ``corrupt_record`` holding the raw line when the line is malformed. The
    parse is written whole before it is returned.
    """
    parsed = _every_line(spark, path, EMPLOYEE_SCHEMA)
    sinks.write_parquet(parsed, f"{out_dir}/parsed")
    return spark.read.parquet(f"{out_dir}/parsed")


def json_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """JSON-lines records read through a declared schema; undeclared fields are ignored."""
    return sources.read_json_lines(spark, path, schema).drop(CORRUPT)
