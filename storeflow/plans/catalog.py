"""Title-catalogue queries and the catalogue cleaning job.

The queries take the folder holding the ``catalog_lines`` landing table (one
row per physical line of the catalogue files). ``storeflow.ingest.files``
holds the job that reads the catalogue files themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.operators import catalog, learn
from storeflow.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "catalog_lines")


def comment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue lines that start with ``#``."""
    return catalog.comment_lines(_lines(spark, tables_dir))


def catalog_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue lines with a wrong tab-separated field count."""
    return catalog.rejected_lines(_lines(spark, tables_dir))


def invalid_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good catalogue lines whose content type is blank or not allowed."""
    return catalog.invalid_category(_lines(spark, tables_dir))


def cleaned_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, imputed catalogue rows straight from the landing table."""
    return catalog.clean_catalog(_lines(spark, tables_dir))


def list_column_stats(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Titles with the longest cast lists, ties kept."""
    return catalog.longest_cast(cleaned_catalog(spark, tables_dir), k)


def split_person_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Director names split into first, middle and last name."""
    return catalog.split_person_names(cleaned_catalog(spark, tables_dir))


def normalize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The free-text date-added column read as a date."""
    return catalog.normalize_dates(cleaned_catalog(spark, tables_dir))



def impute_category_learned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the content type of rows whose type is blank or invalid, from their other fields.

    A classifier is trained on rows with a valid type; its accuracy on a
    fifth of them, held out by show id, is reported on every row. The
    predictions come from a model trained on all valid rows.
    """
    lines = _lines(spark, tables_dir)
    rows = catalog.split_fields_keyed(lines)
    key = ["file_name", "line_no"]
    labelled = rows.filter(F.col("type").isin(*catalog.ALLOWED_TYPES)).withColumnRenamed("type", "label")
    unlabelled = rows.filter(~F.col("type").isin(*catalog.ALLOWED_TYPES))

    fit_rows = labelled.filter(~learn.held_out(F.col("show_id")))
    test_rows = labelled.filter(learn.held_out(F.col("show_id")))
    table, model = learn.train(fit_rows, key)
    checked = learn.predict(test_rows, key, table, model).join(test_rows.select(*key, "label"), key)
    accuracy = checked.agg(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]

    table, model = learn.train(labelled, key)
    predicted = learn.predict(unlabelled, key, table, model)
    return (
        unlabelled.select(*key, "show_id")
        .join(predicted, key)
        .select(
            "show_id",
            F.col("predicted").alias("predicted_type"),
            F.lit(accuracy).cast("double").alias("held_out_accuracy"),
        )
    )
