"""Clean tables that arrive as text: judge every cell by its column's type, repair what can be, reject the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, IntegerType, LongType, StringType, StructType, TimestampType

#: Columns without which a row is of no use, in the order they are checked.
REQUIRED = ("id", "name", "customer_id", "store_id", "product_name", "sales_date", "sales_person_id")

WHOLE = r"\A[+-]?[0-9]+(\.0)?\z"
NUMBER = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
#: Text that is a number was meant for another column.
STRAY_NUMBER = r"\A[0-9]+(\.[0-9]+)?\z"


def fitting(text: Column, kind: DataType) -> Column:
    """``text`` if it can be read as ``kind``, whole numbers without ``.0``; else NULL."""
    if isinstance(kind, StringType):
        return F.when(~text.rlike(STRAY_NUMBER), text)
    if isinstance(kind, (IntegerType, LongType)):
        digits = F.regexp_replace(text, r"\.0\z", "")
        return F.when(text.rlike(WHOLE) & digits.try_cast(kind).isNotNull(), digits)
    pattern = {DoubleType: NUMBER, DateType: DATE, TimestampType: TIMESTAMP}[type(kind)]
    return F.when(text.rlike(pattern) & text.try_cast(kind).isNotNull(), text)


def judged(delivered: DataFrame, schema: StructType) -> DataFrame:
    """``delivered`` and ``cleaned``, both arrays of text in column order, and ``reason`` for every row.

    ``reason`` names the first required column without a fitting value;
    ``cleaned`` is NULL then. Other values that do not fit become NULL, and a
    missing ``total_cost`` becomes price times quantity if that is an int.
    """
    names = schema.fieldNames()
    texts = F.array(*(F.col(f"`{name}`") for name in names)).alias("delivered")
    fit = delivered.select(texts, *(fitting(F.col(f"`{field.name}`"), field.dataType).alias(field.name) for field in schema))
    if {"price", "quantity", "total_cost"} <= set(names):
        cost = (F.col("price").cast("bigint") * F.col("quantity").cast("bigint")).try_cast("int").cast("string")
        fit = fit.withColumn("total_cost", F.coalesce("total_cost", cost))
    missing = (F.when(F.col(name).isNull(), F.lit(name)) for name in REQUIRED if name in names)
    reason = F.coalesce(*missing, F.lit(None).cast("string"))
    cleaned = F.when(reason.isNull(), F.array(*(F.col(f"`{name}`") for name in names)))
    return fit.select("delivered", cleaned.alias("cleaned"), reason.alias("reason"))


def typed(rows: DataFrame, schema: StructType) -> DataFrame:
    """The kept rows of ``judged`` with the column names and types of ``schema``."""
    kept = rows.where("reason is null")
    return kept.select(*(F.get("cleaned", F.lit(i)).cast(field.dataType).alias(field.name) for i, field in enumerate(schema)))
