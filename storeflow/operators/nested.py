"""Nested product deliveries: parse JSON bodies, reach into structs and arrays.

Bodies are parsed with a declared schema by ``from_json`` inside the scan's
projection, so parsing is a narrow, code-generated step. Whether a body is
valid JSON is decided apart from the declared types: a mistyped field becomes
NULL, while a body that is no JSON at all is quarantined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from storeflow.session import checkpointed

# products array<struct<id bigint, name string, features struct<RAM string,
# storage string>, tags array<string>>>; other fields of a body are ignored.
FEATURES = StructType([StructField("RAM", StringType()), StructField("storage", StringType())])
PRODUCT = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("features", FEATURES),
        StructField("tags", ArrayType(StringType())),
    ]
)
FEED_SCHEMA = StructType([StructField("products", ArrayType(PRODUCT))])


#: How the JSON standard has it, which Spark's reader is more lenient than.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(body: Column) -> Column:
    """Whether a text is exactly one JSON value, whatever its types; names may repeat within an object.

    The text is read as the first element of a list that ends with a mark.
    Text after the value, even a closing bracket, keeps the mark from standing
    second and last.
    """
    listed = F.from_json(F.concat(F.lit("["), body, F.lit(', "end"]')), "array<string>", STRICT)
    return F.coalesce(F.slice(listed, 2, 2) == F.array(F.lit("end")), F.lit(False))


def parse_feed(feed: DataFrame) -> DataFrame:
    """Deliveries with ``products`` parsed and ``valid`` telling whether the body is JSON."""
    parsed = F.from_json(F.col("body"), FEED_SCHEMA, {"mode": "PERMISSIVE"})
    return feed.select(
        "feed_id",
        "received_at",
        "body",
        parsed.getField("products").alias("products"),
        is_json(F.col("body")).alias("valid"),
    )


def invalid_bodies(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~F.col("valid")).select("feed_id", "received_at", "body")


def feed_products(parsed: DataFrame) -> DataFrame:
    """One row per product of each valid delivery; missing or empty lists give none."""
    exploded = parsed.filter(F.col("valid")).select(
        "feed_id", "received_at", F.explode("products").alias("p")
    )
    return exploded.select(
        "feed_id",
        "received_at",
        F.col("p.id").alias("product_id"),
        F.col("p.name").alias("name"),
        F.col("p.features.RAM").alias("ram"),
        F.col("p.features.storage").alias("storage"),
        F.col("p.tags").alias("tags"),
    )


def product_names(parsed: DataFrame) -> DataFrame:
    """Each valid delivery's product names, in order, read through the array of structs."""
    return parsed.filter(F.col("valid")).select(
        "feed_id", F.col("products.name").alias("product_names")
    )


def products_with_ram(products: DataFrame, ram: str) -> DataFrame:
    """Exploded products whose RAM feature equals ``ram`` exactly."""
    return products.filter(F.col("ram") == F.lit(ram)).select(
        "feed_id", "product_id", "name", "storage"
    )


#: The fields that a delivery may hold, by path, with their JSON types.
DECLARED_FIELDS = {
    "products": "array",
    "products.id": "number",
    "products.name": "string",
    "products.features": "object",
    "products.features.RAM": "string",
    "products.features.storage": "string",
    "products.tags": "array",
}


def _json_type(value: Column) -> Column:
    name = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    known = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
    return F.coalesce(F.create_map(*(F.lit(x) for pair in known.items() for x in pair))[name], F.lit("number"))


def field_audit(bodies: DataFrame, declared: dict[str, str] | None = None, body: str = "body") -> DataFrame:
    """``path``, ``json_type``, ``occurrences`` and ``status`` of every field that the JSON texts hold.

    Texts are opened one level at a time, whatever their fields are, until no
    object or list is left. Only the values found at a level are stored for
    the next one, so each part of a text is looked at once per level above it.
    Texts that are no JSON are skipped; the fields of lists of objects count
    per object.
    """
    declared = DECLARED_FIELDS if declared is None else declared
    spark = bodies.sparkSession
    level = bodies.where(is_json(F.col(body))).select(F.lit("").alias("path"), F.try_parse_json(body).alias("inside"))
    levels = []
    while not levels or not level.isEmpty():
        found = level.lateralJoin(spark.tvf.variant_explode(F.col("inside").outer())).select(
            F.when(F.col("key").isNull(), F.col("path")).when(F.col("path") == "", F.col("key")).otherwise(F.concat("path", F.lit("."), "key")).alias("path"),
            F.col("key").isNotNull().alias("named"),
            _json_type(F.col("value")).alias("json_type"),
            F.col("value").alias("inside"),
        )
        open_value = F.when(F.col("json_type").isin("object", "array"), F.col("inside"))
        found = checkpointed(found.withColumn("inside", open_value), "json-level")
        levels.append(found.where("named").groupBy("path", "json_type").agg(F.count(F.lit(1)).alias("occurrences")))
        level = found.where("inside is not null").select("path", "inside")
    fields = reduce(DataFrame.unionAll, levels).groupBy("path", "json_type").agg(F.sum("occurrences").alias("occurrences"))
    known = spark.createDataFrame(list(declared.items()), "path string, declared string")
    status = (
        F.when(F.col("json_type").isNull(), "missing")
        .when(F.col("declared").isNull(), "extra")
        .when(F.col("json_type").isin("null") | (F.col("json_type") == F.col("declared")), "ok")
        .otherwise("mistyped")
    )
    return fields.join(known, "path", "full").select(
        "path",
        F.coalesce("json_type", F.lit("none")).alias("json_type"),
        F.coalesce("occurrences", F.lit(0)).cast("bigint").alias("occurrences"),
        status.alias("status"),
    )
