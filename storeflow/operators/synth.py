"""Deterministic generation of retail tables at any size.

Every random draw is a hash of the seed, the column being drawn and the
row's key (``uniform``), so a row's values depend only on the seed and its
position: the same parameters give the same rows at any partition count,
and generation is a narrow projection over ``spark.range`` that scales with
the cluster. Choices from a list (names, words, dimension keys) are joins
against an indexed copy of the list, so no list passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.functions.columns import lenient_int
from storeflow.functions.ordering import with_position
from storeflow.operators.star import bounded_broadcast

# Syllables that generated names and places are built from (letters only).
SYLLABLES = [
    "ka", "lo", "mi", "ra", "ne", "to", "vi", "sa", "du", "pe", "ri", "an", "el", "or", "ya",
    "zu", "be", "ko", "ta", "ni", "ma", "la", "se", "ro", "fi", "ga", "hu", "jo", "qui", "wen",
]

# Words for review sentences, notes and type errors.
WORDS = [
    "amber", "bright", "canyon", "cedar", "cloud", "copper", "echo", "ember", "falcon", "garden",
    "glass", "golden", "harbor", "hidden", "hollow", "island", "lantern", "little", "maple",
    "marble", "meadow", "morning", "north", "orchard", "paper", "pebble", "quiet", "rapid",
    "river", "signal", "silver", "spring", "stone", "summit", "thunder", "timber", "velvet",
    "violet", "willow", "window", "winter",
]

# Street kinds and the separators written before an address's six-digit code.
STREET_KINDS = ["Road", "Street", "Lane", "Nagar", "Marg", "Path", "Vihar", "Colony"]
CODE_SEPARATORS = [", ", "-", " "]

# Pack sizes in product names.
SIZES = ["100 g", "250 g", "500 g", "1 kg", "250 ml", "500 ml", "1 L", "Pack of 4"]

_SCALE = float(1 << 53)


def uniform(seed: int, name: str, key: Column) -> Column:
    """A draw in [0, 1) fixed by the seed, the draw's name and the row key."""
    h = F.xxhash64(F.lit(seed), F.lit(name), key)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_SCALE)


def draw_int(seed: int, name: str, key: Column, low: int, high: int) -> Column:
    """A whole number from ``low`` to ``high`` inclusive."""
    return (F.lit(low) + F.floor(uniform(seed, name, key) * (high - low + 1))).cast("bigint")


def pick(seed: int, name: str, key: Column, values: list[str]) -> Column:
    """One of a short constant list of values."""
    return F.element_at(
        F.array(*[F.lit(v) for v in values]), (draw_int(seed, name, key, 1, len(values))).cast("int")
    )


def word_name(seed: int, name: str, key: Column, parts: int = 2) -> Column:
    """A capitalised name of ``parts`` syllables, letters only."""
    text = F.concat(*[pick(seed, f"{name}/{i}", key, SYLLABLES) for i in range(parts)])
    return F.initcap(text)


def digits(seed: int, name: str, key: Column, count: int, first_low: int = 1) -> Column:
    """A string of ``count`` digits whose first digit is at least ``first_low``."""
    low = first_low * 10 ** (count - 1)
    return draw_int(seed, name, key, low, 10**count - 1).cast("string")


def date_between(seed: int, name: str, key: Column, start: str, end: str) -> Column:
    """A date from ``start`` to ``end`` inclusive."""
    span = F.datediff(F.lit(end).cast("date"), F.lit(start).cast("date"))
    offset = F.floor(uniform(seed, name, key) * (span + 1)).cast("int")
    return F.date_add(F.lit(start).cast("date"), offset)


def sentence(seed: int, name: str, key: Column, words: int) -> Column:
    text = F.concat_ws(" ", *[pick(seed, f"{name}/{i}", key, WORDS) for i in range(words)])
    return F.concat(F.initcap(F.substring(text, 1, 1)), F.substring(text, 2, 1 << 20), F.lit("."))


def gen_customers(spark: SparkSession, n: int, seed: int) -> DataFrame:
    """``n`` clean customers: unique ids from 1000, names, coded addresses, phones, dates."""
    k = F.col("id")
    address = F.concat(
        draw_int(seed, "house", k, 1, 999).cast("string"),
        F.lit(" "),
        word_name(seed, "street", k),
        F.lit(" "),
        pick(seed, "kind", k, STREET_KINDS),
        F.lit(", "),
        word_name(seed, "city", k, 3),
        pick(seed, "sep", k, CODE_SEPARATORS),
        digits(seed, "code", k, 6),
    )
    return spark.range(n).select(
        (F.lit(1000) + k).alias("customer_id"),
        word_name(seed, "first", k).alias("first_name"),
        word_name(seed, "last", k, 3).alias("last_name"),
        address.alias("address"),
        digits(seed, "pincode", k, 6).alias("pincode"),
        digits(seed, "phone", k, 10, first_low=6).alias("phone_number"),
        date_between(seed, "joined", k, "2020-01-01", "2023-08-20").alias("customer_joining_date"),
    )


def default_product_names() -> list[str]:
    """Product names built from syllables and a pack size."""
    return [
        f"{a.capitalize()}{b} {size}"
        for a in SYLLABLES[:10]
        for b in SYLLABLES[10:15]
        for size in SIZES
    ]


def indexed(values: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Distinct non-NULL values numbered 0.. in sorted order, and their count."""
    distinct = values.select(column).filter(F.col(column).isNotNull()).distinct()
    numbered = with_position(distinct, [F.col(column).asc()], "_pos").withColumn(
        "_pos", F.col("_pos") - 1
    )
    return numbered, distinct.count()


def draw_from(
    rows: DataFrame, seed: int, name: str, values: DataFrame, column: str, alias: str
) -> DataFrame:
    """Add to ``rows`` a uniformly drawn value of ``values.column`` as ``alias``."""
    numbered, count = indexed(values, column)
    slot = F.pmod(F.xxhash64(F.lit(seed), F.lit(name), F.col("id")), F.lit(count))
    lookup = numbered.select(F.col("_pos").alias(f"_{alias}_slot"), F.col(column).alias(alias))
    return rows.withColumn(f"_{alias}_slot", slot).join(
        bounded_broadcast(lookup), f"_{alias}_slot"
    ).drop(f"_{alias}_slot")


def gen_products(
    spark: SparkSession, n: int, seed: int, as_of: str, names: DataFrame | None = None
) -> DataFrame:
    """``n`` products with names drawn from ``names`` (column ``name``), prices and dates.

    Dates are relative to ``as_of``: created within three years before it,
    updated between creation and ``as_of``, expiring within a year after.
    """
    if names is None:
        names = spark.createDataFrame([(x,) for x in default_product_names()], "name string")
    k = F.col("id")
    as_of_seconds = F.unix_seconds(F.lit(as_of).cast("timestamp"))
    created_seconds = as_of_seconds - F.floor(uniform(seed, "created", k) * (3 * 365 * 86400))
    created = F.timestamp_seconds(created_seconds)
    updated = F.timestamp_seconds(
        created_seconds
        + F.floor(uniform(seed, "updated", k) * (as_of_seconds - created_seconds))
    )
    current = F.round(F.lit(10.0) + uniform(seed, "price", k) * 490, 2)
    rows = spark.range(n).select(
        "id",
        draw_int(seed, "pid", k, 1, 1000).alias("pid"),
        current.alias("current_price"),
        F.round(current + F.lit(5.0) + uniform(seed, "old", k) * 95, 2).alias("old_price"),
        created.alias("created_date"),
        updated.alias("updated_date"),
        F.date_add(F.lit(as_of).cast("date"), draw_int(seed, "expiry", k, 0, 365).cast("int")).alias(
            "expiry_date"
        ),
    )
    rows = draw_from(rows, seed, "name", names, "name", "name")
    return rows.select(
        F.col("pid").alias("id"),
        "name",
        "current_price",
        "old_price",
        "created_date",
        "updated_date",
        "expiry_date",
    )


def gen_stores(spark: SparkSession, n: int, seed: int) -> DataFrame:
    """``n`` stores with address, six-digit pincode, manager, opening date and reviews."""
    k = F.col("id")
    return spark.range(n).select(
        draw_int(seed, "store/sid", k, 1, 100).alias("id"),
        F.concat(
            draw_int(seed, "store/house", k, 1, 999).cast("string"),
            F.lit(" "),
            word_name(seed, "store/street", k),
            F.lit(" "),
            pick(seed, "store/kind", k, STREET_KINDS),
            F.lit(", "),
            word_name(seed, "store/city", k, 3),
        ).alias("address"),
        digits(seed, "store/pincode", k, 6).cast("bigint").alias("store_pincode"),
        F.concat_ws(" ", word_name(seed, "store/mfirst", k), word_name(seed, "store/mlast", k, 3)).alias(
            "store_manager_name"
        ),
        date_between(seed, "store/opened", k, "2000-01-01", "2023-08-20").alias("store_opening_date"),
        F.concat_ws(" ", *[sentence(seed, f"store/review{i}", k, 6) for i in range(3)]).alias("reviews"),
    )


def gen_sales_team(spark: SparkSession, n: int, seed: int, manager_share: float = 0.1) -> DataFrame:
    """``n`` salespeople with ids 1..n; about ``manager_share`` are managers."""
    k = F.col("id")
    is_manager = uniform(seed, "team/manager", k) < manager_share
    return spark.range(n).select(
        (k + 1).alias("id"),
        word_name(seed, "team/first", k).alias("first_name"),
        word_name(seed, "team/last", k, 3).alias("last_name"),
        F.when(is_manager, F.lit(None)).otherwise(draw_int(seed, "team/boss", k, 1, n)).cast("double").alias(
            "manager_id"
        ),
        F.when(is_manager, F.lit("Y")).otherwise(F.lit("N")).alias("is_manager"),
        F.concat(
            draw_int(seed, "team/house", k, 1, 999).cast("string"),
            F.lit(" "),
            word_name(seed, "team/street", k),
            F.lit(" "),
            pick(seed, "team/kind", k, STREET_KINDS),
        ).alias("address"),
        digits(seed, "team/pincode", k, 6).cast("bigint").alias("pincode"),
        date_between(seed, "team/joined", k, "2015-01-01", "2023-08-20").alias("joining_date"),
    )


def first_price_per_name(products: DataFrame) -> DataFrame:
    """Whole-unit price of the first product row, in stored order, of each name."""
    position = F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    return (
        products.filter(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.min_by("current_price", position).alias("_price"))
        .select(F.col("name").alias("product_name"), F.floor("_price").cast("int").alias("price"))
    )


def gen_sales(
    spark: SparkSession,
    n: int,
    seed: int,
    customers: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    team: DataFrame,
) -> DataFrame:
    """``n`` sales with keys drawn from the given dimensions, priced from the products.

    ``products`` must be read straight from storage, so that its stored row
    order decides which product of a repeated name sets the price.
    """
    k = F.col("id")
    rows = spark.range(n).select(
        "id",
        date_between(seed, "date", k, "2020-01-01", "2023-08-20").alias("sales_date"),
        draw_int(seed, "qty", k, 1, 20).cast("int").alias("quantity"),
        F.substring(
            F.concat_ws(" ", *[pick(seed, f"note{i}", k, WORDS) for i in range(3)]), 1, 20
        ).alias("additional_column"),
    )
    customer_ids = customers.select(lenient_int("customer_id").cast("bigint").alias("customer_id"))
    rows = draw_from(rows, seed, "customer", customer_ids, "customer_id", "customer_id")
    rows = draw_from(rows, seed, "store", stores.select(F.col("id").alias("store_id")), "store_id", "store_id")
    rows = draw_from(
        rows, seed, "seller", team.select(F.col("id").alias("sales_person_id")), "sales_person_id",
        "sales_person_id",
    )
    rows = draw_from(rows, seed, "product", products.select("name"), "name", "product_name")
    priced = rows.join(bounded_broadcast(first_price_per_name(products)), "product_name")
    return priced.select(
        "customer_id",
        "store_id",
        "product_name",
        "sales_date",
        "sales_person_id",
        "price",
        "quantity",
        (F.col("price") * F.col("quantity")).alias("total_cost"),
        "additional_column",
    )
