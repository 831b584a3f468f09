"""The silver star join: sales joined to customers, products, stores and sellers.

Join strategy. Products, stores and the sales team are bounded dimension
tables; they are broadcast after a row-count check (``bounded_broadcasts``,
one small job for all of a join's dimensions) and otherwise fall back to a
shuffled join. Customers grow with the sales,
so they are never broadcast: the sales are hash-shuffled on ``customer_id``
once, and a hot customer (such as the walk-in account) is salted across
tasks (``salted_join``). The other dimensions are joined after that shuffle,
so it moves the sales' own columns only, not the names and addresses that each
sale gains.

``plain`` joins reproduce the historic results: repeated dimension keys
multiply sales. ``fixed`` joins first reduce every dimension to one row per
key, so a sale appears at most once.
"""

from __future__ import annotations

from operator import or_

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.functions.columns import year_month
from storeflow.functions.keys import split_by_keys
from storeflow.session import checkpointed

# Dimensions at or below this many rows and bytes are broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024

SALES_COLUMNS = [
    "customer_id",
    "store_id",
    "product_name",
    "sales_date",
    "sales_person_id",
    "price",
    "quantity",
    "total_cost",
    "additional_column",
]

CUSTOMER_COLUMNS = [
    "first_name",
    "last_name",
    "address",
    "pincode",
    "phone_number",
    "customer_joining_date",
]

WIDE_COLUMNS = SALES_COLUMNS + CUSTOMER_COLUMNS + [
    "expiry_date",
    "store_address",
    "store_manager_name",
    "manager_id",
    "is_manager",
    "joining_date",
    "sales_person_first_name",
    "sales_person_last_name",
    "sales_person_address",
    "sales_person_pincode",
]

CUSTOMER_MART_COLUMNS = [
    "customer_id",
    "first_name",
    "last_name",
    "address",
    "pincode",
    "phone_number",
    "sales_date",
    "total_cost",
]

SALES_TEAM_MART_COLUMNS = [
    "store_id",
    "sales_person_id",
    "sales_person_first_name",
    "sales_person_last_name",
    "store_manager_name",
    "manager_id",
    "is_manager",
    "sales_person_address",
    "sales_person_pincode",
    "sales_date",
    "total_cost",
    "sales_month",
]


def bounded_broadcasts(
    *frames: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> list[DataFrame]:
    """Mark each frame for broadcast only when it provably holds at most ``max_rows`` rows
    and ``max_bytes`` bytes of data.

    One small job measures every frame at once, reading at most
    ``max_rows + 1`` rows of each and summing the size of each row written
    as JSON. Larger frames are returned unchanged, so they are joined by
    shuffle instead.
    """
    probes = [
        f.limit(max_rows + 1).select(
            F.lit(i).alias("_probe"), F.octet_length(F.to_json(F.struct(*f.columns))).alias("_bytes")
        )
        for i, f in enumerate(frames)
    ]
    measured = (
        reduce(DataFrame.unionAll, probes)
        .groupBy("_probe")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("_bytes").alias("bytes"))
        .collect()
    )
    sizes = {row["_probe"]: (row["rows"], row["bytes"] or 0) for row in measured}
    out = []
    for i, f in enumerate(frames):
        rows, size = sizes.get(i, (0, 0))
        out.append(F.broadcast(f) if rows <= max_rows and size <= max_bytes else f)
    return out


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``bounded_broadcasts`` for a single frame."""
    return bounded_broadcasts(df, max_rows=max_rows)[0]


# A join key holding at least this many rows of the larger side is a hot key:
# its rows are spread over SALT_BUCKETS tasks instead of landing in one.
HOT_KEY_ROWS = 1_000_000
SALT_BUCKETS = 64
# A hot key also holds at least this share of all rows, so there are never more than 100,000 of them.
HOT_KEY_SHARE = 1e-5
# Share of rows sampled to find hot keys.
HOT_KEY_SAMPLE = 0.01


def _key_list(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def hot_keys(df: DataFrame, key, min_rows: int, fraction: float = HOT_KEY_SAMPLE) -> DataFrame:
    """Key values estimated to hold at least ``min_rows`` rows and ``HOT_KEY_SHARE`` of all, from a fixed-seed sample.

    Only the sampled key columns are aggregated (partially, before the
    shuffle). The estimate only decides which keys are salted; a join gives
    the same rows whichever keys are chosen.
    """
    keys = _key_list(key)
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    sampled = df.select(*keys).filter(present)
    if fraction < 1.0:
        sampled = sampled.sample(fraction=fraction, seed=17)
    counted = checkpointed(sampled.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")), "key-counts")
    total = counted.agg(F.sum("_rows")).first()[0] or 0
    return counted.filter(F.col("_rows") >= max(1.0, min_rows * fraction, total * HOT_KEY_SHARE)).select(*keys)


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key,
    how: str = "inner",
    *,
    keys_from: DataFrame | None = None,
    min_rows: int | None = None,
    buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Join ``big`` to ``small`` on ``key`` (a column or columns), splitting hot keys across tasks.

    Hot keys are estimated from a sample of the key columns of ``keys_from``,
    the stored table that ``big`` was made from, or of ``big`` itself; the
    first costs one narrow scan, the second repeats whatever made ``big``.
    Rows of ``big`` with a hot key get a salt from a hash of the whole row (deterministic, so a
    recomputed task gives the same rows); the matching rows of ``small`` are
    repeated once per salt. All other rows join with salt 0, as in a plain
    shuffled join. In a left join, rows with a NULL key match nothing and are
    salted as well. An inner join without hot keys is the plain join.
    """
    keys = _key_list(key)
    min_rows = HOT_KEY_ROWS if min_rows is None else min_rows
    hot = hot_keys(big if keys_from is None else keys_from, keys, min_rows)
    if how == "inner" and hot.isEmpty():
        return big.join(small, keys, how)
    flags = F.broadcast(hot.withColumn("_hot", F.lit(True)))
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in big.columns])
    no_key = reduce(or_, [F.col(k).isNull() for k in keys])
    salted_big = big.join(flags, keys, "left").withColumn(
        "_salt", F.when(F.col("_hot") | no_key, F.pmod(row_hash, F.lit(buckets)).cast("int")).otherwise(F.lit(0))
    )
    salts = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_small = small.join(flags, keys, "left").withColumn("_salt", F.explode(salts))
    return (
        salted_big.drop("_hot")
        .join(salted_small.drop("_hot"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def customer_side(customers: DataFrame) -> DataFrame:
    return customers.select(
        F.col("customer_id").cast("bigint").alias("customer_id"), *CUSTOMER_COLUMNS
    )


def product_side(products: DataFrame) -> DataFrame:
    return products.select(F.col("name").alias("product_name"), "expiry_date")


def store_side(stores: DataFrame) -> DataFrame:
    return stores.select(
        F.col("id").alias("store_id"),
        F.col("address").alias("store_address"),
        "store_manager_name",
    )


def team_side(team: DataFrame) -> DataFrame:
    return team.select(
        F.col("id").alias("sales_person_id"),
        "manager_id",
        "is_manager",
        "joining_date",
        F.col("first_name").alias("sales_person_first_name"),
        F.col("last_name").alias("sales_person_last_name"),
        F.col("address").alias("sales_person_address"),
        F.col("pincode").alias("sales_person_pincode"),
    )


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per non-NULL key: the smallest row by its remaining columns.

    Uses a grouped ``min`` of a struct, which aggregates partially before the
    shuffle, so a key repeated on a huge number of rows costs no more than
    one row per map task.
    """
    others = [c for c in df.columns if c != key]
    picked = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(F.struct(*others)).alias("_row"))
    )
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


def latest_product_per_name(products: DataFrame) -> DataFrame:
    """One product per exact name: latest ``updated_date``, then highest id.

    A grouped ``max`` of a struct led by ``(updated_date, id)``: NULL dates
    and ids order first, so they lose, and the aggregation combines
    partially before the shuffle however many rows share a name.
    """
    others = [c for c in products.columns if c not in ("name", "updated_date", "id")]
    picked = (
        products.filter(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.max(F.struct("updated_date", "id", *others)).alias("_row"))
    )
    return picked.select(*[F.col(f"_row.{c}").alias(c) if c != "name" else F.col("name") for c in products.columns])


def join_sales_team(sales: DataFrame, team_rows: DataFrame) -> DataFrame:
    """Add the seller's name, address, pincode, manager fields and joining date."""
    return sales.join(team_rows, "sales_person_id")


def join_customer(sales: DataFrame, customer_rows: DataFrame, keys_from: DataFrame | None = None) -> DataFrame:
    """Add the six customer attributes; the sales are shuffled on ``customer_id``.

    Customers grow with the sales and are never broadcast; a hot customer
    (such as a walk-in account) is split across tasks by ``salted_join``. Most
    sales of customers that cleaning has dropped are left out before the shuffle.
    """
    known, _ = split_by_keys(sales, customer_rows, "customer_id")
    return salted_join(known, customer_rows, "customer_id", keys_from=sales if keys_from is None else keys_from)


def join_product(sales: DataFrame, product_rows: DataFrame) -> DataFrame:
    """Add the product's expiry date, matching the exact product name."""
    return sales.join(product_rows, "product_name")


def join_store(sales: DataFrame, store_rows: DataFrame) -> DataFrame:
    """Add the store's address and manager."""
    return sales.join(store_rows, "store_id")


def wide_join(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    team: DataFrame,
) -> DataFrame:
    """Inner-join sales to the four dimensions, giving the 25 wide columns.

    Unmatched and NULL keys drop the sale; repeated keys multiply it.
    """
    sellers, prods, shops = bounded_broadcasts(
        team_side(team), product_side(products), store_side(stores)
    )
    joined = join_customer(sales.select(*SALES_COLUMNS), customer_side(customers), keys_from=sales)
    joined = join_store(join_product(join_sales_team(joined, sellers), prods), shops)
    return joined.select(*WIDE_COLUMNS)


def fixed_dimensions(customers: DataFrame, products: DataFrame, stores: DataFrame):
    """Dimensions reduced to one row per join key, for joins that never multiply."""
    return (
        one_per_key(customer_side(customers), "customer_id"),
        latest_product_per_name(products),
        one_per_key(store_side(stores), "store_id"),
    )


def wide_join_fixed(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    team: DataFrame,
) -> DataFrame:
    """The wide join with each dimension first reduced to one row per key."""
    cust, prod, store = fixed_dimensions(customers, products, stores)
    sellers, prods, shops = bounded_broadcasts(team_side(team), product_side(prod), store)
    joined = join_customer(sales.select(*SALES_COLUMNS), cust, keys_from=sales)
    joined = join_store(join_product(join_sales_team(joined, sellers), prods), shops)
    return joined.select(*WIDE_COLUMNS)


def customer_mart(wide: DataFrame) -> DataFrame:
    """Customer data mart: eight customer and sale columns, one row per wide row."""
    return wide.select(*CUSTOMER_MART_COLUMNS)


def sales_team_mart(wide: DataFrame) -> DataFrame:
    """Sales-team data mart: store, seller and manager columns with the sale month."""
    return wide.withColumn("sales_month", year_month("sales_date")).select(
        *SALES_TEAM_MART_COLUMNS
    )


def key_counts(df: DataFrame, key: str, alias: str, count_name: str) -> DataFrame:
    """Rows per non-NULL key value, renamed to the fact's key column."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(F.col(key).alias(alias))
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def matched_sales_weighted(
    sales: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    team: DataFrame,
    *,
    multiply: bool,
) -> DataFrame:
    """Sales whose product, store and seller keys match, with a row weight.

    With ``multiply`` the weight is the number of wide rows each sale becomes
    through repeated product names and store ids (the customer factor is
    applied later, after aggregation). Without it every matched sale weighs
    one. All three dimensions are bounded and broadcast, so this is a
    map-side step: the fact is not shuffled.
    """
    if multiply:
        prod = key_counts(products, "name", "product_name", "_np")
        store = key_counts(stores, "id", "store_id", "_ns")
    else:
        prod = products.filter(F.col("name").isNotNull()).select(
            F.col("name").alias("product_name")
        ).distinct().withColumn("_np", F.lit(1).cast("bigint"))
        store = stores.filter(F.col("id").isNotNull()).select(
            F.col("id").alias("store_id")
        ).distinct().withColumn("_ns", F.lit(1).cast("bigint"))
    sellers = team.select(F.col("id").alias("sales_person_id")).distinct()
    sellers, prod, store = bounded_broadcasts(sellers, prod, store)
    return (
        sales.join(sellers, "sales_person_id", "left_semi")
        .join(prod, "product_name")
        .join(store, "store_id")
        .withColumn("_weight", F.col("_np") * F.col("_ns"))
        .drop("_np", "_ns")
    )


def weighted_sum(value: Column, weight: Column) -> Column:
    """Sum of ``value * weight``; NULL values are skipped and an all-NULL group gives NULL."""
    return F.sum(value.cast("bigint") * weight)
