"""Store-level sales statistics, arrival audits and sketches.

All of these are grouped aggregations over the sales fact. Spark combines
each group partially inside every map task before the shuffle, so a hot
store (one store may hold a large share of all sales) costs one partial row
per task rather than a skewed reducer. The approximate statistics use
mergeable sketches (HyperLogLog++ and quantile summaries) for the same reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeflow.functions.columns import year_month
from storeflow.functions.ordering import first_rows, with_position
from storeflow.operators.star import bounded_broadcast, latest_product_per_name
from storeflow.session import checkpointed


def distinct_sales(sales: DataFrame) -> DataFrame:
    """One row per distinct sale over all columns; NULLs compare equal."""
    return sales.dropDuplicates()


def store_monthly_sales(sales: DataFrame) -> DataFrame:
    """Total cost and row count per store and ``yyyy-MM`` month; every row counts."""
    return sales.groupBy("store_id", year_month("sales_date").alias("sales_month")).agg(
        F.sum("total_cost").cast("bigint").alias("monthly_sales"),
        F.count(F.lit(1)).alias("sale_rows"),
    )


def store_months(sales: DataFrame) -> DataFrame:
    """Distinct store and month pairs with sales."""
    return sales.select("store_id", year_month("sales_date").alias("sales_month")).distinct()


def sorted_store_months(sales: DataFrame) -> DataFrame:
    """Store monthly totals, largest first with a total tie-break, numbered by ``ord``."""
    totals = store_monthly_sales(sales).select("store_id", "sales_month", "monthly_sales")
    order = [
        F.col("monthly_sales").desc_nulls_last(),
        F.col("store_id").asc_nulls_first(),
        F.col("sales_month").asc_nulls_first(),
    ]
    return with_position(totals, order, "ord").select(
        "ord", "store_id", "sales_month", "monthly_sales"
    )


def preview_sales(sales: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` sales by arrival, then date, customer, product, cost and note."""
    order = [
        F.col(c).asc_nulls_first()
        for c in [
            "received_at",
            "sales_date",
            "customer_id",
            "product_name",
            "total_cost",
            "additional_column",
        ]
    ]
    return first_rows(sales, order, n).select(
        "received_at", "sales_date", "customer_id", "store_id", "product_name", "total_cost"
    )


def late_sales_audit(sales: DataFrame, days: int = 30) -> DataFrame:
    """Rows arriving per store and arrival month, how many came late, and the worst delay.

    A row is late when ``received_at`` is more than ``days`` days after the
    start of its sale date. Give ``received_at`` as the stored wall-clock
    time (``timestamp_ntz``) so months and days do not shift with the
    session time zone.
    """
    start = F.col("sales_date").cast("timestamp_ntz")
    late = F.col("received_at") > start + F.make_interval(days=F.lit(days))
    return sales.groupBy(
        "store_id", year_month("received_at").alias("arrival_month")
    ).agg(
        F.count(F.lit(1)).alias("arrived"),
        F.count_if(late).alias("late"),
        F.max(F.datediff(F.to_date("received_at"), F.col("sales_date"))).cast("int").alias(
            "max_delay_days"
        ),
    )


def approx_distinct_customers(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct customers per store and month."""
    return sales.groupBy("store_id", year_month("sales_date").alias("sales_month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers")
    )


def approx_sale_quantiles(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of sale value per store.

    ``percentile_approx`` returns actual values of the column with a rank
    error of at most ``1 / accuracy`` of the row count.
    """
    q = F.percentile_approx("total_cost", [0.5, 0.95], accuracy)
    return (
        sales.filter(F.col("total_cost").isNotNull())
        .groupBy("store_id")
        .agg(q.alias("_q"))
        .select("store_id", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


def sales_after_expiry(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales dated on or after the expiry of the product sold (one product per name)."""
    latest = latest_product_per_name(products).select(
        F.col("name").alias("product_name"), "expiry_date"
    )
    return (
        sales.join(bounded_broadcast(latest), "product_name")
        .filter(F.col("expiry_date").isNotNull() & (F.col("sales_date") >= F.col("expiry_date")))
        .select("store_id", "product_name", "sales_date", "expiry_date", "total_cost")
    )


def customer_retention(sales: DataFrame) -> DataFrame:
    """Customers active in each month after their first purchase, per month of first purchase.

    Sales without a customer are ignored. Customers shrink to one row per
    month with sales before anything is compared, so a busy one is no burden.
    """
    month = F.year("sales_date") * 12 + F.month("sales_date") - 1
    active = sales.where("customer_id is not null").select("customer_id", month.alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_id"))
    months = active.withColumn("cohort", first).groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since"))
    counted = months.agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    name = F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1)
    return counted.select(name.alias("cohort_month"), F.col("months_since").cast("int"), "active_customers", size.alias("cohort_size"))


#: Size of the sketches that count customers, as a power of two. Their usual error is 0.8 %.
SKETCH_SIZE = 14


def sales_cube(sales: DataFrame) -> DataFrame:
    """Sales, rows and estimated customers by store, product and month, with totals of every combination.

    The sales are read once. Each store, product and month is stored with a
    sketch of its customers, and the totals merge those sketches, because
    distinct customers cannot be added up. ``level`` names the columns a row
    is about, which tells a NULL product from a total over all products.
    """
    columns = ["store_id", "product_name", "sales_month"]
    cells = sales.groupBy("store_id", "product_name", year_month("sales_date").alias("sales_month")).agg(
        F.sum(F.col("total_cost").cast("bigint")).alias("total_sales"),
        F.count(F.lit(1)).alias("sale_rows"),
        F.hll_sketch_agg("customer_id", F.lit(SKETCH_SIZE)).alias("customers"),
    )
    cells = checkpointed(cells, "sales-cells")
    totals = cells.cube(*columns).agg(
        *(F.when(F.grouping(c) == 0, F.lit(c)).alias(f"_{c}") for c in columns),
        F.sum("total_sales").alias("total_sales"),
        F.sum("sale_rows").alias("sale_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"),
    )
    level = F.concat_ws(",", *(f"_{c}" for c in columns))
    return totals.select(F.when(level == "", "all").otherwise(level).alias("level"), *columns, "total_sales", "sale_rows", "customers")
