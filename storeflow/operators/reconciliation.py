"""Explain differences: between reported and recorded sales, and between a table and its copy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeflow.operators.star import bounded_broadcasts, key_counts
from storeflow.session import checkpointed

#: Rows per group of rows that two tables are first compared in.
GROUP_ROWS = 10_000


def sales_reconciliation(sales: DataFrame, customers: DataFrame, products: DataFrame, stores: DataFrame, team: DataFrame) -> DataFrame:
    """Per month, what the plain star join loses of the recorded cost and what it counts more than once.

    ``report_cost`` is ``sales_cost`` less ``lost_cost``, of sales with an
    unmatched key, plus ``multiplied_cost``, of sales that repeated dimension
    keys multiply. ``resent_cost`` is the part of ``sales_cost`` that exact
    repeats of a sale add. NULL costs count as 0.

    No wide row is built. A sale is multiplied by how often its keys occur, so
    sales are summed per customer and month before they meet the customers.
    """
    counts = bounded_broadcasts(
        key_counts(products, "name", "product_name", "_products"),
        key_counts(stores, "id", "store_id", "_stores"),
        key_counts(team, "id", "sales_person_id", "_sellers"),
    )
    rows = sales.groupBy(*sales.columns).agg(F.count(F.lit(1)).alias("_rows"))
    for table, key in zip(counts, ("product_name", "store_id", "sales_person_id"), strict=True):
        rows = rows.join(table, key, "left")
    copies = F.coalesce(F.col("_products") * F.col("_stores") * F.col("_sellers"), F.lit(0))
    cost = F.coalesce(F.col("total_cost").cast("bigint"), F.lit(0))
    spend = rows.select(
        "customer_id", F.year("sales_date").alias("Year"), F.month("sales_date").alias("Month"), copies.alias("_copies"), (cost * F.col("_rows")).alias("_cost"), (cost * (F.col("_rows") - 1)).alias("_resent")
    )
    spend = spend.groupBy("customer_id", "Year", "Month").agg(
        F.sum("_cost").alias("_cost"),
        F.sum("_resent").alias("_resent"),
        F.sum(F.when(F.col("_copies") > 0, F.col("_cost")).otherwise(0)).alias("_matched"),
        F.sum(F.col("_cost") * F.col("_copies")).alias("_multiplied"),
    )
    known = key_counts(customers.select(F.col("customer_id").cast("bigint").alias("id")), "id", "customer_id", "_customers")
    times = F.coalesce("_customers", F.lit(0))
    matched = F.when(times > 0, F.col("_matched")).otherwise(0)
    report = F.col("_multiplied") * times
    sums = {
        "sales_cost": F.col("_cost"),
        "lost_cost": F.col("_cost") - matched,
        "multiplied_cost": report - matched,
        "report_cost": report,
        "resent_cost": F.col("_resent"),
    }
    return spend.join(known, "customer_id", "left").groupBy("Year", "Month").agg(
        *(F.sum(value).cast("bigint").alias(name) for name, value in sums.items())
    )


def _groups(table: DataFrame, groups: int) -> DataFrame:
    """``table`` with ``_group``, by a hash of the whole row, and ``_mark``, another one."""
    return table.withColumn("_group", F.pmod(F.xxhash64(*table.columns), F.lit(groups))).withColumn("_mark", F.xxhash64(F.lit("copy"), *table.columns))


def compare_copies(source: DataFrame, copy: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Distinct rows that occur more or less often in ``copy`` than in ``source``, with both counts.

    Both tables have the same columns; NULL equals NULL. Rows are dealt into
    groups by a hash, and a group whose row count and sum of hashes agree in
    both tables is left out, so a faithful copy is read but not shuffled.
    """
    columns = source.columns
    groups = max(1, source.count() // group_rows)
    dealt = [_groups(table.select(*columns), groups) for table in (source, copy)]

    def digest(table: DataFrame, sign: int) -> DataFrame:
        marks = F.sum(F.col("_mark").cast("decimal(38,0)"))
        return table.groupBy("_group").agg((F.count(F.lit(1)) * sign).alias("_n"), (marks * sign).alias("_marks"))

    changed = digest(dealt[0], 1).unionAll(digest(dealt[1], -1)).groupBy("_group").agg(F.sum("_n").alias("_n"), F.sum("_marks").alias("_marks"))
    changed = bounded_broadcasts(checkpointed(changed.where("_n != 0 or _marks != 0").select("_group"), "changed-groups"))[0]
    sides = [
        table.join(changed, "_group", "left_semi").select(*columns, F.lit(ours).alias("_source"), F.lit(1 - ours).alias("_copy"))
        for ours, table in zip((1, 0), dealt, strict=True)
    ]
    counted = sides[0].unionAll(sides[1]).groupBy(*columns).agg(
        F.sum("_source").cast("bigint").alias("source_count"), F.sum("_copy").cast("bigint").alias("copy_count")
    )
    return counted.where("source_count != copy_count")
