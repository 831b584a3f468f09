"""Queries over what users, customers and the sales team did."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.operators import hierarchy, timelines
from storeflow.sources.tables import RetailTables, read_table

#: The past that an event's value is set against: seven days, in seconds.
AVERAGE_SPAN = 7 * 86_400


def previous_other_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event with the last thing its user did before it of another kind, such as the click before an error."""
    events = read_table(spark, tables_dir, "events").select("event_id", "ts", "user_id", "event_type")
    found = timelines.previous_of_other_kind(events)
    return found.select(
        *events.columns,
        F.col("previous.id").alias("previous_id"),
        F.col("previous.time").alias("previous_ts"),
        F.col("previous.kind").alias("previous_type"),
    )


def overlapping_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of a customer's orders that were open at the same time and could have been shipped together."""
    shipped = read_table(spark, tables_dir, "lineitem").groupBy("l_orderkey").agg(F.max("l_shipdate").alias("shipped"))
    orders = read_table(spark, tables_dir, "orders").join(shipped, F.col("o_orderkey") == F.col("l_orderkey"))
    pairs = timelines.overlapping_periods(orders, "o_custkey", "o_orderkey", "o_orderdate", "shipped")
    return pairs.toDF("customer_key", "first_order", "second_order", "overlap_start", "overlap_end")


def manager_team_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each member of the sales team with their own sales and those of everyone below them."""
    tables = RetailTables(spark, tables_dir)
    return hierarchy.team_sales(tables.sales_team, tables.sales)


def user_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event's value beside its user's average over the past seven days, to spot unusual ones."""
    events = read_table(spark, tables_dir, "events").select("event_id", "ts", "user_id", "value")
    return timelines.moving_average(events, AVERAGE_SPAN)
