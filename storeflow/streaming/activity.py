"""Sessions and silences of users, and purchases matched with clicks, kept up to date as events arrive.

A batch stores its new events and what they amount to by themselves: short
sessions of each user. Joining sessions that touch gives the same result in
any order, so a reader of the table merges those of all batches. An event may
therefore arrive at any time, extend a session or join two of them, and
nothing is closed too early. A batch that is replayed after a restart replaces
its own folders.

Clicks and purchases are matched the same way: a batch compares its new rows
with all that are stored and adds the pairs. What is still alone is known by
comparing the stored rows with the pairs when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storeflow import schemas
from storeflow.operators.timelines import followed_within, joined_sessions, sessions
from storeflow.streaming.runs import finish, trigger_options
from storeflow.streaming.sales import create_table, store_new_rows

EVENTS = schemas.ACTIVITY_TABLES["events"]


def _run(spark: SparkSession, landing: str, table_dir: str, checkpoint: str, add_batch, every: str | None, max_files: int) -> StreamingQuery:
    create_table(spark, f"{table_dir}/events", EVENTS)
    events = spark.readStream.schema(EVENTS).option("maxFilesPerTrigger", max_files).parquet(landing)
    query = events.writeStream.foreachBatch(add_batch).option("checkpointLocation", checkpoint).trigger(**trigger_options(every)).start()
    return finish(query, every)


def run_sessions(
    spark: SparkSession, landing: str, table_dir: str, checkpoint: str, gap_seconds: int, every: str | None = None, max_files: int = 8
) -> StreamingQuery:
    """Add newly delivered events to the sessions in ``table_dir``: once (then stop) or every ``every``.

    Events of a user that are at most ``gap_seconds`` apart share a session.
    Those without user or time belong to none, and exact repeats count once.
    """

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        new = store_new_rows(batch, batch_id, f"{table_dir}/events", EVENTS, "ts", 1)
        sessions(new, gap_seconds).write.mode("overwrite").parquet(f"{table_dir}/sessions/batch={batch_id}")

    return _run(spark, landing, table_dir, checkpoint, add_batch, every, max_files)


def user_sessions(spark: SparkSession, table_dir: str, gap_seconds: int) -> DataFrame:
    """``user_id``, ``session_start``, ``session_end`` and ``events`` of every session so far."""
    parts = spark.read.parquet(f"{table_dir}/sessions").drop("batch")
    return joined_sessions(parts, gap_seconds)


def silent_users(spark: SparkSession, table_dir: str, limit_seconds: int) -> DataFrame:
    """``user_id``, ``silent_since``, ``alert_at`` and ``returned_at`` of every silence longer than the limit.

    ``table_dir`` must hold sessions whose gap is the limit. A user who has not
    returned is silent once anybody's event is later than ``alert_at``, so the
    report names them without waiting for their next event. It is right for
    the events that have arrived; a late one may take a silence back.
    """
    found = user_sessions(spark, table_dir, limit_seconds)
    newest = spark.read.parquet(f"{table_dir}/sessions").agg(F.max("session_end")).first()[0]
    back = F.lead("session_start").over(Window.partitionBy("user_id").orderBy("session_start"))
    alert = F.col("session_end") + F.make_dt_interval(secs=F.lit(limit_seconds))
    silences = found.select("user_id", F.col("session_end").alias("silent_since"), alert.alias("alert_at"), back.alias("returned_at"))
    return silences.where(F.col("returned_at").isNotNull() | (F.col("alert_at") < F.lit(newest)))


def run_matches(
    spark: SparkSession, landing: str, table_dir: str, checkpoint: str, span_seconds: int, every: str | None = None, max_files: int = 8
) -> StreamingQuery:
    """Match newly delivered clicks and purchases with each other and with stored ones: once (then stop) or every ``every``.

    A purchase matches the same user's clicks of the ``span_seconds`` before
    it. Exact repeats count once; rows without user or time match nothing.
    """

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        wanted = batch.where(F.col("event_type").isin("click", "purchase"))
        new = store_new_rows(wanted, batch_id, f"{table_dir}/events", EVENTS, "ts", 1)
        times = new.agg(F.min("ts"), F.max("ts")).first()
        stored = spark.read.schema(EVENTS).parquet(f"{table_dir}/events").where(F.col("batch") != batch_id)
        span = F.make_dt_interval(secs=F.lit(span_seconds))
        earlier = stored.where(F.col("ts").between(F.lit(times[0]).cast("timestamp") - span, F.lit(times[1]).cast("timestamp") + span))
        new_clicks, new_purchases = _kinds(new)
        old_clicks, old_purchases = _kinds(earlier)
        pairs = followed_within(new_clicks, new_purchases.unionAll(old_purchases), span_seconds).unionAll(
            followed_within(old_clicks, new_purchases, span_seconds)
        )
        pairs.write.mode("overwrite").parquet(f"{table_dir}/pairs/batch={batch_id}")

    return _run(spark, landing, table_dir, checkpoint, add_batch, every, max_files)


def _kinds(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clicks and purchases with what is kept of each as ``row``."""
    rows = events.select("user_id", "ts", "event_type", F.struct("user_id", "event_id", "ts", "value").alias("row"))
    return rows.where("event_type = 'click'").drop("event_type"), rows.where("event_type = 'purchase'").drop("event_type")


def clicks_and_purchases(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every match so far, and every click and purchase without one, with NULL for the other side.

    Whether a row has a match depends on its user and time alone, so those
    are compared with the pairs.
    """
    pairs = spark.read.parquet(f"{table_dir}/pairs").select("first", "second")
    alone = []
    for side, rows in zip(("first", "second"), _kinds(spark.read.schema(EVENTS).parquet(f"{table_dir}/events")), strict=True):
        matched = pairs.select(F.col(f"{side}.user_id").alias("user_id"), F.col(f"{side}.ts").alias("ts")).distinct()
        alone.append(rows.join(matched, ["user_id", "ts"], "left_anti").select("row"))
    nothing = F.lit(None).cast(pairs.schema["first"].dataType)
    every = pairs.unionAll(alone[0].select("row", nothing)).unionAll(alone[1].select(nothing, "row"))
    return every.select(
        F.coalesce("first.user_id", "second.user_id").alias("user_id"),
        F.col("first.event_id").alias("click_id"),
        F.col("first.ts").alias("click_ts"),
        F.col("second.event_id").alias("purchase_id"),
        F.col("second.ts").alias("purchase_ts"),
        F.col("second.value").alias("purchase_value"),
    )
