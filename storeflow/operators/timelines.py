"""Events along time: what came last before, which periods overlap, sessions and moving averages.

All cut time into slices, so that a user or customer with very many rows is
spread over many tasks. Only one small row per slice is carried to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeflow.session import checkpointed

#: Length of a slice of events, as a unit of ``date_trunc``, and of periods, in days.
SLICE, SLICE_DAYS = "day", 30


def _of_other_kind(best: Column, kind: Column) -> Column:
    """The first of the events in ``best`` that is of another kind."""
    return F.get(F.filter(best, lambda e: e["kind"] != kind), F.lit(0))


def previous_of_other_kind(
    events: DataFrame, user: str = "user_id", time: str = "ts", kind: str = "event_type", event: str = "event_id", slice_by: str = SLICE
) -> DataFrame:
    """``events`` with ``previous``, the latest strictly earlier event of the same user and another kind.

    ``previous`` is a struct of ``time``, ``id`` and ``kind``, or NULL. Of
    events at the same time the highest id counts, then the last kind. Events
    without user, time or kind match nothing; repeated rows are kept.

    Two events of different kinds are enough to answer for any kind, so each
    moment keeps its best two. A moment that knows only one kind also needs the
    last event of another kind before it. That is found where the kind last
    changed and carried on from there, across slices too.
    """
    keys = [F.col(user).alias("user"), F.col(time).alias("time"), F.col(kind).alias("kind")]
    known = events.select(*keys, F.col(event).alias("id")).where("user is not null and time is not null and kind is not null")
    moments = known.groupBy("user", "time", "kind").agg(F.max("id").alias("id")).groupBy("user", "time").agg(
        F.slice(F.sort_array(F.collect_list(F.struct("time", "id", "kind")), asc=False), 1, 2).alias("best")
    )
    moments = checkpointed(moments.withColumn("part", F.date_trunc(slice_by, "time")), "moments")
    within = Window.partitionBy("user", "part").orderBy("time")
    across = Window.partitionBy("user").orderBy("part")
    parts = moments.groupBy("user", "part").agg(F.max_by("best", "time").alias("last"))
    parts = parts.select("user", "part", F.lag("last").over(across).alias("_before"))
    moments = moments.join(parts, ["user", "part"]).withColumn("before", F.coalesce(F.lag("best").over(within), F.col("_before")))
    change = F.when(F.size("best") == 1, _of_other_kind(F.col("before"), F.get("best", F.lit(0))["kind"]))
    moments = checkpointed(moments.select("user", "part", "time", "before", change.alias("change")), "changes")
    changes = moments.where("change is not null").groupBy("user", "part").agg(F.max_by("change", "time").alias("last"))
    earlier = Window.unboundedPreceding, -1
    carried = parts.select("user", "part").join(changes, ["user", "part"], "left")
    carried = carried.select("user", "part", F.last("last", True).over(across.rowsBetween(*earlier)).alias("_carried"))
    moments = moments.join(carried, ["user", "part"]).select(
        F.col("user").alias("_user"),
        F.col("time").alias("_time"),
        "before",
        F.coalesce(F.last("change", True).over(within.rowsBetween(*earlier)), F.col("_carried")).alias("other"),
    )
    matched = events.join(moments, (events[user] == F.col("_user")) & (events[time] == F.col("_time")), "left")
    found = F.when(events[kind].isNotNull(), F.coalesce(_of_other_kind(F.col("before"), events[kind]), F.col("other")))
    return matched.select(*(events[c] for c in events.columns), found.alias("previous"))


def overlapping_periods(periods: DataFrame, owner: str, key: str, start: str, end: str, days: int = SLICE_DAYS) -> DataFrame:
    """``owner``, ``first``, ``second``, ``overlap_start`` and ``overlap_end`` for every two periods that share a moment.

    Both ends belong to a period, and ``first`` is the smaller key. Periods
    meet in slices of ``days`` days; a pair that shares several slices is
    taken from the one in which its overlap begins, so it appears once.
    """
    width = days * 86_400_000_000

    def slice_of(time: Column) -> Column:
        return F.floor(F.unix_micros(time.cast("timestamp")) / width)

    cut = periods.select(
        F.col(owner).alias("owner"), F.col(key).alias("key"), F.col(start).alias("start"), F.col(end).alias("end")
    ).where("owner is not null and start <= end")
    cut = cut.withColumn("part", F.explode(F.sequence(slice_of(F.col("start")), slice_of(F.col("end")))))
    one, two = (cut.select("owner", "part", *(F.col(c).alias(f"{c}{i}") for c in ("key", "start", "end"))) for i in (1, 2))
    begin, stop = F.greatest("start1", "start2"), F.least("end1", "end2")
    pairs = one.join(two, ["owner", "part"]).where((F.col("key1") < F.col("key2")) & (begin <= stop) & (slice_of(begin) == F.col("part")))
    return pairs.select(
        "owner", F.col("key1").alias("first"), F.col("key2").alias("second"), begin.alias("overlap_start"), stop.alias("overlap_end")
    )


def joined_sessions(parts: DataFrame, gap_seconds: int, *within: str) -> DataFrame:
    """Sessions of a user joined where one starts at most ``gap_seconds`` after another's end.

    ``parts`` holds ``user_id``, ``session_start``, ``session_end`` and
    ``events``. With ``within``, only sessions that agree in these columns are joined.
    """
    order = Window.partitionBy("user_id", *within).orderBy("session_start", "session_end")
    reach = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.col("session_start") > reach + F.make_dt_interval(secs=F.lit(gap_seconds))
    numbered = parts.withColumn("_apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("_session", F.sum("_apart").over(order))
    joined = numbered.groupBy("user_id", *within, "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("events").alias("events")
    )
    return joined.select("user_id", "session_start", "session_end", "events")


def sessions(events: DataFrame, gap_seconds: int, user: str = "user_id", time: str = "ts", slice_by: str = SLICE) -> DataFrame:
    """``user_id``, ``session_start``, ``session_end`` and ``events`` of each user's runs of events.

    Neighbouring events belong together if they are at most ``gap_seconds``
    apart; events without user or time are left out. Each slice of time is cut
    into sessions first, so only those, not all its events, meet in one task.
    """
    moments = events.where(F.col(user).isNotNull() & F.col(time).isNotNull()).groupBy(F.col(user).alias("user_id"), F.col(time).alias("session_start"))
    moments = moments.agg(F.count(F.lit(1)).alias("events")).withColumn("session_end", F.col("session_start"))
    return joined_sessions(joined_sessions(moments.withColumn("part", F.date_trunc(slice_by, "session_start")), gap_seconds, "part"), gap_seconds)


def moving_average(
    events: DataFrame, span_seconds: int, user: str = "user_id", time: str = "ts", value: str = "value"
) -> DataFrame:
    """``events`` with ``readings`` and ``moving_average`` of the user's values over the past ``span_seconds``.

    The window ends with the row's own time, which counts, like other rows of
    that time, and so does the moment ``span_seconds`` before. NULL values are
    not counted. Without user or time there are 0 readings and no average.

    Every value is added when it comes in and taken away when it is too old,
    so a running total serves all windows. Time is cut into slices of one span.
    A slice starts with the total of the one before it, one row per user, so
    long histories are spread over many tasks.
    """
    span = span_seconds * 1_000_000
    known = events.where(F.col(user).isNotNull() & F.col(time).isNotNull())
    moments = known.groupBy(F.col(user).alias("_user"), F.col(time).alias("_time")).agg(F.sum(value).alias("_sum"), F.count(value).alias("_n"))
    moments = moments.withColumn("_at", F.unix_micros(F.col("_time").cast("timestamp"))).withColumn("_part", F.floor(F.col("_at") / span))
    moments = checkpointed(moments.withColumn("_sum", F.coalesce("_sum", F.lit(0.0))), "moments")
    start = moments.groupBy("_user", (F.col("_part") + 1).alias("_part")).agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
    start = start.select("_user", F.lit(None).cast(moments.schema["_time"].dataType).alias("_time"), "_sum", "_n", (F.col("_part") * span - 1).alias("_at"), "_part")
    gone = moments.select(
        "_user", F.lit(None).alias("_time"), (-F.col("_sum")).alias("_sum"), (-F.col("_n")).alias("_n"), (F.col("_at") + span + 1).alias("_at"), (F.col("_part") + 1).alias("_part")
    )
    changes = moments.select(*start.columns).unionAll(start).unionAll(gone)
    so_far = Window.partitionBy("_user", "_part").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = changes.select("_user", "_time", F.sum("_sum").over(so_far).alias("_sum"), F.sum("_n").over(so_far).alias("_n")).where("_time is not null")
    joined = events.join(totals, (events[user] == F.col("_user")) & (events[time] == F.col("_time")), "left")
    return joined.select(
        *(events[c] for c in events.columns),
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("readings"),
        F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n")).alias("moving_average"),
    )


def followed_within(first: DataFrame, second: DataFrame, span_seconds: int) -> DataFrame:
    """Every row of ``first`` with the rows of ``second`` that follow it within ``span_seconds``, the same moment included.

    Both hold ``user_id``, ``ts`` and the struct ``row``; the result holds
    ``first`` and ``second``. Rows meet in slices of one span. A first row also
    enters the next slice, and each second row lies in one, so no pair appears twice.
    """
    part = F.floor(F.unix_micros("ts") / (span_seconds * 1_000_000))
    one = first.select("user_id", F.explode(F.array(part, part + 1)).alias("part"), F.col("ts").alias("_from"), F.col("row").alias("first"))
    two = second.select("user_id", part.alias("part"), "ts", F.col("row").alias("second"))
    met = one.join(two, ["user_id", "part"])
    return met.where(F.col("ts").between(F.col("_from"), F.col("_from") + F.make_dt_interval(secs=F.lit(span_seconds)))).select("first", "second")
