"""Streams of user events: late events, repeats, a restart and a replayed batch change nothing in the end."""

from __future__ import annotations

import datetime

import pytest
from oracle import duck_rows, spark_rows
from pyspark.sql import functions as F

from storeflow.operators import timelines
from storeflow.plans import activity_sql
from storeflow.sources.tables import read_table
from storeflow.streaming import activity

HOUR = 3600
START = datetime.datetime(2024, 1, 1)


def _events(spark, *rows):
    """Invented events: id, user, hours after the start, kind."""
    full = [(i, None if h is None else START + datetime.timedelta(hours=h), user, kind, float(i), None) for i, user, h, kind in rows]
    return spark.createDataFrame(full, activity.EVENTS)


def _deliver(events, folder):
    events.coalesce(1).write.mode("append").parquet(f"{folder}/landing")


def test_late_event_joins_sessions_and_takes_back_a_silence(spark, scratch):
    paths = (f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint")
    hours = lambda rows: {tuple(v if not isinstance(v, datetime.datetime) else (v - START).total_seconds() / HOUR for v in r) for r in rows}
    _deliver(_events(spark, (1, 7, 0, "view"), (2, 7, 10, "view"), (3, 8, 0, "view"), (4, None, 1, "view"), (5, 8, None, "view")), scratch)
    activity.run_sessions(spark, *paths, gap_seconds=6 * HOUR)
    assert hours(activity.user_sessions(spark, paths[1], 6 * HOUR).collect()) == {(7, 0, 0, 1), (7, 10, 10, 1), (8, 0, 0, 1)}
    assert hours(activity.silent_users(spark, paths[1], 6 * HOUR).collect()) == {(7, 0, 6, 10), (8, 0, 6, None)}
    _deliver(_events(spark, (6, 7, 5, "view"), (1, 7, 0, "view"), (6, 7, 5, "view")), scratch)
    for _ in range(2):
        activity.run_sessions(spark, *paths, gap_seconds=6 * HOUR)
    assert hours(activity.user_sessions(spark, paths[1], 6 * HOUR).collect()) == {(7, 0, 10, 3), (8, 0, 0, 1)}
    assert hours(activity.silent_users(spark, paths[1], 6 * HOUR).collect()) == {(8, 0, 6, None)}


def test_events_exactly_one_gap_apart_share_a_session(spark):
    events = _events(spark, (1, 1, 0, "a"), (2, 1, 6, "a"), (3, 1, 12.001, "a"), (4, 1, 30, "a"), (5, 1, 30, "b"))
    assert sorted(r.events for r in timelines.sessions(events, 6 * HOUR).collect()) == [1, 2, 2]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_sessions_equal_sql(spark, data_root, folder):
    events = read_table(spark, str(data_root / folder), "events").distinct()
    assert spark_rows(timelines.sessions(events, 6 * HOUR)) == duck_rows(str(data_root / folder), activity_sql.USER_SESSIONS)


def test_purchases_meet_clicks_of_any_batch_once(spark, scratch, odd_dir):
    paths = (f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint")
    events = read_table(spark, odd_dir, "events").where("user_id is null or ts is null or user_id % 5 = 0")
    for part in (events.where(F.col("event_id") % 2 == 1), events.where(F.col("event_id") % 3 > 0), events):
        _deliver(part, scratch)
        activity.run_matches(spark, *paths, span_seconds=24 * HOUR)
    want = {}
    for row, n in duck_rows(odd_dir, activity_sql.CLICKS_AND_PURCHASES).items():
        if row[0] is None or row[0] % 5 == 0 or None in (row[2] or row[4],):
            want[row] = n
    assert dict(spark_rows(activity.clicks_and_purchases(spark, paths[1]))) == want
