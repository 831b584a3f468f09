"""Queries along time and up the management chain against SQL, and on small tables with loops and ties."""

from __future__ import annotations

import datetime
import json

import pytest
from oracle import assert_same, duck
from pyspark.sql import functions as F

from storeflow.operators import hierarchy, nested, timelines
from storeflow.plans import activity, activity_sql, feed

QUERIES = {
    activity.previous_other_event: activity_sql.PREVIOUS_OTHER_EVENT,
    activity.overlapping_orders: activity_sql.OVERLAPPING_ORDERS,
    activity.manager_team_sales: activity_sql.MANAGER_TEAM_SALES,
}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_query_equals_sql(spark, data_root, folder, query):
    assert_same(query(spark, str(data_root / folder)), str(data_root / folder), QUERIES[query])


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_moving_average_equals_sql(spark, data_root, folder):
    order = lambda rows: sorted(rows, key=lambda r: str(tuple(r)[:5]))
    got = order(tuple(r) for r in activity.user_moving_average(spark, str(data_root / folder)).collect())
    with duck(str(data_root / folder)) as con:
        want = order(con.sql(activity_sql.USER_MOVING_AVERAGE).fetchall())
    assert [r[:5] for r in got] == [r[:5] for r in want]
    assert [r[5] for r in got] == pytest.approx([r[5] for r in want])


def test_last_event_of_another_kind_is_carried_over_many_slices(spark):
    day = datetime.datetime(2024, 1, 1)
    kinds = ["view", "click", *["click"] * 6, "view", None, "click"]
    rows = [(i, 1, day + datetime.timedelta(hours=18 * i), kind) for i, kind in enumerate(kinds)]
    found = timelines.previous_of_other_kind(spark.createDataFrame(rows, "event_id int, user_id int, ts timestamp, event_type string"))
    got = {r.event_id: r.previous and r.previous.id for r in found.collect()}
    assert got == {0: None, **dict.fromkeys(range(1, 8), 0), 8: 7, 9: None, 10: 8}


def test_team_sales_of_loops_and_long_chains(spark):
    """1, 2 and 3 manage each other, 4 is below 3; 100 to 140 are one chain; 7 manages themselves."""
    manager = {1: 2, 2: 3, 3: 1, 4: 3, 7: 7, 8: 99} | {i: i + 1 for i in range(100, 140)} | {140: None}
    rows = [(i, "a", str(i), None if m is None else float(m)) for i, m in manager.items()]
    team = spark.createDataFrame(rows, "id bigint, first_name string, last_name string, manager_id double")
    sales = spark.createDataFrame([(i, i) for i in manager] + [(1, None), (555, 9)], "sales_person_id bigint, total_cost int")
    got = {r.id: (r.team_size, r.own_sales, r.team_sales) for r in hierarchy.team_sales(team, sales).collect()}
    below = {i: (i - 100, i, sum(range(100, i))) for i in range(100, 141)}
    assert got == below | {1: (3, 1, 9), 2: (3, 2, 8), 3: (3, 3, 7), 4: (0, 4, 0), 7: (0, 7, 0), 8: (0, 8, 0)}


def test_json_is_judged_as_a_whole(spark):
    texts = {
        '{"products": []}': True, '{"products": []}]': False, '{"a": 1, "a": 2}': True, "": False, " ": False,
        '1, "end"': False, "{'a': 1}": False, "NaN": False, '{"a":': False, " [1, null]\n": True, None: False,
    }
    frame = spark.createDataFrame([(t,) for t in texts], "body string")
    assert {r.body: r.ok for r in frame.select("body", nested.is_json(F.col("body")).alias("ok")).collect()} == texts


def _fields(value, path=""):
    if isinstance(value, list):
        for item in value:
            yield from _fields(item, path)
    elif isinstance(value, dict):
        for name, item in value.items():
            at = f"{path}.{name}".lstrip(".")
            kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
            yield at, kinds.get(type(item), "number")
            yield from _fields(item, at)


def test_field_audit_equals_a_walk_through_the_parsed_bodies(spark, small_dir):
    bodies = [r.body for r in spark.read.parquet(f"{small_dir}/product_feed.parquet").collect()]
    want = {}
    for body in bodies:
        try:
            value = json.loads(body)
        except ValueError:
            continue
        for field in _fields(value):
            want[field] = want.get(field, 0) + 1
    got = feed.feed_schema_audit(spark, small_dir).collect()
    assert {(r.path, r.json_type): r.occurrences for r in got} == want
    assert {r.path for r in got if r.status == "extra"} == {p for p, _ in want if p not in nested.DECLARED_FIELDS}


def test_field_audit_reports_missing_and_mistyped_fields(spark):
    bodies = ['{"products": {"id": "7"}, "x": [[{"y": true}]]}', "no json", '[{"products": null}]']
    found = nested.field_audit(spark.createDataFrame([(b,) for b in bodies], "body string"), {"products": "array", "products.id": "number", "z": "string"})
    assert {tuple(r) for r in found.collect()} == {
        ("products", "object", 1, "mistyped"), ("products", "null", 1, "ok"), ("products.id", "string", 1, "mistyped"),
        ("x", "array", 1, "extra"), ("x.y", "boolean", 1, "extra"), ("z", "none", 0, "missing"),
    }
