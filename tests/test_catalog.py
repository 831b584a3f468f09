"""Catalogue line cleaning: hand-written lines and agreement with the reference SQL."""

from __future__ import annotations

import datetime

import pytest
from oracle import assert_same

from storeflow import schemas
from storeflow.operators import catalog
from storeflow.plans import catalog as catalog_plans
from storeflow.plans import catalog_sql

T = "\t"


def _line(show_id="1", kind="Movie", director="Ann Lee", cast="A B, C D", date="March 5, 2021", duration="90 min"):
    # An invented catalogue line with twelve tab-separated fields.
    return T.join([show_id, kind, "Title", director, cast, "India", date, "2001", "PG", duration, "Dramas", "Text"])


def _lines(spark, lines):
    return spark.createDataFrame([("f.tsv", i + 1, x) for i, x in enumerate(lines)], schemas.LINES)


def test_quarantine_and_comments(spark):
    lines = _lines(
        spark,
        ["# comment", " # not a comment", "", _line(), _line() + T, T.join(["x"] * 11), _line()],
    )
    assert [r.line_no for r in catalog.comment_lines(lines).collect()] == [1]
    rejected = {r.line_no: (r.field_count, r.problem) for r in catalog.rejected_lines(lines).collect()}
    assert rejected == {2: (1, "too_few"), 5: (13, "too_many"), 6: (11, "too_few")}
    assert catalog.clean_catalog(lines).count() == 2


def test_type_imputation_and_ints(spark):
    lines = _lines(
        spark,
        [
            _line(kind="", duration="2 Seasons"),
            _line(kind=" Movie", duration="95 min"),
            _line(kind="TV Show", duration="95 min"),
            _line(show_id="x1", kind="movie", duration=""),
        ],
    )
    rows = catalog.clean_catalog(lines).collect()
    assert [r.type for r in rows] == ["TV Show", "Movie", "TV Show", "TV Show"]
    assert [r.show_id for r in rows] == [1, 1, 1, None]
    invalid = catalog.invalid_category(lines).collect()
    assert [(r.raw_type, r.blank) for r in invalid] == [("", True), (" Movie", False), ("movie", False)]


def test_names_split(spark):
    lines = _lines(spark, [_line(director="Ann Mary Lee, Bo,  , Cy Dee Eve Fox")])
    rows = catalog.split_person_names(catalog.clean_catalog(lines)).collect()
    got = [(r.position, r.first_name, r.middle_name, r.last_name) for r in rows]
    assert got == [(1, "Ann", "Mary", "Lee"), (2, "Bo", None, None), (3, "Cy", "Dee Eve", "Fox")]


def test_free_dates(spark):
    dates = ["March 5, 2021", " 2021-03-05", "05/03/2021", "05 Mar 2021", "", "31/02/2021", "march 5, 2021"]
    lines = _lines(spark, [_line(show_id=str(i), date=d) for i, d in enumerate(dates)])
    got = [r.added_on for r in catalog.normalize_dates(catalog.clean_catalog(lines)).orderBy("show_id").collect()]
    day = datetime.date(2021, 3, 5)
    assert got == [day, day, day, day, None, None, None]


def test_longest_cast_keeps_ties(spark):
    lines = _lines(spark, [_line(show_id=str(i), cast=", ".join(["A B"] * (i % 3))) for i in range(12)])
    rows = catalog.longest_cast(catalog.clean_catalog(lines), k=5).collect()
    assert sorted({r.cast_size for r in rows}) == [1, 2]
    assert all(r.place in (1, 5) for r in rows) and len(rows) == 8


@pytest.mark.parametrize(
    "name",
    [
        "comment_lines",
        "catalog_rejected_lines",
        "cleaned_catalog",
        "invalid_category",
        "list_column_stats",
        "split_person_names",
        "normalize_dates",
    ],
)
def test_matches_reference_sql(spark, odd_dir, name):
    assert_same(getattr(catalog_plans, name)(spark, odd_dir), odd_dir, getattr(catalog_sql, name.upper()))


def test_learned_type_is_accurate(spark, check_dir):
    rows = catalog_plans.impute_category_learned(spark, check_dir).collect()
    assert rows and all(r.predicted_type in ("Movie", "TV Show") for r in rows)
    assert rows[0].held_out_accuracy >= 0.95
    invalid = catalog_plans.invalid_category(spark, check_dir).count()
    assert len(rows) == invalid


def test_longest_cast_with_a_large_tie(spark):
    casts = ["A B, C D"] * 30 + ["A B"] * 10
    lines = _lines(spark, [_line(show_id=str(i), cast=c) for i, c in enumerate(casts)])
    rows = catalog.longest_cast(catalog.clean_catalog(lines), k=3).collect()
    assert len(rows) == 30 and {r.place for r in rows} == {1}
    rows = catalog.longest_cast(catalog.clean_catalog(lines), k=35).collect()
    assert len(rows) == 40 and sorted({r.place for r in rows}) == [1, 31]
