"""Customer cleaning: hand-written edge cases, laws, and agreement with the reference SQL."""

from __future__ import annotations

import datetime

import pytest

from storeflow import schemas
from storeflow.operators import cleaning
from storeflow.plans import retail
from storeflow.sources.tables import RetailTables

# An invented customer; each case changes only the listed fields.
BASE = {
    "customer_id": "1",
    "first_name": "Ada",
    "last_name": "Stone",
    "address": "4 Mill Road, Eastham-560001",
    "pincode": "110011",
    "phone_number": "2000000001",
    "customer_joining_date": "2022-03-04",
}

PLAIN_CASES = [
    ({}, ("kept", 110011, 2000000001)),
    ({"customer_id": "1.0"}, ("kept", 110011, 2000000001)),
    ({"customer_id": "abc"}, "bad_id"),
    ({"last_name": None}, "missing_name"),
    ({"first_name": "Ad4"}, "digit_in_name"),
    ({"address": None, "pincode": None}, "no_address_or_pincode"),
    ({"address": "12.5", "pincode": None}, "numeric_address_no_pincode"),
    ({"address": "12.5"}, "no_trailing_code"),
    ({"address": None}, "no_trailing_code"),
    ({"address": "4 Mill Road"}, "no_trailing_code"),
    ({"address": "12.5", "pincode": "abc"}, ("kept", 12, 2000000001)),
    ({"pincode": None}, ("kept", 560001, 2000000001)),
    ({"pincode": "110011.0"}, ("kept", 560001, 2000000001)),
    ({"pincode": "012345"}, ("kept", 12345, 2000000001)),
    ({"phone_number": "9000000001"}, ("kept", 110011, 0)),
    ({"phone_number": "12345678.0"}, ("kept", 110011, 12345678)),
]


def _frame(spark, changes_list):
    rows = []
    for i, changes in enumerate(changes_list):
        row = dict(BASE, **changes)
        row["customer_id"] = row["customer_id"] if "customer_id" in changes else str(i)
        rows.append(tuple(row[c] for c in cleaning.RAW_COLUMNS))
    return spark.createDataFrame(rows, schemas.RAW_CUSTOMER)


def test_plain_rules_case_by_case(spark):
    raw = _frame(spark, [c for c, _ in PLAIN_CASES])
    tagged = {r["customer_id"]: r for r in cleaning.tag_plain(raw).collect()}
    for i, (changes, expected) in enumerate(PLAIN_CASES):
        cid = changes.get("customer_id", str(i))
        row = tagged[cid]
        if isinstance(expected, str):
            assert row["reason"] == expected, (changes, row)
        else:
            assert row["reason"] is None, (changes, row)
            assert (row["_pincode"], row["_phone"]) == expected[1:], (changes, row)


def test_dates_default_when_not_exact_iso(spark):
    raw = _frame(
        spark,
        [{"customer_joining_date": d} for d in ["55.123", "2020", "04-03-2022", "2022-02-30", "2022-03-04"]],
    )
    got = sorted(
        (r["customer_id"], r["customer_joining_date"]) for r in cleaning.clean_customers(raw).collect()
    )
    default = datetime.date(2021, 1, 1)
    assert [d for _, d in got] == [default, default, default, default, datetime.date(2022, 3, 4)]


def test_fixed_rules_keep_good_pincodes_and_placeholders(spark):
    raw = _frame(
        spark,
        [
            {"pincode": "110011.0"},
            {"address": "12.5"},
            {"phone_number": "+91 9000000001"},
            {"phone_number": "09000000001"},
            {"phone_number": "919000000001"},
            {"phone_number": "12345"},
            {"pincode": "012345"},
            {"pincode": None, "address": "4 Mill Road"},
        ],
    )
    rows = {r["customer_id"]: r for r in cleaning.tag_fixed(raw).collect()}
    assert rows["0"]["_pincode"] == "110011"
    assert rows["1"]["reason"] is None and rows["1"]["_address"] == "sampleaddress1"
    assert rows["2"]["_phone"] == "9000000001"
    assert rows["3"]["_phone"] == "9000000001"
    assert rows["4"]["_phone"] == "9000000001"
    assert rows["5"]["_phone"] is None
    assert rows["6"]["_pincode"] == "012345"
    assert rows["7"]["reason"] == "no_valid_pincode"


def test_kept_plus_rejected_is_input(spark, odd_dir):
    raw = RetailTables(spark, odd_dir).customers
    tagged = cleaning.tag_plain(raw)
    kept = cleaning.select_kept_plain(tagged).count()
    rejected = cleaning.select_rejected(tagged).count()
    assert kept + rejected == raw.count()


def test_row_counts_chain(spark, small_dir):
    rows = sorted(retail.cleaning_row_counts(spark, small_dir).collect(), key=lambda r: r.stage_order)
    assert rows[0].stage == "input" and rows[-1].stage == "kept"
    for before, after in zip(rows[:-2], rows[1:-1]):
        assert after.rows_after == before.rows_after - after.rows_dropped
    assert rows[-1].rows_after == rows[-2].rows_after
