"""Audits that explain differences in the sales, the sales cube and the cleaning of delivered tables."""

from __future__ import annotations

import datetime
import re

import pytest
from oracle import assert_same, duck_rows
from pyspark.sql import functions as F

from storeflow import schemas
from storeflow.operators import deliveries, dirty, reconciliation
from storeflow.plans import audits, audits_sql
from storeflow.sources.tables import read_table


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", ["sales_reconciliation", "customer_retention"])
def test_audit_equals_sql(spark, data_root, folder, name):
    assert_same(getattr(audits, name)(spark, str(data_root / folder)), str(data_root / folder), getattr(audits_sql, name.upper()))


def test_reconciled_months_add_up(spark, odd_dir):
    rows = audits.sales_reconciliation(spark, odd_dir).collect()
    assert rows and all(r.sales_cost - r.lost_cost + r.multiplied_cost == r.report_cost for r in rows)
    assert any(r.lost_cost for r in rows) and any(r.multiplied_cost for r in rows) and any(r.resent_cost for r in rows)


def test_cube_totals_are_exact_and_customers_close(spark, odd_dir):
    found = {tuple(r)[:4]: tuple(r)[4:] for r in audits.sales_cube(spark, odd_dir).collect()}
    exact = {row[:4]: row[4:] for row in duck_rows(odd_dir, audits_sql.SALES_CUBE)}
    assert {k: v[:2] for k, v in found.items()} == {k: v[:2] for k, v in exact.items()}
    for key, (_, _, customers) in exact.items():
        assert abs(found[key][2] - customers) <= (0.05 * customers if customers >= 100 else 2), key


def test_faithful_copy_has_no_differences_and_a_changed_one_shows_both_forms(spark, odd_dir):
    sales = read_table(spark, odd_dir, "fact_sales")
    assert reconciliation.compare_copies(sales, sales.repartition(3), group_rows=100).isEmpty()
    row = sales.where("total_cost is not null and customer_id is not null").orderBy(*sales.columns).limit(1)
    copy = sales.exceptAll(row).unionAll(row.withColumn("total_cost", F.col("total_cost") + 1)).unionAll(row.withColumn("customer_id", F.lit(None).cast("bigint")))
    changed = reconciliation.compare_copies(sales, copy, group_rows=100).collect()
    assert sorted(r.source_count - r.copy_count for r in changed) == [-1, -1, 1]


def _fits(text, kind):
    """Plain Python's view of the cell rules."""
    if text is None:
        return None
    if kind == "string":
        return None if re.fullmatch(r"[0-9]+(\.[0-9]+)?", text) else text
    if kind in ("int", "bigint"):
        whole = re.fullmatch(r"([+-]?[0-9]+)(\.0)?", text)
        half = 2 ** (31 if kind == "int" else 63)
        return whole[1] if whole and -half <= int(whole[1]) < half else None
    try:
        if kind == "double":
            return text if re.fullmatch(r"[+-]?[0-9.]+(E-?[0-9]+)?", text) and float(text) is not None else None
        datetime.datetime.strptime(text.partition(".")[0], "%Y-%m-%d" if kind == "date" else "%Y-%m-%d %H:%M:%S")
        return None if kind == "date" and "." in text else text
    except ValueError:
        return None


@pytest.mark.parametrize("name", ["dim_product", "dim_store", "dim_sales_team", "fact_sales"])
def test_dirty_rows_are_judged_like_in_plain_python(spark, odd_dir, name):
    schema = schemas.RETAIL_TABLES[name]
    rows = deliveries.judged(dirty.make_dirty(read_table(spark, odd_dir, name).limit(3000), 0.15), schema).collect()
    assert {r.reason is None for r in rows} == {True, False}
    for row in rows:
        fit = {f.name: _fits(text, f.dataType.simpleString()) for f, text in zip(schema, row.delivered, strict=True)}
        if fit.get("price") and fit.get("quantity") and not fit["total_cost"]:
            cost = int(fit["price"]) * int(fit["quantity"])
            fit["total_cost"] = str(cost) if abs(cost) < 2**31 else None
        reason = next((c for c in deliveries.REQUIRED if c in fit and fit[c] is None), None)
        assert (row.reason, row.cleaned) == (reason, None if reason else list(fit.values())), row
