"""Physical plans: no Python evaluation, no pair-producing joins, pruned scans, early top-k limits."""

from __future__ import annotations

import contextlib
import io

import pytest
from storeflow.plans import audits, catalog, retail


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


HEADLINE = [
    retail.clean_customers,
    retail.wide_sales,
    retail.wide_sales_fixed,
    retail.customer_monthly_purchase,
    retail.customer_monthly_purchase_fixed,
    retail.sales_incentive,
    retail.sales_incentive_fixed,
    retail.seller_month_rank,
    retail.customer_month_total,
    retail.top_customers_per_month,
    audits.orphan_sales,
    audits.distinct_rows,
    audits.sort_desc,
    catalog.split_person_names,
]


@pytest.mark.parametrize("query", HEADLINE, ids=lambda q: q.__name__)
def test_no_python_and_no_pairs(spark, small_dir, query):
    text = plan_text(query(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text


@pytest.mark.parametrize("query", [retail.top_customers_per_month], ids=lambda q: q.__name__)
def test_top_k_limits_each_task_before_the_shuffle(spark, small_dir, query):
    df = query(spark, small_dir)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    assert "WindowGroupLimit" in out.getvalue() and "Partial" in out.getvalue()


def _hinted(df) -> bool:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return "strategy=broadcast" in out.getvalue()


def test_broadcast_only_within_row_and_byte_bounds(spark):
    from storeflow.operators import star

    small = spark.range(100).selectExpr("id", "repeat('x', 100) AS pad")
    assert _hinted(star.bounded_broadcast(small))
    assert not _hinted(star.bounded_broadcast(small, max_rows=99))
    assert not _hinted(star.bounded_broadcasts(small, max_bytes=1000)[0])


def test_global_top_k_keeps_ties_without_a_single_task_window(spark, small_dir):
    text = plan_text(catalog.list_column_stats(spark, small_dir))
    tree = text.split("\n\n")[0]
    assert "BroadcastHashJoin" in tree
    assert "WindowGroupLimit" not in tree


@pytest.mark.parametrize("query", [retail.wide_sales, retail.wide_sales_fixed], ids=lambda q: q.__name__)
def test_star_join_moves_no_attributes_of_sellers_and_stores(spark, small_dir, query):
    """Customers are joined by shuffle here, as large ones are."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(query(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    moved = [block for block in text.split("\n\n") if "hashpartitioning(customer_id" in block]
    assert moved
    for block in moved:
        assert "sales_person_address" not in block and "store_address" not in block
