"""Plan checks over every query: built-ins only, no Cartesian products, pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from cellarlens import queries as q
from cellarlens.plans.summary import summary_from_tables
from cellarlens.sources.tables import load_tables

QUERY_NAMES = [
    "vendor_sales_summary", "csv_file_row_counts", "summary_listed_only", "table_row_counts",
    "vendor_trace", "summary_describe", "summary_histograms", "density_curves", "box_stats",
    "unit_price_box_by_order_size", "top_value_counts", "correlation_matrix", "sign_audit",
    "summary_null_counts", "key_violations", "three_way_join_totals", "purchase_line_audit",
    "sales_without_purchases", "repeated_row_counts", "promotion_candidates",
    "top_vendors_by_sales", "top_brands_by_sales", "top_vendors_by_profit", "purchase_pareto",
    "procurement_dependency", "bulk_price_effect", "slow_moving_vendors",
    "unsold_capital_by_vendor", "unsold_capital_total", "margin_intervals",
    "margin_difference_test", "dashboard_totals", "vendor_contribution_table",
    "brand_performance_table", "margin_histogram_by_cohort", "margin_density_by_cohort", "approx_line_quantiles",
    "vendor_price_breakdown", "freight_by_vendor",
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_plan_uses_builtins_only(spark, sf001, name):
    text = plan_text(getattr(q, name)(spark, sf001))
    for node in FORBIDDEN:
        assert node not in text, node


def test_summary_scan_is_pruned_and_filtered(spark, sf001):
    text = plan_text(summary_from_tables(load_tables(spark, sf001)))
    assert "PushedFilters: [IsNotNull(PurchasePrice), GreaterThan(PurchasePrice,0.0000)]" in text
    assert "ReadSchema: struct<Brand:bigint,Price:decimal(18,4),Volume:string>" in text
    assert "ReadSchema: struct<VendorNumber:bigint,Freight:decimal(18,4)>" in text


def test_vendor_filter_reaches_the_scan(spark, sf001):
    text = plan_text(q.vendor_price_breakdown(spark, sf001))
    assert "EqualTo(VendorNumber,90017)" in text
    assert "ReadSchema: struct<Brand:bigint,VendorNumber:bigint,PurchasePrice:decimal(18,4)," \
           "Quantity:bigint,Dollars:decimal(18,4)>" in text
