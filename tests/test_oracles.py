"""Each query against DuckDB SQL stating its expected result, on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from cellarlens import queries as q
from cellarlens.plans import (answers, audits_sql, costing_sql, exploration_sql, inventory, matching, profiling_sql,
                              reports_sql, stock_sql, summary_sql)
from cellarlens.sources import csv_lines_sql
from tests.oracle import assert_same_rows

CASES = {
    "vendor_sales_summary": (q.vendor_sales_summary, summary_sql.VENDOR_SALES_SUMMARY, 9),
    "top_vendors_by_sales": (q.top_vendors_by_sales, reports_sql.TOP_VENDORS_BY_SALES, 9),
    "top_brands_by_sales": (q.top_brands_by_sales, reports_sql.TOP_BRANDS_BY_SALES, 9),
    "top_vendors_by_profit": (q.top_vendors_by_profit, reports_sql.TOP_VENDORS_BY_PROFIT, 9),
    "brand_performance_table": (q.brand_performance_table, reports_sql.BRAND_PERFORMANCE, 9),
    "promotion_candidates": (q.promotion_candidates, reports_sql.PROMOTION_CANDIDATES, 9),
    "vendor_contribution_table": (q.vendor_contribution_table, reports_sql.VENDOR_CONTRIBUTION, 9),
    "purchase_pareto": (q.purchase_pareto, reports_sql.PURCHASE_PARETO, 9),
    "procurement_dependency": (q.procurement_dependency, reports_sql.PROCUREMENT_DEPENDENCY, 9),
    "bulk_price_effect": (q.bulk_price_effect, reports_sql.BULK_PRICE_EFFECT, 9),
    "unit_price_box_by_order_size": (q.unit_price_box_by_order_size,
                                     reports_sql.UNIT_PRICE_BOX_BY_ORDER_SIZE, 9),
    "slow_moving_vendors": (q.slow_moving_vendors, reports_sql.SLOW_MOVING_VENDORS, 9),
    "unsold_capital_by_vendor": (q.unsold_capital_by_vendor, reports_sql.UNSOLD_CAPITAL_BY_VENDOR, 9),
    "unsold_capital_total": (q.unsold_capital_total, reports_sql.UNSOLD_CAPITAL_TOTAL, 9),
    "dashboard_totals": (q.dashboard_totals, reports_sql.DASHBOARD_TOTALS, 9),
    "margin_histogram_by_cohort": (q.margin_histogram_by_cohort,
                                   reports_sql.MARGIN_HISTOGRAM_BY_COHORT, 9),
    "margin_density_by_cohort": (q.margin_density_by_cohort,
                                 reports_sql.MARGIN_DENSITY_BY_COHORT, 7),
    "margin_difference_test": (q.margin_difference_test, reports_sql.MARGIN_DIFFERENCE_TEST, 7),
    "margin_intervals": (q.margin_intervals, reports_sql.MARGIN_INTERVALS, 7),
    "summary_describe": (q.summary_describe, profiling_sql.SUMMARY_DESCRIBE, 9),
    "summary_histograms": (q.summary_histograms, profiling_sql.SUMMARY_HISTOGRAMS, 9),
    "density_curves": (q.density_curves, profiling_sql.DENSITY_CURVES, 7),
    "box_stats": (q.box_stats, profiling_sql.BOX_STATS, 9),
    "top_value_counts": (q.top_value_counts, profiling_sql.TOP_VALUE_COUNTS, 9),
    "correlation_matrix": (q.correlation_matrix, profiling_sql.CORRELATION_MATRIX, 6),
    "sign_audit": (q.sign_audit, profiling_sql.SIGN_AUDIT, 9),
    "summary_null_counts": (q.summary_null_counts, profiling_sql.SUMMARY_NULL_COUNTS, 9),
    "table_row_counts": (q.table_row_counts, audits_sql.TABLE_ROW_COUNTS, 9),
    "repeated_row_counts": (q.repeated_row_counts, audits_sql.REPEATED_ROW_COUNTS, 9),
    "vendor_freight_share": (q.vendor_freight_share, audits_sql.VENDOR_FREIGHT_SHARE, 9),
    "inventory_turnover": (q.inventory_turnover, inventory.INVENTORY_TURNOVER_SQL, 9),
    "monthly_cost_of_sales": (q.monthly_cost_of_sales, costing_sql.MONTHLY_COST_OF_SALES, 9),
    "landed_product_cost": (q.landed_product_cost, costing_sql.LANDED_PRODUCT_COST, 9),
    "vendor_bulk_discounts": (q.vendor_bulk_discounts, costing_sql.VENDOR_BULK_DISCOUNTS, 6),
    "invoice_purchase_match": (q.invoice_purchase_match, matching.INVOICE_PURCHASE_MATCH_SQL, 9),
    "stock_reconciliation": (q.stock_reconciliation, stock_sql.STOCK_RECONCILIATION, 9),
    "reorder_plan": (q.reorder_plan, stock_sql.REORDER_PLAN, 9),
    "out_of_stock_days": (q.out_of_stock_days, stock_sql.OUT_OF_STOCK_DAYS, 9),
    "stock_ageing": (q.stock_ageing, stock_sql.STOCK_AGEING, 9),
    "stored_summary_answers": (q.stored_summary_answers, answers.STORED_ANSWERS_SQL, 7),
    "freight_by_vendor": (q.freight_by_vendor, audits_sql.FREIGHT_BY_VENDOR, 9),
    "purchase_line_audit": (q.purchase_line_audit, audits_sql.PURCHASE_LINE_AUDIT, 9),
    "sales_without_purchases": (q.sales_without_purchases, audits_sql.SALES_WITHOUT_PURCHASES, 9),
    "vendor_trace": (q.vendor_trace, audits_sql.VENDOR_TRACE, 9),
    "vendor_price_breakdown": (q.vendor_price_breakdown, audits_sql.VENDOR_PRICE_BREAKDOWN, 9),
    "key_violations": (q.key_violations, audits_sql.KEY_VIOLATIONS, 9),
    "csv_feed_load": (q.csv_feed_load, csv_lines_sql.TYPED_PURCHASE_ROWS, 9),
    "csv_file_row_counts": (q.csv_file_row_counts, audits_sql.CSV_FILE_ROW_COUNTS, 9),
    "three_way_join_totals": (q.three_way_join_totals, exploration_sql.THREE_WAY_JOIN_TOTALS, 9),
    "summary_listed_only": (q.summary_listed_only, exploration_sql.SUMMARY_LISTED_ONLY, 9),
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_expected_sql(spark, name, dataset, sf01, odd):
    build, sql, digits = CASES[name]
    base = sf01 if dataset == "sf0.01" else odd
    assert_same_rows(build(spark, base), sql, base, digits)
