"""Entry points: each query takes (spark, base_dir) and returns a DataFrame.

``base_dir`` is a folder with one Parquet table per input (purchases.parquet,
purchase_prices.parquet, ...).  Jobs that store tables write under a new folder in
the session's shared checkpoint folder (see ``cellarlens.session``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellarlens.plans import answers, audits, costing, exploration, inventory, matching, profiling, reports, stock
from cellarlens.plans.report_job import run_analysis_report
from cellarlens.plans.summary import (
    profitable_rows, store_vendor_sales_summary, summary_from_tables, summary_raw)
from cellarlens.session import materialize, run_dir
from cellarlens.sources import csv_lines
from cellarlens.sources.tables import load_all_inputs, load_tables, read_table


# Session setting: folder of a stored summary for queries to read
STORED_SUMMARY = "spark.cellarlens.storedSummary"


def _summary(spark: SparkSession, base_dir: str, passes: int = 2) -> DataFrame:
    """The summary.  Where the session names a stored one, that is read and no fact table
    is.  Otherwise queries that read it in several passes get it stored once and read
    back, and a single-pass query reads it straight from the plan."""
    stored = spark.conf.get(STORED_SUMMARY, None)
    if stored:
        return spark.read.parquet(stored)
    summary = summary_from_tables(load_tables(spark, base_dir))
    return materialize(summary) if passes > 1 else summary


def _rows(spark: SparkSession, base_dir: str, passes: int = 2) -> DataFrame:
    return profitable_rows(_summary(spark, base_dir, passes))


# Loading and storing

def vendor_sales_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and store the summary, then read the stored table back."""
    location = f"{run_dir(spark, 'vendor_sales_summary')}/vendor_sales_summary"
    store_vendor_sales_summary(load_tables(spark, base_dir), location)
    return spark.read.parquet(location)


def csv_feed_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the landed purchase CSV lines into a typed table; bad lines set aside."""
    out = run_dir(spark, "csv_feed_load")
    report = csv_lines.load_purchase_lines(read_table(spark, base_dir, "inbound_csv"),
                                           f"{out}/purchases", f"{out}/quarantine",
                                           f"{out}/load_report")
    return spark.read.parquet(report.table)


def csv_file_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return csv_lines.file_row_counts(read_table(spark, base_dir, "inbound_csv"))


def analysis_report_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_analysis_report(load_tables(spark, base_dir), run_dir(spark, "analysis_report"))


# Audits of the loaded tables

def table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.table_row_counts(load_all_inputs(spark, base_dir))


def repeated_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.repeated_row_counts(load_all_inputs(spark, base_dir))


def vendor_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.vendor_trace(load_tables(spark, base_dir))


def vendor_price_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.vendor_price_breakdown(read_table(spark, base_dir, "purchases"))


def vendor_freight_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vendor's freight bill as a share of its purchase dollars."""
    return audits.vendor_freight_share(read_table(spark, base_dir, "purchases"),
                                       read_table(spark, base_dir, "vendor_invoice"))


def inventory_turnover(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units sold per unit held, per store and product."""
    return inventory.inventory_turnover(*(read_table(spark, base_dir, name) for name in (
        "begin_inventory", "end_inventory", "store_sales")))


def stock_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing and surplus stock per store and product."""
    return stock.stock_reconciliation(*(read_table(spark, base_dir, name) for name in (
        "begin_inventory", "end_inventory", "purchases", "store_sales")))


def reorder_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each store should reorder of each product."""
    return stock.reorder_plan(*(read_table(spark, base_dir, name) for name in (
        "end_inventory", "purchases", "store_sales")))


def out_of_stock_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long each store was out of each product."""
    return stock.out_of_stock_days(*(read_table(spark, base_dir, name) for name in (
        "begin_inventory", "purchases", "store_sales")))


def stock_ageing(spark: SparkSession, base_dir: str) -> DataFrame:
    """How old the closing stock is and what it cost."""
    return stock.stock_ageing(read_table(spark, base_dir, "end_inventory"), read_table(spark, base_dir, "purchases"))


# What goods cost, and whether invoices agree

def monthly_cost_of_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly gross profit per vendor and product, charging the goods sold first in first out."""
    return costing.monthly_cost_of_sales(read_table(spark, base_dir, "purchases"), read_table(spark, base_dir, "store_sales"))


def landed_product_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each product costs per unit with its share of freight."""
    return costing.landed_product_cost(read_table(spark, base_dir, "purchases"), read_table(spark, base_dir, "vendor_invoice"))


def vendor_bulk_discounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """By how much each vendor's unit prices change when the quantity doubles."""
    return costing.vendor_bulk_discounts(read_table(spark, base_dir, "purchases"))


def invoice_purchase_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every purchase order with its invoice, and whether the totals agree."""
    return matching.invoice_purchase_match(read_table(spark, base_dir, "purchases"), read_table(spark, base_dir, "vendor_invoice"))


def freight_by_vendor(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.freight_by_vendor(read_table(spark, base_dir, "vendor_invoice"))


def purchase_line_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.purchase_line_audit(read_table(spark, base_dir, "purchases"))


def sales_without_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir, ["purchases", "store_sales"])
    return audits.sales_without_purchases(t["purchases"], t["store_sales"])


def key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return audits.key_checks(t["purchase_prices"], t["vendor_invoice"], summary_from_tables(t))


def approx_line_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir, ["purchases", "store_sales"])
    return audits.approx_line_quantiles(t["purchases"], t["store_sales"])


# Exploratory summaries

def summary_listed_only(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return exploration.summary_listed_only(t["purchases"], t["purchase_prices"],
                                           t["store_sales"], t["vendor_invoice"])


def three_way_join_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return exploration.three_way_join_totals(t["purchase_prices"], t["store_sales"],
                                             t["vendor_invoice"])


# Profiles of the summary

def summary_null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    raw = summary_raw(t["purchases"], t["purchase_prices"], t["store_sales"], t["vendor_invoice"])
    return profiling.summary_null_counts(raw)


def summary_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.summary_describe(_summary(spark, base_dir))


def summary_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.summary_histograms(_summary(spark, base_dir))


def density_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.density_curves(_summary(spark, base_dir))


def box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.box_stats(_summary(spark, base_dir))


def top_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.top_value_counts(_summary(spark, base_dir, passes=1))


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.correlation_matrix(_summary(spark, base_dir))


def sign_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.sign_audit(_summary(spark, base_dir, passes=1))


# Business questions

def stored_summary_answers(spark: SparkSession, base_dir: str, summary: str | None = None,
                           questions: tuple[str, ...] = tuple(answers.QUESTIONS)) -> DataFrame:
    """The answers to ``questions`` from the summary stored at ``summary``, as one long table.

    Without ``summary`` (or one that the session names), the summary is first built from the
    tables in ``base_dir`` and stored.
    """
    stored = spark.read.parquet(summary) if summary else _summary(spark, base_dir)
    return answers.stored_answers(stored, questions)


def promotion_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.promotion_candidates(_rows(spark, base_dir))


def brand_performance_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.brand_performance(_rows(spark, base_dir, passes=1))


def top_vendors_by_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_vendors_by_sales(_rows(spark, base_dir, passes=1))


def top_brands_by_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_brands_by_sales(_rows(spark, base_dir, passes=1))


def top_vendors_by_profit(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_vendors_by_profit(_rows(spark, base_dir, passes=1))


def vendor_contribution_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.vendor_contribution(_rows(spark, base_dir))


def purchase_pareto(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.purchase_pareto(_rows(spark, base_dir))


def procurement_dependency(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.procurement_dependency(_rows(spark, base_dir))


def bulk_price_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.bulk_price_effect(_rows(spark, base_dir))


def unit_price_box_by_order_size(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.unit_price_box_by_order_size(_rows(spark, base_dir))


def slow_moving_vendors(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.slow_moving_vendors(_rows(spark, base_dir, passes=1))


def unsold_capital_by_vendor(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.unsold_capital_by_vendor(_rows(spark, base_dir, passes=1))


def unsold_capital_total(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.unsold_capital_total(_rows(spark, base_dir, passes=1))


def margin_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.margin_intervals(_rows(spark, base_dir))


def margin_difference_test(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.margin_difference_test(_rows(spark, base_dir))


def margin_histogram_by_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.margin_histogram_by_cohort(_rows(spark, base_dir))


def margin_density_by_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.margin_density_by_cohort(_rows(spark, base_dir))


def dashboard_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return reports.dashboard_totals(summary_from_tables(t), t["vendor_invoice"])

