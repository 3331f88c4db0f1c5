"""The scheduled report job: store the summary once, then profile it and answer every
business question from the stored table, writing each report beside it.

Reading the stored summary cuts the lineage back to the raw facts, so the many
passes of the reports never re-scan purchases or sales and a lost executor only
recomputes from the stored table.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarlens.plans import profiling, reports
from cellarlens.plans.summary import profitable_rows, store_vendor_sales_summary

ReportFn = Callable[[DataFrame, DataFrame], DataFrame]

# Each report takes (stored summary, vendor invoices).
REPORTS: dict[str, ReportFn] = {
    "summary_describe": lambda s, inv: profiling.summary_describe(s),
    "summary_histograms": lambda s, inv: profiling.summary_histograms(s),
    "density_curves": lambda s, inv: profiling.density_curves(s),
    "box_stats": lambda s, inv: profiling.box_stats(s),
    "top_value_counts": lambda s, inv: profiling.top_value_counts(s),
    "correlation_matrix": lambda s, inv: profiling.correlation_matrix(s),
    "sign_audit": lambda s, inv: profiling.sign_audit(s),
    "dashboard_totals": lambda s, inv: reports.dashboard_totals(s, inv),
    "brand_performance_table": lambda s, inv: reports.brand_performance(profitable_rows(s)),
    "vendor_contribution_table": lambda s, inv: reports.vendor_contribution(profitable_rows(s)),
    "promotion_candidates": lambda s, inv: reports.promotion_candidates(profitable_rows(s)),
    "top_vendors_by_sales": lambda s, inv: reports.top_vendors_by_sales(profitable_rows(s)),
    "top_brands_by_sales": lambda s, inv: reports.top_brands_by_sales(profitable_rows(s)),
    "top_vendors_by_profit": lambda s, inv: reports.top_vendors_by_profit(profitable_rows(s)),
    "purchase_pareto": lambda s, inv: reports.purchase_pareto(profitable_rows(s)),
    "procurement_dependency": lambda s, inv: reports.procurement_dependency(profitable_rows(s)),
    "bulk_price_effect": lambda s, inv: reports.bulk_price_effect(profitable_rows(s)),
    "unit_price_box_by_order_size": lambda s, inv: reports.unit_price_box_by_order_size(
        profitable_rows(s)),
    "slow_moving_vendors": lambda s, inv: reports.slow_moving_vendors(profitable_rows(s)),
    "unsold_capital_by_vendor": lambda s, inv: reports.unsold_capital_by_vendor(profitable_rows(s)),
    "unsold_capital_total": lambda s, inv: reports.unsold_capital_total(profitable_rows(s)),
    "margin_intervals": lambda s, inv: reports.margin_intervals(profitable_rows(s)),
    "margin_difference_test": lambda s, inv: reports.margin_difference_test(profitable_rows(s)),
    "margin_histogram_by_cohort": lambda s, inv: reports.margin_histogram_by_cohort(
        profitable_rows(s)),
    "margin_density_by_cohort": lambda s, inv: reports.margin_density_by_cohort(
        profitable_rows(s)),
}


def run_analysis_report(tables: dict[str, DataFrame], out_dir: str,
                        parallel_reports: int = 4) -> DataFrame:
    """Store the summary under ``out_dir`` and write every report next to it.

    The reports are independent, so up to ``parallel_reports`` of them run as
    concurrent Spark jobs and share the cluster.  Returns an index with one row per
    report: its name, row count and location.  Any failing report fails the run.
    """
    spark = tables["purchases"].sparkSession
    summary_path = f"{out_dir}/vendor_sales_summary"
    run = store_vendor_sales_summary(tables, summary_path)
    stored = spark.read.parquet(summary_path)

    def write(item: tuple[str, ReportFn]) -> tuple[str, int, str]:
        name, build = item
        path = f"{out_dir}/{name}"
        build(stored, tables["vendor_invoice"]).write.mode("overwrite").parquet(path)
        return name, spark.read.parquet(path).count(), path

    with ThreadPoolExecutor(max_workers=max(1, parallel_reports)) as pool:
        written = list(pool.map(write, REPORTS.items()))
    index = [("vendor_sales_summary", run.rows, summary_path), *written]
    return spark.createDataFrame(index, "report string, rows bigint, location string") \
        .withColumn("rows", F.col("rows").cast("bigint"))
