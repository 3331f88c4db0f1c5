"""The scheduled report writes every report, each equal in size to the direct query."""

from __future__ import annotations

from cellarlens import queries as q
from cellarlens.plans.report_job import REPORTS, run_analysis_report
from cellarlens.sources.tables import load_tables


def test_report_job_writes_every_report(spark, sf001, scratch_dir):
    index = {r.report: r for r in run_analysis_report(load_tables(spark, sf001), scratch_dir).collect()}
    assert set(index) == {"vendor_sales_summary", *REPORTS}
    for name in ("top_vendors_by_sales", "summary_describe", "bulk_price_effect", "dashboard_totals"):
        assert index[name].rows == getattr(q, name)(spark, sf001).count()
        assert spark.read.parquet(index[name].location).count() == index[name].rows
