"""Inputs that once lost rows: new invoice columns, odd CSV quoting, thresholds met exactly."""

from __future__ import annotations

import datetime as dt

from cellarlens import queries
from cellarlens.operators.ranking import largest
from cellarlens.plans.reports import promotion_candidates
from cellarlens.sources.csv_lines import parse_purchase_lines
from cellarlens.streaming.invoice_upsert import read_current_invoices, upsert_batch


def test_invoices_survive_a_batch_with_a_new_column(spark, scratch_dir):
    table, day = f"{scratch_dir}/invoices", dt.datetime(2024, 1, 1)
    schema = "VendorNumber long, PONumber long, Freight double, LoadedAt timestamp"
    upsert_batch(spark.createDataFrame([(1, n, 1.0, day) for n in range(100)], schema), table)
    upsert_batch(spark.createDataFrame([(1, 5, 2.0, day + dt.timedelta(1), "yes")], schema + ", Approval string"), table)
    rows = {r.PONumber: r for r in read_current_invoices(spark, table).collect()}
    assert len(rows) == 100
    assert (rows[5].Freight, rows[5].Approval) == (2.0, "yes")
    assert (rows[6].Freight, rows[6].Approval) == (1.0, None)


def test_long_quoted_fields_stray_text_and_byte_order_marks(spark):
    # Made-up lines: deliberately damaged quoting
    header = "\ufeffVendorNumber,VendorName"
    long_name = "x" * 60_000
    lines = [("a.csv", 1, header), ("a.csv", 2, f'7,"{long_name}"'), ("a.csv", 3, '8,"ab"c'), ("a.csv", 4, '9,"a""b"')]
    parsed = {r.line_no: r for r in parse_purchase_lines(
        spark.createDataFrame(lines, "file_name string, line_no long, line string")).collect()}
    assert (parsed[2].VendorNumber, parsed[2].VendorName, parsed[2].bad) == (7, long_name, False)
    assert parsed[3].bad and "closing quote" in parsed[3].reason
    assert (parsed[4].VendorNumber, parsed[4].VendorName, parsed[4].bad) == (9, 'a"b', False)


def test_a_brand_on_both_thresholds_is_a_candidate(spark):
    rows = [(f"brand {i:02}", float(100 + i), (100 - i) / 7 + part / 3) for i in range(21) for part in (0, 1, 2)]
    table = spark.createDataFrame(rows, "Description string, TotalSalesDollars double, ProfitMargin double") \
        .selectExpr("Description", "cast(TotalSalesDollars as decimal(28,2)) TotalSalesDollars", "ProfitMargin")
    assert {r.Description for r in promotion_candidates(table.repartition(7)).collect()} \
        == {f"brand {i:02}" for i in range(4)}


def test_top_k_beyond_a_thousand(spark):
    found = largest(spark.range(5_000), "id", "id", 2_000).collect()
    assert [(r["id"], r["rank"]) for r in found[:2]] == [(4999, 1), (4998, 2)] and len(found) == 2_000


def test_questions_are_answered_from_a_stored_summary(spark, sf001, scratch_dir):
    queries.vendor_sales_summary(spark, sf001).write.parquet(f"{scratch_dir}/summary")
    expected = queries.top_vendors_by_sales(spark, sf001).collect()
    spark.conf.set(queries.STORED_SUMMARY, f"{scratch_dir}/summary")
    try:
        answer = queries.top_vendors_by_sales(spark, "/no/such/folder")
        assert answer.collect() == expected
    finally:
        spark.conf.unset(queries.STORED_SUMMARY)
