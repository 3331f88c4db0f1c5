"""The summary and the business questions on the hand-made fixture."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from cellarlens.plans import reports
from cellarlens.plans.summary import profitable_rows, store_vendor_sales_summary, summary_from_tables
from cellarlens.schemas import SUMMARY_SCHEMA
from tests.fixture_tables import fixture_tables


@pytest.fixture(scope="module")
def summary(spark):
    return summary_from_tables(fixture_tables(spark)).cache()


@pytest.fixture(scope="module")
def rows(summary):
    return profitable_rows(summary)


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_summary_schema(summary):
    got = [(f.name, f.dataType) for f in summary.schema.fields]
    assert got == [(f.name, f.dataType) for f in SUMMARY_SCHEMA.fields]


def test_summary_rows(summary):
    got = by_key(summary, "Brand", "PurchasePrice")
    assert set(got) == {(30, D("40.00")), (10, D("5.00")), (20, D("2.00")), (20, D("2.50")),
                        (11, D("8.00")), (31, D("10.00"))}
    gin = got[(10, D("5.00"))]
    assert (gin.VendorName, gin.Description) == ("Acme", "Gin")
    assert gin.TotalPurchasedQuantity == 30 and gin.TotalPurchasedDollars == D("150.00")
    assert gin.TotalSalesQuantity == 25 and gin.TotalSalesDollars == D("200.00")
    assert gin.TotalSalesPrice == D("16.00") and gin.TotalExciseTax == D("2.50")
    assert gin.FreightCost == D("1.75") and gin.GrossProfit == D("50.00")
    assert gin.ProfitMargin == pytest.approx(0.25) and gin.StockTurnOver == 0.83
    assert gin.Volume == 750.0 and gin.ActualPrice == D("8.00")
    malt = got[(30, D("40.00"))]
    assert malt.ActualPrice is None and malt.Volume == 1.0 and malt.FreightCost == D("0.00")
    assert malt.GrossProfit == D("-260.00") and malt.StockTurnOver == 0.12  # 1/8 rounds to even
    assert malt.ProfitMargin == pytest.approx(-4.333333, abs=1e-6)
    rum = got[(11, D("8.00"))]
    assert rum.TotalSalesQuantity == 0 and rum.TotalSalesDollars == D("0.00")
    assert rum.ProfitMargin is None and rum.StockTurnOver == 0.0
    for price in (D("2.00"), D("2.50")):
        port = got[(20, price)]
        assert port.TotalSalesQuantity == 60 and port.TotalSalesDollars == D("180.00")
    assert got[(20, D("2.00"))].StockTurnOver == 1.2 and got[(20, D("2.50"))].StockTurnOver == 1.5
    oversold = got[(31, D("10.00"))]
    assert oversold.Volume == 1.0 and oversold.StockTurnOver == 3.0


def test_stored_summary_reports_sales_gaps(spark, scratch_dir):
    run = store_vendor_sales_summary(fixture_tables(spark), f"{scratch_dir}/summary")
    assert run.rows == 6
    assert run.sales_nulls == {"TotalSalesQuantity": 1, "TotalSalesDollars": 1,
                               "TotalSalesPrice": 1, "TotalExciseTax": 1}
    assert spark.read.parquet(run.location).count() == 6


def test_promotion_candidates(rows):
    got = reports.promotion_candidates(rows).collect()
    assert len(got) == 1
    row = got[0]
    assert row.Description == "Gin" and row.TotalSalesDollars == D("290.00")
    assert row.ProfitMargin == pytest.approx(0.513889, abs=1e-6)
    assert row.sales_threshold == pytest.approx(300.5)
    assert row.margin_threshold == pytest.approx(0.503472, abs=1e-6)


def test_top_vendors_and_brands(rows):
    vendors = [(r.VendorName, r.TotalSalesDollars, r.rank)
               for r in reports.top_vendors_by_sales(rows).orderBy("rank").collect()]
    assert vendors == [("Bolt", D("360.00"), 1), ("Acme", D("200.00"), 2), ("Cask", D("90.00"), 3)]
    brands = [(r.Description, r.TotalSalesDollars)
              for r in reports.top_brands_by_sales(rows).orderBy("rank").collect()]
    assert brands == [("Port", D("360.00")), ("Gin", D("290.00"))]


def test_purchase_pareto_and_dependency(rows):
    got = reports.purchase_pareto(rows).orderBy("rank").collect()
    assert [r.VendorName for r in got] == ["Bolt", "Acme", "Cask"]
    assert [round(r.PurchaseContribution, 4) for r in got] == [54.0541, 40.5405, 5.4054]
    assert [round(r.CumulativeContribution, 4) for r in got] == [54.0541, 94.5946, 100.0]
    shares = {r.vendor_group: r.PurchaseContribution
              for r in reports.procurement_dependency(rows, k=2).collect()}
    assert shares["top"] == pytest.approx(94.5946, abs=1e-4)
    assert shares["others"] == pytest.approx(5.4054, abs=1e-4)
    every = {r.vendor_group: r.PurchaseContribution
             for r in reports.procurement_dependency(rows, k=10).collect()}
    assert every["others"] == 0.0


def test_bulk_price_effect_on_edge_rule(rows):
    got = {r.OrderSize: (r.ordinal, r.rows, r.UnitPurchasePrice)
           for r in reports.bulk_price_effect(rows).collect()}
    assert got["Small"][0] == 1 and got["Small"][2] == pytest.approx(7.5)
    assert got["Medium"][2] == pytest.approx(2.5)
    assert got["Large"][2] == pytest.approx(2.0)


def test_slow_movers_and_unsold_capital(rows):
    slow = [(r.VendorName, r.StockTurnOver) for r in reports.slow_moving_vendors(rows).collect()]
    assert slow == [("Acme", 0.83)]
    unsold = [(r.VendorName, round(r.UnsoldValue, 6), r.rank)
              for r in reports.unsold_capital_by_vendor(rows).orderBy("rank").collect()]
    assert unsold == [("Acme", 25.0, 1), ("Cask", -40.0, 2), ("Bolt", -70.0, 3)]
    assert reports.unsold_capital_total(rows).collect()[0].UnsoldValue == pytest.approx(-85.0)


def test_cohort_statistics_need_two_rows(rows):
    intervals = {r.cohort: r for r in reports.margin_intervals(rows).collect()}
    assert set(intervals) == {"top", "low"}
    assert all(r.n == 1 and r.stddev is None and r.lower is None for r in intervals.values())
    test = reports.margin_difference_test(rows).collect()[0]
    assert test.t_stat is None and test.p_value is None and test.significant is None
