"""Odd rows on purpose: NULL keys and names, ties, repeats and all-NULL groups.

All rows here are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from cellarlens.plans import audits, reports
from cellarlens.plans.summary import profitable_rows, summary_from_tables
from tests.fixture_tables import (INVOICES_SCHEMA, PRICES_SCHEMA, PURCHASES_SCHEMA,
                                  SALES_SCHEMA)


def tables(spark, purchases, sales, prices=(), invoices=()):
    return {
        "purchases": spark.createDataFrame(list(purchases), PURCHASES_SCHEMA),
        "purchase_prices": spark.createDataFrame(list(prices), PRICES_SCHEMA),
        "store_sales": spark.createDataFrame(list(sales), SALES_SCHEMA),
        "vendor_invoice": spark.createDataFrame(list(invoices), INVOICES_SCHEMA),
    }


def test_null_keys_group_as_values_and_never_join(spark):
    t = tables(spark,
               purchases=[(None, "Ghost", 5, "Gin", D("1.00"), 2, D("2.00")),
                          (None, "Ghost", 5, "Gin", D("1.00"), 3, D("3.00")),
                          (7, None, None, None, D("2.00"), 1, D("2.00"))],
               sales=[(None, 5, 9, D("9.00"), D("1.00"), D("0.00")),
                      (7, None, 4, D("8.00"), D("2.00"), D("0.00"))])
    rows = {(r.VendorNumber, r.Brand): r for r in summary_from_tables(t).collect()}
    assert set(rows) == {(None, 5), (7, None)}
    ghost = rows[(None, 5)]
    assert ghost.TotalPurchasedQuantity == 5 and ghost.TotalSalesQuantity == 0
    assert rows[(7, None)].VendorName is None and rows[(7, None)].TotalSalesDollars == D("0.00")


def test_repeated_lines_count_each_time(spark):
    line = (1, "A", 10, "Gin", D("2.00"), 4, D("8.00"))
    t = tables(spark, purchases=[line, line, line],
               sales=[(1, 10, 1, D("5.00"), D("5.00"), D("0.10"))] * 2)
    row = summary_from_tables(t).collect()[0]
    assert row.TotalPurchasedQuantity == 12 and row.TotalPurchasedDollars == D("24.00")
    assert row.TotalSalesQuantity == 2 and row.TotalSalesDollars == D("10.00")


@pytest.fixture
def tied(spark):
    # Three vendors with equal sales and one vendor with a NULL name.
    purchases = [(v, name, 10 + v, f"P{v}", D("1.00"), 10, D("10.00"))
                 for v, name in [(1, "Cee"), (2, "Bee"), (3, "Ay"), (4, None)]]
    sales = [(v, 10 + v, 5, D("50.00"), D("10.00"), D("0.00")) for v in (1, 2, 3, 4)]
    return profitable_rows(summary_from_tables(tables(spark, purchases, sales)))


def test_ties_break_by_name_and_null_names_are_left_out(tied):
    got = [(r.VendorName, r.rank) for r in reports.top_vendors_by_sales(tied, k=2)
           .orderBy("rank").collect()]
    assert got == [("Ay", 1), ("Bee", 2)]
    shares = {r.VendorName: r.PurchaseContribution
              for r in reports.vendor_contribution(tied).collect()}
    assert set(shares) == {"Ay", "Bee", "Cee"} and sum(shares.values()) == pytest.approx(100.0)


def test_unsold_total_keeps_null_names(tied):
    total = reports.unsold_capital_total(tied).collect()[0].UnsoldValue
    assert total == pytest.approx(4 * (10 - 5) * 10.0 / 10)


def test_all_null_measures_give_null_sums(spark):
    purchases = spark.createDataFrame([(1, None, D("1.00"), None, None)],
                                      "VendorNumber bigint, Brand bigint, PurchasePrice decimal(18,4), "
                                      "Quantity bigint, Dollars decimal(18,4)")
    row = audits.vendor_price_breakdown(purchases, vendor=1).collect()[0]
    assert (row.Brand, row.Quantity, row.Dollars) == (None, None, None)
    empty = audits.vendor_price_breakdown(purchases, vendor=2).collect()
    assert empty == []


def test_sales_without_purchases_finds_unbought_and_free_products(spark):
    t = tables(spark,
               purchases=[(1, "A", 10, "Gin", D("5.00"), 2, D("10.00")),
                          (2, "B", 21, "Sample", D("0.00"), 3, D("0.00"))],
               sales=[(1, 10, 1, D("8.00"), D("8.00"), D("0.10")),
                      (2, 21, 2, D("4.00"), D("2.00"), D("0.10")),
                      (2, 21, 1, None, D("2.00"), D("0.10")),
                      (4, 40, 1, D("9.00"), D("9.00"), D("0.10")),
                      (None, 40, 1, D("9.00"), D("9.00"), D("0.10"))])
    got = {(r.VendorNo, r.Brand): (r.lines, r.SalesQuantity, r.SalesDollars)
           for r in audits.sales_without_purchases(t["purchases"], t["store_sales"]).collect()}
    assert got == {(2, 21): (2, 3, D("4.0000")), (4, 40): (1, 1, D("9.0000"))}
