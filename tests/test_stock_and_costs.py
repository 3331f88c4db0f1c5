"""Stock, cost and invoice questions on small hand-worked rows, all made up for the tests."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from cellarlens import queries
from cellarlens.plans import costing, matching, reports, stock
from cellarlens.plans.answers import stored_answers
from cellarlens.plans.summary import summary_from_tables
from tests.fixture_tables import fixture_tables

BUY = ("VendorNumber long, PONumber long, Store long, Brand long, PurchasePrice decimal(18,4), Quantity long, "
       "Dollars decimal(18,4), PurchaseDate date, ReceivingDate date")
SELL = "VendorNo long, Store long, Brand long, SalesQuantity long, SalesDollars decimal(18,4), SalesDate date"
COUNT = "Store long, Brand long, OnHand long"


def buys(spark, *rows, vendor=1, order=1):
    """(store, brand, price, quantity, received) as purchase lines ordered six days before."""
    return spark.createDataFrame(
        [(vendor, order, s, b, None if p is None else D(p), q, None if p is None or q is None else D(p) * q,
          date(2024, d[0], d[1] - 6), date(2024, *d)) for s, b, p, q, d in rows], BUY)


def sells(spark, *rows):
    """(brand, quantity, dollars, day) as sales lines of vendor 1 in store 1."""
    return spark.createDataFrame([(1, 1, b, q, D(x), date(2024, *d)) for b, q, x, d in rows], SELL)


def plain_costs(lots: list[tuple], months: list[tuple]) -> list[tuple]:
    """Unit by unit: the cost and the uncosted units of each month's sales."""
    units = [price for _, price, n in sorted(lots) for _ in range(n)]

    def cost(n: int) -> D:
        return sum(units[:max(n, 0)], D(0))

    found, before = [], 0
    for month, sold in sorted(months):
        after = before + sold
        found.append((month, cost(after) - cost(before), max(after - len(units), 0) - max(before - len(units), 0)))
        before = after
    return found


@pytest.mark.parametrize("sold", [[3, 5, 2], [-2, 4, 1], [9, -4, 8], [0, 12, -12], [20, 1, -15]])
def test_costs_equal_a_count_unit_by_unit(spark, sold):
    lots = [((1, 9), "2.00", 3), ((1, 9), "1.50", 2), ((3, 9), "4.00", 6), ((3, 9), "4.00", 1), ((2, 9), "0.00", 7)]
    bought = buys(spark, *((s, 5, price, n, day) for s, (day, price, n) in enumerate(lots)))
    months = [(month, n) for month, n in zip((2, 5, 11), sold, strict=True)]
    sales = sells(spark, *((5, n, "10.00", (month, 3)) for month, n in months), (6, 2, "7.00", (1, 1)))
    found = {(r.Brand, r.month.month): r for r in costing.monthly_cost_of_sales(bought, sales).collect()}
    for month, cost, beyond in plain_costs([(day, D(price), n) for day, price, n in lots if D(price)], months):
        row = found[5, month]
        assert (row.CostOfSales, row.UncostedUnits) == (cost, beyond)
        assert row.GrossProfit == (None if beyond else D(10) - cost)
    never_bought = found[6, 1]
    assert (never_bought.CostOfSales, never_bought.UncostedUnits, never_bought.GrossProfit) == (0, 2, None)


def test_freight_is_shared_over_its_own_order(spark):
    bought = buys(spark, (1, 5, "2.00", 10, (1, 9)), (1, 6, "6.00", 10, (1, 9))) \
        .union(buys(spark, (1, 5, "2.00", 10, (2, 9)), (1, 6, "0.00", 1, (2, 9)), order=2))
    bills = spark.createDataFrame(
        [(1, 1, D(99), datetime(2024, 1, 1)), (1, 1, D(8), datetime(2024, 1, 2)), (1, 1, None, datetime(2024, 1, 3)),
         (1, 3, D(50), datetime(2024, 1, 1))], "VendorNumber long, PONumber long, Freight decimal(18,4), LoadedAt timestamp_ntz")
    found = {r.Brand: tuple(r)[2:] for r in costing.landed_product_cost(bought, bills).collect()}
    assert found == {5: (20, D(40), 2.0, 10, 2.1), 6: (10, D(60), 6.0, 0, 6.6)}


def test_discounts_compare_a_product_only_with_itself(spark):
    cheap = [(1, 5, "8.00", 1, (1, 9)), (1, 5, "4.00", 2, (1, 9)), (1, 5, "2.00", 4, (1, 9))]
    dear = [(1, 6, "800.00", 10, (1, 9)), (1, 6, "400.00", 20, (1, 9)), (1, 7, "1.00", 3, (1, 9))]
    lines = buys(spark, *cheap, *dear).union(buys(spark, (1, 5, "1.00", 3, (1, 9)), (1, 5, "2.00", 3, (1, 9)), vendor=2)) \
        .union(buys(spark, (1, 5, "1.10", 3, (1, 9)), (1, 5, "1.10", 7, (1, 9)), vendor=3))
    found = {r.VendorNumber: (r.products, r.lines, r.PriceChange) for r in costing.vendor_bulk_discounts(lines).collect()}
    assert found == {1: (3, 6, -50.0), 2: (1, 2, None), 3: (1, 2, 0.0)}


def test_orders_match_differ_or_lack_a_side(spark):
    line = (1, 5, "2.00", 3, (1, 9))
    bought = buys(spark, line, line).union(buys(spark, line, order=2)).union(buys(spark, line, order=3)) \
        .union(buys(spark, (1, 5, None, None, (1, 9)), order=4))
    day = [datetime(2024, 1, n) for n in (1, 2)]
    bills = spark.createDataFrame(
        [(1, 1, 9, D(99), day[0]), (1, 1, 6, D(12), day[1]), (1, 1, 5, D(12), day[1]), (1, 1, 9, D(11), day[1]),
         (1, 2, 3, D(7), day[0]), (1, 4, 0, D(0), day[0]), (1, 5, 1, D(1), day[0])],
        "VendorNumber long, PONumber long, Quantity long, Dollars decimal(18,4), LoadedAt timestamp_ntz")
    found = {r.PONumber: tuple(r)[2:] for r in matching.invoice_purchase_match(bought, bills).collect()}
    assert found == {1: (6, 6, D(12), D(12), 1, "match"), 2: (3, 3, D(6), D(7), 0, "differs"),
                     3: (3, None, D(6), None, 0, "no_invoice"), 4: (None, 0, None, D(0), 0, "differs"),
                     5: (None, 1, None, D(1), 0, "no_purchase")}


def test_missing_and_surplus_stock(spark):
    begin = spark.createDataFrame([(1, 5, 4), (1, 5, 6), (1, 6, None), (1, 6, 2)], COUNT)
    end = spark.createDataFrame([(1, 5, 7), (1, 6, 1), (2, 9, 3)], COUNT)
    bought = buys(spark, (1, 5, "0.00", 3, (1, 9)), (1, 5, "1.00", None, (1, 9)), (1, 8, "1.00", -1, (1, 9)))
    sales = sells(spark, (5, 4, "1.00", (1, 1)), (5, -1, "1.00", (12, 31)))
    found = {(r.Store, r.Brand): tuple(r)[2:] for r in stock.stock_reconciliation(begin, end, bought, sales).collect()}
    assert found == {(1, 5): (10, 3, 3, 10, 7, -3), (1, 6): (None, 0, 0, None, 1, None),
                     (1, 8): (0, -1, 0, -1, 0, 1), (2, 9): (0, 0, 0, 0, 3, 3)}


def test_reorders_round_up_the_exact_fraction(spark):
    end = spark.createDataFrame([(1, 5, 2), (1, 6, 9), (1, 7, None), (1, 8, 0)], COUNT)
    bought = buys(spark, *((1, b, "1.00", 1, (1, 9)) for b in (5, 6, 7, 9)))
    sales = sells(spark, (5, 183, "1.00", (1, 1)), (6, -3, "1.00", (1, 1)), (8, 5, "1.00", (1, 1)), (9, 184, "1.00", (1, 1)))
    found = {r.Brand: (r.OnHand, r.LeadDays, r.ReorderPoint, r.OrderUnits)
             for r in stock.reorder_plan(end, bought, sales).collect()}
    assert found == {5: (2, 6.0, 3.0, 1), 6: (9, 6.0, 0.0, 0), 7: (None, 6.0, 0.0, None), 8: (0, None, None, None),
                     9: (0, 6.0, pytest.approx(3.016, abs=1e-3), 4)}


def test_days_without_stock(spark):
    begin = spark.createDataFrame([(1, 5, 2), (1, 6, None), (1, 7, 0)], COUNT)
    bought = buys(spark, (1, 5, "1.00", 1, (1, 20)), (1, 8, "1.00", 3, (12, 30)))
    sales = sells(spark, (5, 2, "1.00", (1, 10)), (5, 1, "1.00", (12, 31)))
    found = {r.Brand: tuple(r)[2:] for r in stock.out_of_stock_days(begin, bought, sales).collect()}
    assert found == {5: (366, 11, 10), 6: (366, None, None), 7: (366, 366, 366), 8: (2, 0, 0)}


def test_stock_is_traced_to_its_latest_receipts(spark):
    end = spark.createDataFrame([(1, 5, 8), (1, 6, 3), (1, 7, 0), (1, 8, None), (1, 9, 1)], COUNT)
    bought = buys(spark, (1, 5, "1.00", 4, (2, 10)), (1, 5, "3.00", 4, (12, 21)), (1, 5, "5.00", 2, (12, 21)),
                  (1, 6, "2.00", 2, (12, 31)), (1, 6, "2.00", -2, (12, 31)), (1, 7, "2.00", 2, (12, 31)))
    found = {tuple(r)[1:] for r in stock.stock_ageing(end, bought).collect()}
    assert found == {(5, date(2024, 12, 21), 6, 10, 22.0), (5, date(2024, 2, 10), 2, 325, 2.0),
                     (6, date(2024, 12, 31), 2, 0, 4.0), (6, None, 1, None, None), (9, None, 1, None, None)}


@pytest.mark.parametrize("turned", [False, True])
def test_equal_means_rank_by_name_in_any_row_order(spark, turned):
    values = [0.1, 0.2, 0.3]
    rows = [("A", x) for x in (values[::-1] if turned else values)] + [("B", x) for x in (values if turned else values[::-1])]
    rows += [("C", 0.2)]
    found = reports.slow_moving_vendors(spark.createDataFrame(rows, "VendorName string, StockTurnOver double").coalesce(1))
    assert [(r.VendorName, r.StockTurnOver) for r in found.orderBy("rank").collect()] == [("A", 0.2), ("B", 0.2), ("C", 0.2)]


def test_one_question_of_a_summary_whose_tables_are_gone(spark, scratch_dir):
    summary_from_tables(fixture_tables(spark)).write.parquet(f"{scratch_dir}/summary")
    found = queries.stored_summary_answers(spark, f"{scratch_dir}/nothing", f"{scratch_dir}/summary", ("top_vendors_by_sales",))
    figures = {(r.item, r.measure): r.value for r in found.collect()}
    best = min(figures, key=lambda key: (key[1] != "rank", figures[key]))
    assert {r.question for r in found.collect()} == {"top_vendors_by_sales"}
    assert figures[best] == 1.0 and figures[best[0], "TotalSalesDollars"] == max(
        value for (_, measure), value in figures.items() if measure == "TotalSalesDollars")


def test_questions_without_rows_give_none(spark):
    empty = summary_from_tables(fixture_tables(spark)).limit(0)
    found = {(r.question, r.item): r.value for r in stored_answers(empty, ["unsold_capital_total", "top_brands_by_sales"]).collect()}
    assert found == {("unsold_capital_total", "all"): None}
