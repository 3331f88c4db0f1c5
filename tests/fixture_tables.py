"""A small set of input tables, made up for the tests, whose summary is worked out by hand.

Brand 10: padded names and multi-line sums; 11: never sold; 20: two purchase
prices, so its sales count on both rows; 21: free goods, dropped; 30: a loss with
no list price and no freight; 31: oversold with a NULL volume and a description
shared with brand 10; 40: sold but never bought.
"""

from __future__ import annotations

from decimal import Decimal as D

PURCHASES = [
    (1, "Acme  ", 10, " Gin", D("5.00"), 10, D("50.00")),
    (1, "Acme  ", 10, " Gin", D("5.00"), 20, D("100.00")),
    (1, "Acme  ", 11, "Rum", D("8.00"), 5, D("40.00")),
    (2, "Bolt", 20, "Port", D("2.00"), 50, D("100.00")),
    (2, "Bolt", 20, "Port", D("2.50"), 40, D("100.00")),
    (2, "Bolt", 21, "Sample", D("0.00"), 3, D("0.00")),
    (3, "Cask", 30, "Malt", D("40.00"), 8, D("320.00")),
    (3, "Cask", 31, "Gin", D("10.00"), 2, D("20.00")),
]
PURCHASES_SCHEMA = ("VendorNumber bigint, VendorName string, Brand bigint, Description string, "
                    "PurchasePrice decimal(18,4), Quantity bigint, Dollars decimal(18,4)")

PRICES = [(10, D("8.00"), "750"), (11, D("12.00"), "1000"), (20, D("3.00"), "162.5"),
          (31, D("15.00"), None)]
PRICES_SCHEMA = "Brand bigint, Price decimal(18,4), Volume string"

SALES = [
    (1, 10, 10, D("80.00"), D("8.00"), D("1.00")),
    (1, 10, 15, D("120.00"), D("8.00"), D("1.50")),
    (2, 20, 60, D("180.00"), D("3.00"), D("3.00")),
    (3, 30, 1, D("60.00"), D("60.00"), D("0.50")),
    (3, 31, 6, D("90.00"), D("15.00"), D("0.60")),
    (4, 40, 1, D("9.00"), D("9.00"), D("0.10")),
]
SALES_SCHEMA = ("VendorNo bigint, Brand bigint, SalesQuantity bigint, SalesDollars decimal(18,4), "
                "SalesPrice decimal(18,4), ExciseTax decimal(18,4)")

INVOICES = [(1, D("1.25")), (1, D("0.50")), (2, D("3.00"))]
INVOICES_SCHEMA = "VendorNumber bigint, Freight decimal(18,4)"


def fixture_tables(spark):
    return {
        "purchases": spark.createDataFrame(PURCHASES, PURCHASES_SCHEMA),
        "purchase_prices": spark.createDataFrame(PRICES, PRICES_SCHEMA),
        "store_sales": spark.createDataFrame(SALES, SALES_SCHEMA),
        "vendor_invoice": spark.createDataFrame(INVOICES, INVOICES_SCHEMA),
    }
