"""DuckDB SQL stating the expected result of the summary, used by tests to check the Spark plans.

Views named after the input tables must exist (purchases, purchase_prices,
store_sales, vendor_invoice).
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)

with open(os.path.join(_HERE, "vendor_sales_summary.sql"), encoding="utf-8") as _f:
    VENDOR_SALES_SUMMARY = _f.read()

# The joined summary before stripping and filling (14 columns, gaps NULL).
RAW_SUMMARY = """
WITH freight AS (
    SELECT VendorNumber, round(sum(Freight), 2) AS FreightCost FROM vendor_invoice GROUP BY VendorNumber
), bought AS (
    SELECT VendorNumber, VendorName, Brand, Description, PurchasePrice,
           sum(Quantity) AS TotalPurchasedQuantity, round(sum(Dollars), 2) AS TotalPurchasedDollars
    FROM purchases WHERE PurchasePrice > 0
    GROUP BY VendorNumber, VendorName, Brand, Description, PurchasePrice
), sold AS (
    SELECT VendorNo, Brand, sum(SalesQuantity) AS TotalSalesQuantity,
           round(sum(SalesDollars), 2) AS TotalSalesDollars, round(sum(SalesPrice), 2) AS TotalSalesPrice,
           round(sum(ExciseTax), 2) AS TotalExciseTax
    FROM store_sales GROUP BY VendorNo, Brand
)
SELECT b.VendorNumber, b.VendorName, b.Brand, b.Description, b.PurchasePrice, p.Price AS ActualPrice,
       p.Volume, b.TotalPurchasedQuantity, b.TotalPurchasedDollars, s.TotalSalesQuantity,
       s.TotalSalesDollars, s.TotalSalesPrice, s.TotalExciseTax, f.FreightCost
FROM bought b
LEFT JOIN purchase_prices p ON b.Brand = p.Brand
LEFT JOIN sold s ON b.VendorNumber = s.VendorNo AND b.Brand = s.Brand
LEFT JOIN freight f ON b.VendorNumber = f.VendorNumber
"""

PROFITABLE = "GrossProfit > 0 AND ProfitMargin > 0 AND TotalSalesQuantity > 0"

# Common table expressions: the summary and its profitable rows.
SUMMARY_CTES = f"""summary AS ({VENDOR_SALES_SUMMARY}
), rows AS (SELECT * FROM summary WHERE {PROFITABLE})"""
