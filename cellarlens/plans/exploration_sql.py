"""DuckDB SQL stating the expected result of the exploratory summaries, used by tests.

The three-way total is written here as the literal fan-out join, the brute force
that the Spark plan reproduces from per-key aggregates.
"""

from __future__ import annotations

THREE_WAY_JOIN_TOTALS = """SELECT p.VendorNumber, p.VendorName, p.Brand, p.PurchasePrice, p.Price AS ActualPrice,
       CAST(sum(i.Quantity) AS BIGINT) AS TotalPurchasedQuantity,
       CAST(round(sum(i.Dollars), 2) AS DECIMAL(28,2)) AS TotalPurchasedDollars,
       CAST(round(sum(i.Freight), 2) AS DECIMAL(28,2)) AS TotalFreightCost,
       CAST(sum(s.SalesQuantity) AS BIGINT) AS TotalSalesQuantity,
       CAST(round(sum(s.SalesDollars), 2) AS DECIMAL(28,2)) AS TotalSalesDollars,
       CAST(round(sum(s.SalesPrice), 2) AS DECIMAL(28,2)) AS TotalSalesPrice,
       CAST(round(sum(s.ExciseTax), 2) AS DECIMAL(28,2)) AS TotalExciseTax
FROM purchase_prices p
JOIN store_sales s ON s.Brand = p.Brand AND s.VendorNo = p.VendorNumber
JOIN vendor_invoice i ON i.VendorNumber = p.VendorNumber
GROUP BY p.VendorNumber, p.VendorName, p.Brand, p.PurchasePrice, p.Price"""

SUMMARY_LISTED_ONLY = """WITH bought AS (
    SELECT l.VendorNumber, l.VendorName, l.Brand, l.PurchasePrice, p.Price AS ActualPrice, p.Volume,
           CAST(sum(l.Quantity) AS BIGINT) AS TotalPurchasedQuantity,
           CAST(sum(l.Dollars) AS DECIMAL(18,4)) AS TotalPurchasedDollars
    FROM purchases l JOIN purchase_prices p ON l.Brand = p.Brand
    WHERE l.PurchasePrice > 0
    GROUP BY l.VendorNumber, l.VendorName, l.Brand, l.PurchasePrice, p.Price, p.Volume
), sold AS (
    SELECT VendorNo, Brand, CAST(sum(SalesQuantity) AS BIGINT) AS TotalSalesQuantity,
           CAST(sum(SalesDollars) AS DECIMAL(18,4)) AS TotalSalesDollars,
           CAST(sum(SalesPrice) AS DECIMAL(18,4)) AS TotalSalesPrice,
           CAST(sum(ExciseTax) AS DECIMAL(18,4)) AS TotalExciseTax
    FROM store_sales GROUP BY VendorNo, Brand
), freight AS (
    SELECT VendorNumber, CAST(sum(Freight) AS DECIMAL(18,4)) AS FreightCost FROM vendor_invoice GROUP BY VendorNumber
), filled AS (
    SELECT coalesce(b.VendorNumber, 1) AS VendorNumber, coalesce(b.VendorName, '1') AS VendorName,
           coalesce(b.Brand, 1) AS Brand, coalesce(b.PurchasePrice, 1) AS PurchasePrice,
           coalesce(b.ActualPrice, 1) AS ActualPrice, coalesce(b.Volume, '1') AS Volume,
           coalesce(b.TotalPurchasedQuantity, 1) AS TotalPurchasedQuantity,
           coalesce(b.TotalPurchasedDollars, 1) AS TotalPurchasedDollars,
           coalesce(s.TotalSalesQuantity, 1) AS TotalSalesQuantity,
           coalesce(s.TotalSalesDollars, 1) AS TotalSalesDollars,
           coalesce(s.TotalSalesPrice, 1) AS TotalSalesPrice,
           coalesce(s.TotalExciseTax, 1) AS TotalExciseTax,
           coalesce(f.FreightCost, 1) AS FreightCost
    FROM bought b
    LEFT JOIN sold s ON b.VendorNumber = s.VendorNo AND b.Brand = s.Brand
    LEFT JOIN freight f ON b.VendorNumber = f.VendorNumber
)
SELECT VendorNumber, VendorName, Brand, PurchasePrice, ActualPrice, Volume, TotalPurchasedQuantity,
       TotalPurchasedDollars, TotalSalesQuantity, TotalSalesDollars, TotalSalesPrice, TotalExciseTax,
       FreightCost, CAST(TotalSalesDollars - TotalPurchasedDollars AS DECIMAL(18,4)) AS GrossProfit,
       CASE WHEN TotalSalesDollars = 0 THEN NULL
            ELSE CAST(TotalSalesDollars - TotalPurchasedDollars AS DOUBLE) / CAST(TotalSalesDollars AS DOUBLE) END
           AS ProfitMargin,
       CASE WHEN TotalPurchasedQuantity = 0 THEN NULL
            ELSE CAST(TotalSalesQuantity AS DOUBLE) / CAST(TotalPurchasedQuantity AS DOUBLE) END AS StockTurnOver
FROM filled"""
