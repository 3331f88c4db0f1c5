"""DuckDB SQL stating the expected result of the cost questions, used by tests."""

from __future__ import annotations

MONTHLY_COST_OF_SALES = """
WITH lots AS (
    SELECT VendorNumber, Brand, PurchasePrice AS price, Quantity AS q,
           sum(Quantity) OVER (PARTITION BY VendorNumber, Brand ORDER BY ReceivingDate, PurchasePrice, rowid
                               ROWS UNBOUNDED PRECEDING) - Quantity AS first
    FROM (SELECT *, row_number() OVER () AS rowid FROM purchases WHERE PurchasePrice > 0 AND Quantity > 0)
), bought AS (SELECT VendorNumber, Brand, sum(q) AS p FROM lots GROUP BY ALL),
months AS (
    SELECT VendorNo, Brand, date_trunc('month', SalesDate)::DATE AS month, sum(SalesQuantity)::BIGINT AS u,
           sum(SalesDollars) AS dollars FROM store_sales GROUP BY ALL
), ends AS (
    SELECT *, sum(u) OVER (PARTITION BY VendorNo, Brand ORDER BY month) AS c FROM months
), costed AS (
    SELECT e.VendorNo, e.Brand, e.month, e.u, e.dollars, e.c - e.u AS b, e.c,
           coalesce(sum(l.price * (greatest(0, least(e.c - l.first, l.q))
                                   - greatest(0, least(e.c - e.u - l.first, l.q)))), 0) AS cost
    FROM ends e LEFT JOIN lots l ON l.VendorNumber = e.VendorNo AND l.Brand = e.Brand GROUP BY ALL
), counted AS (
    SELECT c.*, (greatest(c - coalesce(p, 0), 0) - greatest(b - coalesce(p, 0), 0))::BIGINT AS uncosted
    FROM costed c LEFT JOIN bought ON VendorNumber = VendorNo AND bought.Brand = c.Brand)
SELECT VendorNo, Brand, month, u AS UnitsSold, dollars::DECIMAL(28,4) AS SalesDollars,
       cost::DECIMAL(28,4) AS CostOfSales, uncosted AS UncostedUnits,
       CASE WHEN uncosted = 0 THEN (dollars - cost)::DECIMAL(28,4) END AS GrossProfit
FROM counted"""

LANDED_PRODUCT_COST = """
WITH lines AS (
    SELECT VendorNumber, PONumber, Brand, Quantity, PurchasePrice * Quantity AS worth FROM purchases
    WHERE PurchasePrice > 0 AND Quantity > 0
), freight AS (
    SELECT VendorNumber, PONumber, Freight FROM vendor_invoice WHERE Freight IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY VendorNumber, PONumber ORDER BY LoadedAt DESC, Freight DESC) = 1
), shared AS (
    SELECT l.*, Freight, Freight::DOUBLE * worth::DOUBLE
           / sum(worth::DOUBLE) OVER (PARTITION BY l.VendorNumber, l.PONumber) AS share
    FROM lines l LEFT JOIN freight USING (VendorNumber, PONumber))
SELECT VendorNumber, Brand, sum(Quantity)::BIGINT AS Units, sum(worth)::DECIMAL(28,4) AS GoodsDollars,
       coalesce(sum(share), 0) AS FreightDollars,
       coalesce(sum(Quantity) FILTER (Freight IS NULL), 0)::BIGINT AS UnitsWithoutFreight,
       (sum(worth)::DOUBLE + coalesce(sum(share), 0)) / sum(Quantity) AS LandedUnitCost
FROM shared GROUP BY ALL"""

VENDOR_BULK_DISCOUNTS = """
WITH lines AS (
    SELECT VendorNumber, Brand, Quantity, ln(Quantity::DOUBLE) AS x, ln(PurchasePrice::DOUBLE) AS y FROM purchases
    WHERE PurchasePrice > 0 AND Quantity > 0
), apart AS (
    SELECT VendorNumber, Brand, x - avg(x) OVER w AS dx, y - avg(y) OVER w AS dy,
           min(Quantity) OVER w < max(Quantity) OVER w AS varied
    FROM lines WINDOW w AS (PARTITION BY VendorNumber, Brand))
SELECT VendorNumber, count(DISTINCT Brand) AS products, count(*) AS lines,
       CASE WHEN bool_or(varied) THEN round(100 * (pow(2, sum(dx * dy) FILTER (varied)
            / sum(dx * dx) FILTER (varied)) - 1), 4) END AS PriceChange
FROM apart GROUP BY VendorNumber"""
