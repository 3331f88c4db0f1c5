"""DuckDB SQL stating the expected result of the table audits, used by tests."""

from __future__ import annotations

from cellarlens.plans.summary_sql import SUMMARY_CTES
from cellarlens.schemas import INPUT_TABLES

TABLE_ROW_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in INPUT_TABLES)

REPEATED_ROW_COUNTS = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeats FROM {t}"""
    for t in INPUT_TABLES)

FREIGHT_BY_VENDOR = """SELECT VendorNumber, CAST(round(sum(Freight), 2) AS DECIMAL(28,2)) AS FreightCost,
       count(*) AS invoices
FROM vendor_invoice GROUP BY VendorNumber"""

PURCHASE_LINE_AUDIT = """SELECT VendorNumber, count(*) AS lines,
       count(*) FILTER (WHERE PurchasePrice IS NULL) AS unpriced,
       count(*) FILTER (WHERE PurchasePrice = 0) AS free,
       count(*) FILTER (WHERE PurchasePrice < 0 OR Quantity < 0) AS negative,
       count(*) FILTER (WHERE Quantity IS NULL) AS no_quantity,
       count(*) FILTER (WHERE PurchasePrice IS NOT NULL AND Quantity IS NOT NULL AND Dollars IS NOT NULL
                        AND abs(Dollars - PurchasePrice * Quantity) > 0.005) AS mismatch,
       count(*) FILTER (WHERE PurchasePrice IS NULL OR PurchasePrice <= 0) AS dropped
FROM purchases GROUP BY VendorNumber"""

SALES_WITHOUT_PURCHASES = """SELECT s.VendorNo, s.Brand, count(*) AS lines,
       CAST(sum(s.SalesQuantity) AS BIGINT) AS SalesQuantity,
       CAST(sum(s.SalesDollars) AS DECIMAL(28,4)) AS SalesDollars
FROM store_sales s
WHERE s.VendorNo IS NOT NULL AND s.Brand IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM purchases p WHERE p.VendorNumber = s.VendorNo AND p.Brand = s.Brand
                  AND p.PurchasePrice > 0)
GROUP BY s.VendorNo, s.Brand"""

VENDOR_TRACE = """SELECT 'purchases' AS table_name, count(*) AS rows, CAST(sum(Quantity) AS BIGINT) AS quantity,
       CAST(sum(Dollars) AS DECIMAL(28,4)) AS dollars, CAST(NULL AS DECIMAL(28,4)) AS freight
FROM purchases WHERE VendorNumber = 90017
UNION ALL
SELECT 'purchase_prices', count(*), NULL, NULL, NULL FROM purchase_prices WHERE VendorNumber = 90017
UNION ALL
SELECT 'vendor_invoice', count(*), CAST(sum(Quantity) AS BIGINT), CAST(sum(Dollars) AS DECIMAL(28,4)),
       CAST(sum(Freight) AS DECIMAL(28,4))
FROM vendor_invoice WHERE VendorNumber = 90017
UNION ALL
SELECT 'store_sales', count(*), CAST(sum(SalesQuantity) AS BIGINT), CAST(sum(SalesDollars) AS DECIMAL(28,4)),
       NULL
FROM store_sales WHERE VendorNo = 90017"""

VENDOR_PRICE_BREAKDOWN = """SELECT Brand, PurchasePrice, CAST(sum(Quantity) AS BIGINT) AS Quantity,
       CAST(sum(Dollars) AS DECIMAL(28,4)) AS Dollars
FROM purchases WHERE VendorNumber = 90017 GROUP BY Brand, PurchasePrice"""

KEY_VIOLATIONS = f"""WITH {SUMMARY_CTES}
SELECT 'purchase_prices:Brand' AS check_name, Brand AS key1, CAST(NULL AS BIGINT) AS key2, count(*) AS rows
FROM purchase_prices GROUP BY Brand HAVING count(*) > 1 OR Brand IS NULL
UNION ALL
SELECT 'purchase_prices:VendorNumber,Brand', VendorNumber, Brand, count(*)
FROM purchase_prices GROUP BY VendorNumber, Brand
HAVING count(*) > 1 OR VendorNumber IS NULL OR Brand IS NULL
UNION ALL
SELECT 'vendor_invoice:VendorNumber,PONumber', VendorNumber, PONumber, count(*)
FROM vendor_invoice GROUP BY VendorNumber, PONumber
HAVING count(*) > 1 OR VendorNumber IS NULL OR PONumber IS NULL
UNION ALL
SELECT 'vendor_sales_summary:VendorNumber,Brand', VendorNumber, Brand, count(*)
FROM summary GROUP BY VendorNumber, Brand
HAVING count(*) > 1 OR VendorNumber IS NULL OR Brand IS NULL"""

_BLANK = r"length(regexp_replace(line, '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g')) = 0"

CSV_FILE_ROW_COUNTS = f"""WITH h AS (SELECT file_name, min(line_no) AS header_no FROM inbound_csv GROUP BY file_name)
SELECT i.file_name, count(*) FILTER (WHERE i.line_no <> h.header_no AND NOT ({_BLANK})) AS rows
FROM inbound_csv i JOIN h ON i.file_name = h.file_name GROUP BY i.file_name"""

VENDOR_FREIGHT_SHARE = """
WITH p AS (SELECT VendorNumber, sum(Dollars) AS n FROM purchases WHERE PurchasePrice > 0 GROUP BY ALL),
f AS (SELECT VendorNumber, sum(Freight) AS n FROM vendor_invoice GROUP BY ALL),
t AS (SELECT VendorNumber, coalesce(round(p.n, 2), 0)::DECIMAL(28,2) AS TotalPurchasedDollars,
             coalesce(round(f.n, 2), 0)::DECIMAL(28,2) AS FreightCost
      FROM p FULL JOIN f USING (VendorNumber))
SELECT *, CASE WHEN TotalPurchasedDollars <> 0
               THEN 100 * FreightCost::DOUBLE / TotalPurchasedDollars::DOUBLE END AS FreightShare
FROM t
"""
