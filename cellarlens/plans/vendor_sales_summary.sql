-- Vendor sales summary, for DuckDB over views purchases, purchase_prices,
-- store_sales and vendor_invoice.  Aggregate first, then left-join.
WITH freight AS (
    SELECT VendorNumber, round(sum(Freight), 2) AS FreightCost
    FROM vendor_invoice GROUP BY VendorNumber
), bought AS (
    SELECT VendorNumber, VendorName, Brand, Description, PurchasePrice,
           CAST(sum(Quantity) AS BIGINT) AS TotalPurchasedQuantity,
           round(sum(Dollars), 2) AS TotalPurchasedDollars
    FROM purchases WHERE PurchasePrice > 0
    GROUP BY VendorNumber, VendorName, Brand, Description, PurchasePrice
), sold AS (
    SELECT VendorNo, Brand,
           CAST(sum(SalesQuantity) AS BIGINT) AS TotalSalesQuantity,
           round(sum(SalesDollars), 2) AS TotalSalesDollars,
           round(sum(SalesPrice), 2) AS TotalSalesPrice,
           round(sum(ExciseTax), 2) AS TotalExciseTax
    FROM store_sales GROUP BY VendorNo, Brand
), joined AS (
    SELECT b.VendorNumber,
           regexp_replace(b.VendorName, '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g') AS VendorName,
           b.Brand,
           regexp_replace(b.Description, '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g') AS Description,
           CAST(b.PurchasePrice AS DECIMAL(18,2)) AS PurchasePrice,
           CAST(p.Price AS DECIMAL(18,2)) AS ActualPrice,
           coalesce(CAST(p.Volume AS DOUBLE), 1.0) AS Volume,
           b.TotalPurchasedQuantity,
           CAST(b.TotalPurchasedDollars AS DECIMAL(18,2)) AS TotalPurchasedDollars,
           coalesce(s.TotalSalesQuantity, 0) AS TotalSalesQuantity,
           CAST(coalesce(s.TotalSalesDollars, 0) AS DECIMAL(18,2)) AS TotalSalesDollars,
           CAST(coalesce(s.TotalSalesPrice, 0) AS DECIMAL(18,2)) AS TotalSalesPrice,
           CAST(coalesce(s.TotalExciseTax, 0) AS DECIMAL(18,2)) AS TotalExciseTax,
           CAST(coalesce(f.FreightCost, 0) AS DECIMAL(18,2)) AS FreightCost
    FROM bought b
    LEFT JOIN purchase_prices p ON b.Brand = p.Brand
    LEFT JOIN sold s ON b.VendorNumber = s.VendorNo AND b.Brand = s.Brand
    LEFT JOIN freight f ON b.VendorNumber = f.VendorNumber
)
SELECT VendorNumber, VendorName, Brand, Description, PurchasePrice, ActualPrice, Volume,
       TotalPurchasedQuantity, TotalPurchasedDollars, TotalSalesQuantity, TotalSalesDollars,
       TotalSalesPrice, TotalExciseTax, FreightCost,
       CAST(TotalSalesDollars - TotalPurchasedDollars AS DECIMAL(18,2)) AS GrossProfit,
       CASE WHEN TotalSalesDollars = 0 THEN NULL
            ELSE CAST(TotalSalesDollars - TotalPurchasedDollars AS DOUBLE) / CAST(TotalSalesDollars AS DOUBLE) END
           AS ProfitMargin,
       CASE WHEN TotalPurchasedQuantity = 0 THEN NULL
            ELSE round_even(CAST(TotalSalesQuantity AS DOUBLE) / CAST(TotalPurchasedQuantity AS DOUBLE) * 100, 0) / 100 END
           AS StockTurnOver,
       CASE WHEN TotalPurchasedQuantity = 0 THEN NULL
            ELSE round_even(CAST(TotalSalesQuantity AS DOUBLE) / CAST(TotalPurchasedQuantity AS DOUBLE) * 100, 0) / 100 END
           AS SalesToPurchaseRatio
FROM joined
