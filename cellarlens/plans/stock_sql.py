"""DuckDB SQL stating the expected result of the stock questions, used by tests."""

from __future__ import annotations

_YEAR = "BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'"


def _snapshot(table: str) -> str:
    return f"""SELECT Store, Brand, CASE WHEN count(*) = count(OnHand) THEN sum(OnHand) END::BIGINT AS n, true AS here
    FROM {table} GROUP BY ALL"""


STOCK_RECONCILIATION = f"""
WITH b AS ({_snapshot("begin_inventory")}), e AS ({_snapshot("end_inventory")}),
i AS (SELECT Store, Brand, sum(Quantity) AS n FROM purchases WHERE ReceivingDate {_YEAR} GROUP BY ALL),
o AS (SELECT Store, Brand, sum(SalesQuantity) AS n FROM store_sales WHERE SalesDate {_YEAR} GROUP BY ALL),
pairs AS (SELECT Store, Brand FROM b UNION SELECT Store, Brand FROM e UNION SELECT Store, Brand FROM i
          UNION SELECT Store, Brand FROM o),
found AS (SELECT Store, Brand, CASE WHEN b.here THEN b.n ELSE 0 END AS BeginOnHand,
                 coalesce(i.n, 0)::BIGINT AS Received, coalesce(o.n, 0)::BIGINT AS Sold,
                 CASE WHEN e.here THEN e.n ELSE 0 END AS EndOnHand
          FROM pairs LEFT JOIN b USING (Store, Brand) LEFT JOIN e USING (Store, Brand)
               LEFT JOIN i USING (Store, Brand) LEFT JOIN o USING (Store, Brand))
SELECT Store, Brand, BeginOnHand, Received, Sold, BeginOnHand + Received - Sold AS ExpectedOnHand, EndOnHand,
       EndOnHand - (BeginOnHand + Received - Sold) AS Difference
FROM found"""

REORDER_PLAN = f"""
WITH e AS ({_snapshot("end_inventory")}),
o AS (SELECT Store, Brand, coalesce(sum(SalesQuantity), 0) AS n FROM store_sales WHERE SalesDate {_YEAR} GROUP BY ALL),
l AS (SELECT Brand, sum(ReceivingDate - PurchaseDate)::HUGEINT AS waited, count(*)::HUGEINT AS orders
      FROM purchases GROUP BY ALL),
found AS (SELECT Store, Brand, CASE WHEN e.here THEN e.n ELSE 0 END AS OnHand, coalesce(o.n, 0)::BIGINT AS UnitsSold,
                 waited, 366 * orders AS parts, waited / orders AS LeadDays
          FROM e FULL JOIN o USING (Store, Brand) LEFT JOIN l USING (Brand)),
short AS (SELECT *, greatest(UnitsSold, 0)::HUGEINT * waited AS needed, needed - OnHand * parts AS s FROM found)
SELECT Store, Brand, OnHand, UnitsSold, LeadDays, needed / parts AS ReorderPoint,
       CASE WHEN s > 0 THEN s // parts + (s % parts > 0)::INT WHEN s <= 0 THEN 0 END::BIGINT AS OrderUnits
FROM short"""

OUT_OF_STOCK_DAYS = f"""
WITH b AS ({_snapshot("begin_inventory")}),
m AS (SELECT Store, Brand, ReceivingDate AS day, coalesce(Quantity, 0) AS n FROM purchases WHERE ReceivingDate {_YEAR}
      UNION ALL SELECT Store, Brand, SalesDate, -coalesce(SalesQuantity, 0) FROM store_sales WHERE SalesDate {_YEAR}),
d AS (SELECT Store, Brand, day, sum(n) AS n FROM m GROUP BY ALL),
pairs AS (SELECT Store, Brand, b.here, b.n AS held, f.first
          FROM b FULL JOIN (SELECT Store, Brand, min(day) AS first FROM m GROUP BY ALL) f USING (Store, Brand)),
days AS (SELECT Store, Brand, here, held, unnest(generate_series(CASE WHEN here THEN DATE '2024-01-01' ELSE first END,
                DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS day FROM pairs),
levels AS (SELECT Store, Brand, day, here AND held IS NULL AS unknown, coalesce(held, 0)
                  + sum(coalesce(d.n, 0)) OVER (PARTITION BY Store, Brand ORDER BY day) <= 0 AS gone
           FROM days LEFT JOIN d USING (Store, Brand, day)),
runs AS (SELECT *, count(*) FILTER (NOT gone) OVER (PARTITION BY Store, Brand ORDER BY day) AS run FROM levels),
lengths AS (SELECT Store, Brand, count(*) AS n, count(*) FILTER (gone) AS gone, bool_or(unknown) AS unknown
            FROM runs GROUP BY Store, Brand, run)
SELECT Store, Brand, sum(n)::INT AS DaysCounted, CASE WHEN NOT coalesce(bool_or(unknown), false) THEN sum(gone) END::INT AS DaysOut,
       CASE WHEN NOT coalesce(bool_or(unknown), false) THEN max(gone) END::INT AS LongestOut
FROM lengths GROUP BY ALL"""

STOCK_AGEING = f"""
WITH e AS (SELECT * FROM ({_snapshot("end_inventory")}) WHERE n > 0),
r AS (SELECT Store, Brand, ReceivingDate, sum(Quantity) AS q, sum(Dollars)::DOUBLE AS dollars FROM purchases
      WHERE Quantity > 0 AND ReceivingDate <= DATE '2024-12-31' GROUP BY ALL),
newer AS (SELECT r.Store, r.Brand, r.ReceivingDate, r.q, r.dollars, coalesce(sum(later.q), 0) AS later
          FROM r LEFT JOIN r later ON later.Store = r.Store AND later.Brand = r.Brand
               AND later.ReceivingDate > r.ReceivingDate GROUP BY ALL),
given AS (SELECT Store, Brand, ReceivingDate, least(q, n - later)::BIGINT AS Units,
                 (DATE '2024-12-31' - ReceivingDate)::INT AS AgeDays, least(q, n - later) * dollars / q AS Cost
          FROM newer JOIN e USING (Store, Brand) WHERE n > later)
SELECT * FROM given UNION ALL
SELECT Store, Brand, NULL, (n - coalesce(q, 0))::BIGINT, NULL, NULL
FROM e LEFT JOIN (SELECT Store, Brand, sum(q) AS q FROM r GROUP BY ALL) USING (Store, Brand) WHERE n > coalesce(q, 0)"""
