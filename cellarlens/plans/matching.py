"""Purchase orders matched with the invoices that vendors sent for them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarlens.schemas import WIDE_MONEY

ORDER = ["VendorNumber", "PONumber"]


def invoice_purchase_match(purchases: DataFrame, invoices: DataFrame) -> DataFrame:
    """Every order's purchased and invoiced totals, and whether they agree.

    ``status`` is ``match``, ``differs``, ``no_invoice`` or ``no_purchase``.  Of an order's
    invoices the one loaded last counts, as a re-sent invoice replaces the earlier one.
    ``repeats`` counts purchase lines that are exact repeats, which often explain a difference.

    Equal lines are counted first, so that a large order leaves that step as its distinct
    lines.  Each side is one row per order before the two meet.
    """
    distinct = purchases.groupBy(*purchases.columns).agg(F.count("*").alias("times_"))
    times = F.col("times_")
    bought = distinct.groupBy(*ORDER).agg(F.struct(
        F.sum(F.col("Quantity") * times).alias("quantity"),
        F.sum(F.col("Dollars") * times.cast("decimal(19,0)")).cast(WIDE_MONEY).alias("dollars"),
        (F.sum(times) - F.count("*")).alias("repeats")).alias("bought"))
    billed = invoices.groupBy(*ORDER).agg(F.max(F.struct("LoadedAt", "Dollars", "Quantity")).alias("billed"))
    both = (bought.unionByName(billed, allowMissingColumns=True).groupBy(*ORDER)
            .agg(F.any_value("bought", F.lit(True)).alias("bought"), F.any_value("billed", F.lit(True)).alias("billed")))
    agree = (F.col("bought.quantity") == F.col("billed.Quantity")) & (F.col("bought.dollars") == F.col("billed.Dollars"))
    status = (F.when(F.col("billed").isNull(), "no_invoice").when(F.col("bought").isNull(), "no_purchase")
              .when(agree, "match").otherwise("differs"))
    return both.select(
        *ORDER, F.col("bought.quantity").alias("PurchasedQuantity"), F.col("billed.Quantity").alias("InvoicedQuantity"),
        F.col("bought.dollars").alias("PurchasedDollars"), F.col("billed.Dollars").alias("InvoicedDollars"),
        F.coalesce("bought.repeats", F.lit(0)).alias("repeats"), status.alias("status"))


INVOICE_PURCHASE_MATCH_SQL = """
WITH p AS (
    SELECT VendorNumber, PONumber, sum(Quantity)::BIGINT AS q, sum(Dollars)::DECIMAL(28,4) AS d, count(*) AS n
    FROM purchases GROUP BY ALL
), u AS (SELECT VendorNumber, PONumber, count(*) AS n FROM (SELECT DISTINCT * FROM purchases) GROUP BY ALL),
i AS (
    SELECT VendorNumber, PONumber, Quantity, Dollars, true AS here FROM vendor_invoice
    QUALIFY row_number() OVER (PARTITION BY VendorNumber, PONumber ORDER BY LoadedAt DESC, Dollars DESC, Quantity DESC) = 1)
SELECT VendorNumber, PONumber, p.q AS PurchasedQuantity, i.Quantity AS InvoicedQuantity, p.d AS PurchasedDollars,
       i.Dollars AS InvoicedDollars, coalesce(p.n - u.n, 0) AS repeats,
       CASE WHEN i.here IS NULL THEN 'no_invoice' WHEN p.n IS NULL THEN 'no_purchase'
            WHEN p.q = i.Quantity AND p.d = i.Dollars THEN 'match' ELSE 'differs' END AS status
FROM p LEFT JOIN u USING (VendorNumber, PONumber) FULL JOIN i USING (VendorNumber, PONumber)"""
