"""Data audits of the loaded tables: counts, repeats, key checks, suspicious lines,
sales the summary cannot see, one vendor's trail, and approximate line quantiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarlens.operators.keys import key_violations, repeat_counts
from cellarlens.operators.quantiles import sketched_quantile, value_sketches
from cellarlens.plans.summary import priced_purchases
from cellarlens.schemas import WIDE_CENTS, WIDE_MONEY

HOT_VENDOR = 90017


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table (repeats counted), one global count per table."""
    return _union([df.agg(F.count(F.lit(1)).alias("rows"))
                   .select(F.lit(name.lower()).alias("table_name"), "rows")
                   for name, df in tables.items()])


def repeated_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([repeat_counts(df, name.lower()) for name, df in tables.items()])


def freight_by_vendor(vendor_invoice: DataFrame) -> DataFrame:
    """Each vendor's freight bill (half-up to cents) and its number of invoice rows."""
    return vendor_invoice.groupBy("VendorNumber").agg(
        F.round(F.sum("Freight"), 2).cast(WIDE_CENTS).alias("FreightCost"),
        F.count(F.lit(1)).alias("invoices"))


def purchase_line_audit(purchases: DataFrame) -> DataFrame:
    """Per vendor, lines the summary leaves out or that look wrong (a line may count
    under several reasons)."""
    price, qty, dollars = F.col("PurchasePrice"), F.col("Quantity"), F.col("Dollars")
    mismatch = (price.isNotNull() & qty.isNotNull() & dollars.isNotNull()
                & (F.abs(dollars - price * qty) > F.lit(0.005)))
    return purchases.groupBy("VendorNumber").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(price.isNull()).alias("unpriced"),
        F.count_if(price == 0).alias("free"),
        F.count_if((price < 0) | (qty < 0)).alias("negative"),
        F.count_if(qty.isNull()).alias("no_quantity"),
        F.count_if(mismatch).alias("mismatch"),
        F.count_if(price.isNull() | (price <= 0)).alias("dropped"))


def sales_without_purchases(purchases: DataFrame, store_sales: DataFrame) -> DataFrame:
    """Vendor-product pairs sold but never bought at a positive price.

    Both sides are reduced to one row per pair before the anti join, so the join
    moves pairs, not lines.
    """
    sold = (store_sales.where(F.col("VendorNo").isNotNull() & F.col("Brand").isNotNull())
            .groupBy("VendorNo", "Brand")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("SalesQuantity").alias("SalesQuantity"),
                 F.sum("SalesDollars").cast(WIDE_MONEY).alias("SalesDollars")))
    bought = (priced_purchases(purchases).select(F.col("VendorNumber").alias("VendorNo"), "Brand")
              .distinct())
    return sold.join(bought, ["VendorNo", "Brand"], "left_anti")


VENDOR_KEYS = {"purchases": "VendorNumber", "purchase_prices": "VendorNumber",
               "vendor_invoice": "VendorNumber", "store_sales": "VendorNo"}


def vendor_slice(tables: dict[str, DataFrame], vendor: int = HOT_VENDOR) -> dict[str, DataFrame]:
    """One vendor's rows of each table; the filter is pushed into each Parquet scan."""
    return {name: tables[name].where(F.col(key) == vendor) for name, key in VENDOR_KEYS.items()}


def vendor_trace(tables: dict[str, DataFrame], vendor: int = HOT_VENDOR) -> DataFrame:
    """One vendor's rows and totals in each of the four tables (filters reach the scan)."""
    mine = vendor_slice(tables, vendor)

    def trail(name, df, key, qty, dollars, freight):
        return mine[name].agg(
            F.count(F.lit(1)).alias("rows"),
            (F.sum(qty) if qty else F.lit(None)).cast("bigint").alias("quantity"),
            (F.sum(dollars) if dollars else F.lit(None)).cast(WIDE_MONEY).alias("dollars"),
            (F.sum(freight) if freight else F.lit(None)).cast(WIDE_MONEY).alias("freight"),
        ).select(F.lit(name).alias("table_name"), "rows", "quantity", "dollars", "freight")

    return _union([
        trail("purchases", tables["purchases"], "VendorNumber", "Quantity", "Dollars", None),
        trail("purchase_prices", tables["purchase_prices"], "VendorNumber", None, None, None),
        trail("vendor_invoice", tables["vendor_invoice"], "VendorNumber", "Quantity", "Dollars",
              "Freight"),
        trail("store_sales", tables["store_sales"], "VendorNo", "SalesQuantity", "SalesDollars",
              None),
    ])


def vendor_price_breakdown(purchases: DataFrame, vendor: int = HOT_VENDOR) -> DataFrame:
    """One vendor's purchased quantity and dollars per product and price tier."""
    return (purchases.where(F.col("VendorNumber") == vendor)
            .groupBy("Brand", "PurchasePrice")
            .agg(F.sum("Quantity").alias("Quantity"),
                 F.sum("Dollars").cast(WIDE_MONEY).alias("Dollars")))


def key_checks(purchase_prices: DataFrame, vendor_invoice: DataFrame,
               summary: DataFrame) -> DataFrame:
    """Assumed keys that the data breaks: repeated or partly NULL key values."""
    return _union([
        key_violations(purchase_prices, ["Brand"], "purchase_prices:Brand"),
        key_violations(purchase_prices, ["VendorNumber", "Brand"],
                       "purchase_prices:VendorNumber,Brand"),
        key_violations(vendor_invoice, ["VendorNumber", "PONumber"],
                       "vendor_invoice:VendorNumber,PONumber"),
        key_violations(summary, ["VendorNumber", "Brand"],
                       "vendor_sales_summary:VendorNumber,Brand"),
    ])


LINE_MEASURES = (
    ("purchases", "PurchasePrice"), ("purchases", "Quantity"), ("purchases", "Dollars"),
    ("store_sales", "SalesQuantity"), ("store_sales", "SalesDollars"),
    ("store_sales", "SalesPrice"),
)


def approx_line_quantiles(purchases: DataFrame, store_sales: DataFrame,
                          probs=(0.25, 0.5, 0.75), accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of raw line measures (rank error of a few in ``accuracy``).

    One pass per table with a bounded sketch per measure, meant for fact tables far
    too large for exact ranks.
    """
    frames = {"purchases": purchases, "store_sales": store_sales}
    parts = []
    for table in ("purchases", "store_sales"):
        measures = [c for t, c in LINE_MEASURES if t == table]
        sketches = value_sketches(frames[table].select(*[F.col(c).cast("double").alias(c) for c in measures]),
                                  measures, accuracy=accuracy)
        cells = [F.struct(F.lit(f"{table}.{c}").alias("measure"), F.lit(float(p)).alias("p"),
                          sketched_quantile(c, p).alias("value"), F.col(f"{c}__n").alias("n"))
                 for c in measures for p in probs]
        parts.append(sketches.select(F.inline(F.array(*cells))))
    return _union(parts)


def vendor_freight_share(purchases: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per vendor: purchase dollars at a positive price, freight billed and its share in percent.

    Both sides are summed per vendor before they meet; a vendor on one side only has 0
    on the other, and the share is NULL without purchase dollars.
    """
    bought = (purchases.where(F.col("PurchasePrice") > 0).groupBy("VendorNumber")
              .agg(F.sum("Dollars").alias("_dollars")))
    billed = invoices.groupBy("VendorNumber").agg(F.sum("Freight").alias("_freight"))

    def cents(total: str) -> Column:
        return F.coalesce(F.round(total, 2), F.lit(0)).cast("decimal(28,2)")

    dollars, freight = F.col("TotalPurchasedDollars"), F.col("FreightCost")
    return (bought.join(billed, "VendorNumber", "full")
            .select("VendorNumber", cents("_dollars").alias("TotalPurchasedDollars"),
                    cents("_freight").alias("FreightCost"))
            .withColumn("FreightShare", F.try_divide(100 * freight.cast("double"), dollars.cast("double"))))
