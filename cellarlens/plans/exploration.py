"""Earlier, exploratory forms of the summary, kept for comparison.

``summary_listed_only`` inner-joins the price list (unlisted brands drop) and fills
every gap with 1.  ``three_way_join_totals`` is the first draft, which joined raw
price-list, sales and invoice rows and so multiplied sums by the fan-out; it is
computed here without materialising that fan-out: each side is aggregated per key
and the sums are scaled by the other side's row count, which gives the same totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarlens.functions.numeric import safe_ratio
from cellarlens.plans.summary import freight_totals, priced_purchases, sales_totals
from cellarlens.schemas import MONEY, WIDE_CENTS

LISTED_ONLY_SCHEMA = T.StructType([
    T.StructField("VendorNumber", T.LongType()),
    T.StructField("VendorName", T.StringType()),
    T.StructField("Brand", T.LongType()),
    T.StructField("PurchasePrice", MONEY),
    T.StructField("ActualPrice", MONEY),
    T.StructField("Volume", T.StringType()),
    T.StructField("TotalPurchasedQuantity", T.LongType()),
    T.StructField("TotalPurchasedDollars", MONEY),
    T.StructField("TotalSalesQuantity", T.LongType()),
    T.StructField("TotalSalesDollars", MONEY),
    T.StructField("TotalSalesPrice", MONEY),
    T.StructField("TotalExciseTax", MONEY),
    T.StructField("FreightCost", MONEY),
    T.StructField("GrossProfit", MONEY),
    T.StructField("ProfitMargin", T.DoubleType()),
    T.StructField("StockTurnOver", T.DoubleType()),
])


def summary_listed_only(purchases: DataFrame, purchase_prices: DataFrame,
                        store_sales: DataFrame, vendor_invoice: DataFrame) -> DataFrame:
    """Listed brands only, names unstripped, every NULL filled with 1, no rounding."""
    keys = ["VendorNumber", "VendorName", "Brand", "PurchasePrice"]
    per_price = (priced_purchases(purchases).groupBy(*keys)
                 .agg(F.sum("Quantity").alias("_q"), F.sum("Dollars").alias("_d")))
    listed = per_price.join(
        purchase_prices.select("Brand", F.col("Price").alias("ActualPrice"), "Volume"),
        "Brand", "inner")
    bought = (listed.groupBy(*keys, "ActualPrice", "Volume")
              .agg(F.sum("_q").alias("TotalPurchasedQuantity"),
                   F.sum("_d").alias("TotalPurchasedDollars")))
    joined = (bought.join(sales_totals(store_sales, rounded=False), ["VendorNumber", "Brand"], "left")
              .join(freight_totals(vendor_invoice, rounded=False), "VendorNumber", "left"))
    filled = joined.select([
        F.coalesce(F.col(f.name), F.lit("1" if isinstance(f.dataType, T.StringType) else 1)
                   .cast(f.dataType)).alias(f.name)
        for f in joined.schema.fields])
    profit = F.col("TotalSalesDollars") - F.col("TotalPurchasedDollars")
    out = filled.select(
        "VendorNumber", "VendorName", "Brand", "PurchasePrice", "ActualPrice", "Volume",
        "TotalPurchasedQuantity", "TotalPurchasedDollars", "TotalSalesQuantity",
        "TotalSalesDollars", "TotalSalesPrice", "TotalExciseTax", "FreightCost",
        profit.alias("GrossProfit"),
        safe_ratio(profit, "TotalSalesDollars").alias("ProfitMargin"),
        safe_ratio("TotalSalesQuantity", "TotalPurchasedQuantity").alias("StockTurnOver"))
    return out.select([F.col(f.name).cast(f.dataType) for f in LISTED_ONLY_SCHEMA.fields])


def three_way_join_totals(purchase_prices: DataFrame, store_sales: DataFrame,
                          vendor_invoice: DataFrame) -> DataFrame:
    """Price-list rows inner-joined to their sales and to all their vendor's invoices,
    with the sums that fan-out produces (each sale counted once per invoice and each
    invoice once per sale), rounded half-up to cents."""
    sales = (store_sales.groupBy(F.col("VendorNo").alias("VendorNumber"), "Brand")
             .agg(F.count(F.lit(1)).alias("_sales_rows"),
                  F.sum("SalesQuantity").alias("_sq"), F.sum("SalesDollars").alias("_sd"),
                  F.sum("SalesPrice").alias("_sp"), F.sum("ExciseTax").alias("_st")))
    invoices = (vendor_invoice.groupBy("VendorNumber")
                .agg(F.count(F.lit(1)).alias("_invoice_rows"),
                     F.sum("Quantity").alias("_iq"), F.sum("Dollars").alias("_id"),
                     F.sum("Freight").alias("_if")))
    joined = (purchase_prices
              .select("VendorNumber", "VendorName", "Brand", "PurchasePrice", "Price")
              .join(sales, ["VendorNumber", "Brand"], "inner")
              .join(invoices, "VendorNumber", "inner"))
    n_sales, n_invoices = F.col("_sales_rows"), F.col("_invoice_rows")

    def cents(total):
        return F.round(F.sum(total), 2).cast(WIDE_CENTS)

    return (joined.groupBy("VendorNumber", "VendorName", "Brand", "PurchasePrice", "Price")
            .agg(F.sum(F.col("_iq") * n_sales).cast("bigint").alias("TotalPurchasedQuantity"),
                 cents(F.col("_id") * n_sales).alias("TotalPurchasedDollars"),
                 cents(F.col("_if") * n_sales).alias("TotalFreightCost"),
                 F.sum(F.col("_sq") * n_invoices).cast("bigint").alias("TotalSalesQuantity"),
                 cents(F.col("_sd") * n_invoices).alias("TotalSalesDollars"),
                 cents(F.col("_sp") * n_invoices).alias("TotalSalesPrice"),
                 cents(F.col("_st") * n_invoices).alias("TotalExciseTax"))
            .select("VendorNumber", "VendorName", "Brand", "PurchasePrice",
                    F.col("Price").alias("ActualPrice"), "TotalPurchasedQuantity",
                    "TotalPurchasedDollars", "TotalFreightCost", "TotalSalesQuantity",
                    "TotalSalesDollars", "TotalSalesPrice", "TotalExciseTax"))
