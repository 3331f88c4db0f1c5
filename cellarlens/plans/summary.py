"""The vendor-by-product sales summary.

Aggregate first, then join: purchases, sales and freight are each reduced to their
own grain by a partial (map-side) plus final aggregate, so raw fact rows never cross
a join and a hot vendor or product cannot skew one: it leaves the map side as one
partial row per partition.  The joins then run between aggregated tables whose size
follows the number of products, not of lines; adaptive execution turns any side
that proves small at run time into a broadcast.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cellarlens.functions import round_half_even, safe_ratio, strip_text
from cellarlens.functions.numeric import cast_volume
from cellarlens.schemas import CENTS, PURCHASE_GRAIN, SALES_SUM_COLUMNS, SUMMARY_SCHEMA

log = logging.getLogger(__name__)


def priced_purchases(purchases: DataFrame) -> DataFrame:
    """Purchase lines with a positive price (free, unpriced and negative ones drop)."""
    return purchases.where(F.col("PurchasePrice") > 0)


def purchase_totals(purchases: DataFrame) -> DataFrame:
    """Quantity and dollars per exact purchase grain (NULL keys group together)."""
    return (priced_purchases(purchases)
            .groupBy(*PURCHASE_GRAIN)
            .agg(F.sum("Quantity").alias("TotalPurchasedQuantity"),
                 F.round(F.sum("Dollars"), 2).alias("TotalPurchasedDollars")))


def sales_totals(store_sales: DataFrame, rounded: bool = True) -> DataFrame:
    """Four sales sums per vendor and product, keyed as VendorNumber / Brand."""
    def money(name: str) -> Column:
        total = F.sum(name)
        return F.round(total, 2) if rounded else total

    return (store_sales
            .groupBy(F.col("VendorNo").alias("VendorNumber"), "Brand")
            .agg(F.sum("SalesQuantity").alias("TotalSalesQuantity"),
                 money("SalesDollars").alias("TotalSalesDollars"),
                 money("SalesPrice").alias("TotalSalesPrice"),
                 money("ExciseTax").alias("TotalExciseTax")))


def freight_totals(vendor_invoice: DataFrame, rounded: bool = True) -> DataFrame:
    """Each vendor's whole freight bill (one row per vendor)."""
    total = F.sum("Freight")
    return (vendor_invoice.groupBy("VendorNumber")
            .agg((F.round(total, 2) if rounded else total).alias("FreightCost")))


def list_prices(purchase_prices: DataFrame) -> DataFrame:
    """List price and volume per price-list row, keyed on Brand alone."""
    return purchase_prices.select("Brand", F.col("Price").alias("ActualPrice"), "Volume")


def summary_from_totals(purchase_sums: DataFrame, prices: DataFrame,
                        sales_sums: DataFrame, freight_sums: DataFrame) -> DataFrame:
    """Join the aggregated parts; every purchase group is kept (left joins).

    A brand listed n times gives n rows; sales without a purchase group vanish.
    """
    return (purchase_sums
            .join(prices, "Brand", "left")
            .join(sales_sums, ["VendorNumber", "Brand"], "left")
            .join(freight_sums, "VendorNumber", "left")
            .select("VendorNumber", "VendorName", "Brand", "Description", "PurchasePrice",
                    "ActualPrice", "Volume", "TotalPurchasedQuantity", "TotalPurchasedDollars",
                    *SALES_SUM_COLUMNS, "FreightCost"))


def summary_raw(purchases: DataFrame, purchase_prices: DataFrame,
                store_sales: DataFrame, vendor_invoice: DataFrame) -> DataFrame:
    """The joined summary before any cleaning: 14 columns, gaps still NULL."""
    return summary_from_totals(purchase_totals(purchases), list_prices(purchase_prices),
                               sales_totals(store_sales), freight_totals(vendor_invoice))


def summary_clean(raw: DataFrame) -> DataFrame:
    """Strip names, fill gaps, type the columns and derive the measures.

    Names are stripped after grouping, so padded spellings of one vendor stay separate
    rows here and merge only in reports that group by name.  Margin is not rounded;
    turnover and its twin are rounded half-even to two places.
    """
    zero = F.lit(0)
    sold = F.coalesce("TotalSalesQuantity", zero.cast("bigint"))
    sales_dollars = F.coalesce(F.col("TotalSalesDollars").cast(CENTS), zero.cast(CENTS))
    purchased_dollars = F.col("TotalPurchasedDollars").cast(CENTS)
    profit = (sales_dollars - purchased_dollars).cast(CENTS)
    turnover = round_half_even(safe_ratio(sold, "TotalPurchasedQuantity"))
    cleaned = raw.select(
        F.col("VendorNumber"),
        strip_text("VendorName").alias("VendorName"),
        F.col("Brand"),
        strip_text("Description").alias("Description"),
        F.col("PurchasePrice").cast(CENTS).alias("PurchasePrice"),
        F.col("ActualPrice").cast(CENTS).alias("ActualPrice"),
        F.coalesce(cast_volume("Volume"), F.lit(1.0)).alias("Volume"),
        F.col("TotalPurchasedQuantity"),
        purchased_dollars.alias("TotalPurchasedDollars"),
        sold.alias("TotalSalesQuantity"),
        sales_dollars.alias("TotalSalesDollars"),
        F.coalesce(F.col("TotalSalesPrice").cast(CENTS), zero.cast(CENTS)).alias("TotalSalesPrice"),
        F.coalesce(F.col("TotalExciseTax").cast(CENTS), zero.cast(CENTS)).alias("TotalExciseTax"),
        F.coalesce(F.col("FreightCost").cast(CENTS), zero.cast(CENTS)).alias("FreightCost"),
        profit.alias("GrossProfit"),
        safe_ratio(profit, sales_dollars).alias("ProfitMargin"),
        turnover.alias("StockTurnOver"),
        turnover.alias("SalesToPurchaseRatio"),
    )
    return cleaned.select([F.col(f.name).cast(f.dataType) for f in SUMMARY_SCHEMA.fields])


def vendor_sales_summary(purchases: DataFrame, purchase_prices: DataFrame,
                         store_sales: DataFrame, vendor_invoice: DataFrame) -> DataFrame:
    """The 18-column vendor sales summary, as one lazy plan."""
    return summary_clean(summary_raw(purchases, purchase_prices, store_sales, vendor_invoice))


def summary_from_tables(tables: dict[str, DataFrame]) -> DataFrame:
    return vendor_sales_summary(tables["purchases"], tables["purchase_prices"],
                                tables["store_sales"], tables["vendor_invoice"])


def profitable_rows(summary: DataFrame) -> DataFrame:
    """Rows with positive profit, margin and sold quantity: the input of every report."""
    return summary.where((F.col("GrossProfit") > 0) & (F.col("ProfitMargin") > 0)
                         & (F.col("TotalSalesQuantity") > 0))


def is_profitable() -> Column:
    return ((F.col("GrossProfit") > 0) & (F.col("ProfitMargin") > 0)
            & (F.col("TotalSalesQuantity") > 0))


@dataclass
class SummaryRun:
    """What a stored summary run reports: rows written and the sales gaps filled."""

    location: str
    rows: int
    sales_nulls: dict[str, int]


def store_vendor_sales_summary(tables: dict[str, DataFrame], location: str) -> SummaryRun:
    """Build the summary and replace the table at ``location`` with it.

    The row count and the NULL counts of the four sales sums before filling are
    observed in the same pass as the write, so reporting costs no extra job.  Errors
    propagate: a failed run raises instead of logging and carrying on.
    """
    raw = summary_raw(tables["purchases"], tables["purchase_prices"],
                      tables["store_sales"], tables["vendor_invoice"])
    observation = Observation("vendor_sales_summary")
    observed = raw.observe(observation, F.count(F.lit(1)).alias("rows"),
                           *[F.count_if(F.col(c).isNull()).alias(c) for c in SALES_SUM_COLUMNS])
    summary_clean(observed).write.mode("overwrite").parquet(location)
    metrics = observation.get
    run = SummaryRun(location=location, rows=int(metrics["rows"]),
                     sales_nulls={c: int(metrics[c]) for c in SALES_SUM_COLUMNS})
    for column, nulls in run.sales_nulls.items():
        if nulls:
            log.warning("%s: %d NULL values filled with 0", column, nulls)
    log.info("vendor_sales_summary: %d rows written to %s", run.rows, location)
    return run
