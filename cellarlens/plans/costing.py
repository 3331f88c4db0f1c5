"""What goods cost: the goods sold each month, freight included, and in larger quantities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarlens.functions.numeric import exact_total
from cellarlens.schemas import WIDE_MONEY

_SUM = "decimal(38,4)"


def _priced(purchases: DataFrame) -> DataFrame:
    """Purchase lines with a positive price and quantity, and ``worth``, their product."""
    return (purchases.where((F.col("PurchasePrice") > 0) & (F.col("Quantity") > 0))
            .withColumn("worth", (F.col("PurchasePrice") * F.col("Quantity").cast("decimal(19,0)")).cast(_SUM)))


def monthly_cost_of_sales(purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """Gross profit per vendor, product and month, charging only the goods sold, first in first out.

    Lots lie end to end on a line of units, ordered by receiving date, then price, and a
    month's sales cover the stretch from the units sold before it to those sold up to its
    end.  Lots and month ends are merged in order on that line, so each month end sees the
    lot that it falls in; no range join pairs them up.  Both are summed per day and price
    or per month first: a product has as many rows as days with receipts, however many
    lines it has.

    Returns are netted and may turn a month's cost negative.  Units sold beyond all lots
    have no cost; such a month has NULL gross profit.
    """
    pair = ["VendorNo", "Brand"]
    lots = (_priced(purchases).groupBy(F.col("VendorNumber").alias("VendorNo"), "Brand", "ReceivingDate", "PurchasePrice")
            .agg(F.sum("Quantity").alias("units"), F.sum("worth").alias("worth")))
    earlier = (Window.partitionBy(*pair).orderBy("ReceivingDate", "PurchasePrice")
               .rowsBetween(Window.unboundedPreceding, -1))
    lots = lots.select(*pair, F.coalesce(F.sum("units").over(earlier), F.lit(0)).alias("at"), F.struct(
        F.coalesce(F.sum("units").over(earlier), F.lit(0)).alias("first"),
        F.coalesce(F.sum("worth").over(earlier), F.lit(0)).cast(_SUM).alias("cost_before"),
        "units", F.col("PurchasePrice").alias("price")).alias("lot"))
    months = (sales.groupBy(*pair, F.trunc("SalesDate", "month").alias("month"))
              .agg(F.coalesce(F.sum("SalesQuantity"), F.lit(0)).alias("UnitsSold"),
                   F.sum("SalesDollars").cast(WIDE_MONEY).alias("SalesDollars")))
    up_to = Window.partitionBy(*pair).orderBy("month")
    months = months.withColumn("sold", F.sum("UnitsSold").over(up_to.rowsBetween(Window.unboundedPreceding, 0)))
    merged = (lots.unionByName(months.withColumn("at", F.greatest("sold", F.lit(0))), allowMissingColumns=True)
              .withColumn("lot", F.last("lot", ignorenulls=True).over(
                  Window.partitionBy(*pair).orderBy("at", F.col("month").asc_nulls_first())
                  .rowsBetween(Window.unboundedPreceding, 0)))
              .where(F.col("month").isNotNull()))
    within = F.least(F.col("at") - F.col("lot.first"), F.col("lot.units"))
    cost = F.coalesce(F.col("lot.cost_before") + within.cast("decimal(19,0)") * F.col("lot.price"), F.lit(0)).cast(_SUM)
    beyond = F.col("at") - F.coalesce(F.col("lot.first") + within, F.lit(0))
    found = merged.withColumn("cost", cost).withColumn("beyond", beyond)

    def change(name: str) -> Column:
        return F.col(name) - F.lag(name, 1, 0).over(up_to)

    return (found.withColumn("CostOfSales", change("cost").cast(WIDE_MONEY)).withColumn("UncostedUnits", change("beyond"))
            .select(*pair, "month", "UnitsSold", "SalesDollars", "CostOfSales", "UncostedUnits",
                    F.when(F.col("UncostedUnits") == 0, F.col("SalesDollars") - F.col("CostOfSales"))
                    .cast(WIDE_MONEY).alias("GrossProfit")))


def landed_product_cost(purchases: DataFrame, invoices: DataFrame) -> DataFrame:
    """What a unit of each product costs with its share of the freight of the orders it came in.

    An order's freight is that of its last invoice that states one, shared over its lines
    by their worth.  Lines are summed per order and product before orders meet invoices.
    """
    order = ["VendorNumber", "PONumber"]
    lines = _priced(purchases).groupBy(*order, "Brand").agg(
        F.sum("Quantity").alias("units"), F.sum("worth").alias("worth"))
    freight = (invoices.where(F.col("Freight").isNotNull()).groupBy(*order)
               .agg(F.max(F.struct("LoadedAt", "Freight"))["Freight"].cast("double").alias("freight")))
    whole = F.sum("worth").over(Window.partitionBy(*order)).cast("double")
    shared = (lines.withColumn("part", F.col("worth").cast("double") / whole).join(freight, order, "left")
              .withColumn("share", F.coalesce(F.col("freight") * F.col("part"), F.lit(0.0))))
    goods, carried = F.col("GoodsDollars").cast("double"), F.col("FreightDollars")
    return (shared.groupBy("VendorNumber", "Brand")
            .agg(F.sum("units").alias("Units"), F.sum("worth").cast(WIDE_MONEY).alias("GoodsDollars"),
                 exact_total("share").alias("FreightDollars"),
                 F.sum(F.when(F.col("freight").isNull(), F.col("units")).otherwise(0)).alias("UnitsWithoutFreight"))
            .withColumn("LandedUnitCost", (goods + carried) / F.col("Units")))


def vendor_bulk_discounts(purchases: DataFrame) -> DataFrame:
    """By how many percent each vendor's unit prices change when the quantity doubles.

    A line is compared only with the other lines of its product, on logarithmic scales, so
    dear and cheap products don't mix.  The products' co-moments add up to the vendor's
    slope.  It is NULL where no product was bought in two quantities.
    """
    x, y = F.log(F.col("Quantity").cast("double")), F.log(F.col("PurchasePrice").cast("double"))
    products = (_priced(purchases).groupBy("VendorNumber", "Brand")
                .agg(F.count("*").alias("lines"), F.regr_sxy(y, x).alias("sxy"), F.regr_sxx(y, x).alias("sxx"),
                     (F.min("Quantity") < F.max("Quantity")).alias("varied")))
    slope = F.try_divide(F.sum(F.when(F.col("varied"), F.col("sxy"))), F.sum(F.when(F.col("varied"), F.col("sxx"))))
    return products.groupBy("VendorNumber").agg(
        F.count("*").alias("products"), F.sum("lines").alias("lines"),
        F.round(100 * (F.pow(F.lit(2.0), slope) - 1), 4).alias("PriceChange"))
