"""Stock per store and product: what is missing, what ran out, what to reorder and how old it is.

Snapshots, receipts and sales are signed movements of one ledger, summed together once per
store and product (and day), so a product with many sales leaves each task as one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PRODUCT = ["Store", "Brand"]
YEAR = ("2024-01-01", "2024-12-31")


def _within(day: str, period: tuple[str, str]) -> Column:
    return F.col(day).between(*(F.lit(end).cast("date") for end in period))


def _days(period: tuple[str, str]) -> Column:
    first, last = (F.lit(end).cast("date") for end in period)
    return F.date_diff(last, first) + 1


def _ledger(*parts: tuple[DataFrame, str, str, Column | None]) -> DataFrame:
    """One row per movement: ``kind``, ``units`` and ``day`` of each (table, kind, units column, day)."""
    return reduce(DataFrame.unionByName, (
        table.select(*PRODUCT, F.lit(kind).alias("kind"), F.col(units).cast("bigint").alias("units"),
                     (F.lit(None) if day is None else day).cast("date").alias("day"))
        for table, kind, units, day in parts))


def _units(kind: str) -> Column:
    """Net units of one kind; NULL units add nothing."""
    return F.sum(F.when(F.col("kind") == kind, F.coalesce("units", F.lit(0))).otherwise(0))


def _counted(kind: str) -> Column:
    """Net units of a snapshot; NULL where any of its rows wasn't counted."""
    return F.when(F.count_if((F.col("kind") == kind) & F.col("units").isNull()) == 0, _units(kind))


def stock_reconciliation(begin: DataFrame, end: DataFrame, purchases: DataFrame, sales: DataFrame,
                         period: tuple[str, str] = YEAR) -> DataFrame:
    """Opening stock plus receipts minus sales against the closing count, per store and product.

    A negative difference is missing stock, a positive one surplus.
    """
    ledger = _ledger((begin, "begin", "OnHand", None), (end, "end", "OnHand", None),
                     (purchases.where(_within("ReceivingDate", period)), "in", "Quantity", None),
                     (sales.where(_within("SalesDate", period)), "out", "SalesQuantity", None))
    return (ledger.groupBy(*PRODUCT)
            .agg(_counted("begin").alias("BeginOnHand"), _units("in").alias("Received"), _units("out").alias("Sold"),
                 _counted("end").alias("EndOnHand"))
            .withColumn("ExpectedOnHand", F.col("BeginOnHand") + F.col("Received") - F.col("Sold"))
            .select(*PRODUCT, "BeginOnHand", "Received", "Sold", "ExpectedOnHand", "EndOnHand",
                    (F.col("EndOnHand") - F.col("ExpectedOnHand")).alias("Difference")))


def reorder_plan(end: DataFrame, purchases: DataFrame, sales: DataFrame,
                 period: tuple[str, str] = YEAR) -> DataFrame:
    """What each store should order so that stock lasts until a delivery arrives.

    The reorder point is what a store sells in a product's mean lead time.  It is a fraction
    of whole numbers, and the order is rounded up by whole-number division, so a reorder
    point of exactly 3 with 2 on hand orders 1.
    """
    held = (_ledger((end, "end", "OnHand", None),
                    (sales.where(_within("SalesDate", period)), "out", "SalesQuantity", None))
            .groupBy(*PRODUCT).agg(_counted("end").alias("OnHand"), _units("out").alias("UnitsSold")))
    leads = purchases.groupBy("Brand").agg(
        F.sum(F.date_diff("ReceivingDate", "PurchaseDate").cast("bigint")).alias("waited"),
        F.count(F.date_diff("ReceivingDate", "PurchaseDate")).alias("orders"))

    def whole(column: str | Column) -> Column:
        return (F.col(column) if isinstance(column, str) else column).cast("decimal(18,0)")

    parts = whole(_days(period) * F.col("orders"))  # the reorder point's denominator
    needed = F.when(F.col("waited").isNotNull(), F.greatest("UnitsSold", F.lit(0)).cast("decimal(18,0)") * whole("waited"))
    short = needed - whole("OnHand") * parts
    return (held.join(leads, "Brand", "left")
            .withColumn("needed", needed).withColumn("parts", parts).withColumn("short", short)
            .select(*PRODUCT, "OnHand", "UnitsSold",
                    F.try_divide(F.col("waited").cast("double"), F.col("orders").cast("double")).alias("LeadDays"),
                    F.try_divide(F.col("needed").cast("double"), F.col("parts").cast("double")).alias("ReorderPoint"),
                    F.when(F.col("short") > 0, F.expr("(short + parts - 1) div parts"))
                    .when(F.col("short").isNotNull(), 0).cast("bigint").alias("OrderUnits")))


def out_of_stock_days(begin: DataFrame, purchases: DataFrame, sales: DataFrame,
                      period: tuple[str, str] = YEAR) -> DataFrame:
    """On how many days each store was out of each product, and the longest such stretch.

    Stock changes only on days with movements, so a product's year is a few levels that each
    last until the next change; days without movements need no rows.  Products outside the
    opening snapshot count from their first movement on.
    """
    first, last = (F.lit(end).cast("date") for end in period)
    ledger = _ledger((begin, "begin", "OnHand", first),
                     (purchases.where(_within("ReceivingDate", period)), "in", "Quantity", F.col("ReceivingDate")),
                     (sales.where(_within("SalesDate", period)), "out", "SalesQuantity", F.col("SalesDate")))
    daily = ledger.groupBy(*PRODUCT, "day").agg(
        (_units("begin") + _units("in") - _units("out")).alias("change"),
        (F.count_if((F.col("kind") == "begin") & F.col("units").isNull()) > 0).alias("uncounted"))
    by_day = Window.partitionBy(*PRODUCT).orderBy("day")
    levels = (daily.withColumn("out", F.sum("change").over(by_day) <= 0)
              .withColumn("days", F.date_diff(F.coalesce(F.lead("day").over(by_day), F.date_add(last, 1)), "day"))
              .withColumn("stretch", F.count_if(~F.col("out")).over(by_day)))
    stretches = levels.groupBy(*PRODUCT, "stretch").agg(
        F.sum("days").alias("days"), F.sum(F.when(F.col("out"), F.col("days")).otherwise(0)).alias("days_out"),
        F.bool_or("uncounted").alias("uncounted"))
    known = ~F.bool_or("uncounted")
    return stretches.groupBy(*PRODUCT).agg(
        F.sum("days").cast("int").alias("DaysCounted"),
        F.when(known, F.sum("days_out")).cast("int").alias("DaysOut"),
        F.when(known, F.max("days_out")).cast("int").alias("LongestOut"))


def stock_ageing(end: DataFrame, purchases: DataFrame, as_of: str = YEAR[1]) -> DataFrame:
    """The receipts that each store's closing stock came from, with its age and cost.

    Older units leave first, so stock is traced back from the latest receipt.  Receipts are
    summed per day first.  Units beyond all receipts form a row without date, age and cost.
    """
    held = (_ledger((end, "end", "OnHand", None)).groupBy(*PRODUCT).agg(_counted("end").alias("on_hand"))
            .where(F.col("on_hand") > 0))
    receipts = (purchases.where((F.col("Quantity") > 0) & (F.col("ReceivingDate") <= F.lit(as_of).cast("date")))
                .groupBy(*PRODUCT, "ReceivingDate")
                .agg(F.sum("Quantity").alias("received"), F.sum("Dollars").cast("double").alias("dollars")))
    latest = Window.partitionBy(*PRODUCT).orderBy(F.col("ReceivingDate").desc())
    newer = F.coalesce(F.sum("received").over(latest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    traced = (held.join(receipts, PRODUCT, "left").withColumn("left", F.col("on_hand") - newer)
              .withColumn("oldest", F.lead(F.lit(True)).over(latest).isNull()))
    units = F.least("left", F.coalesce("received", F.lit(0)))
    unknown = F.when(F.col("oldest"), F.col("left") - units)
    age = F.date_diff(F.lit(as_of).cast("date"), "ReceivingDate")
    rows = F.array(
        F.struct(F.col("ReceivingDate"), units.alias("Units"), age.alias("AgeDays"),
                 (units * F.col("dollars") / F.col("received")).alias("Cost")),
        F.struct(F.lit(None).cast("date").alias("ReceivingDate"), unknown.alias("Units"),
                 F.lit(None).cast("int").alias("AgeDays"), F.lit(None).cast("double").alias("Cost")))
    return traced.select(*PRODUCT, F.explode(rows).alias("row")).where("row.Units > 0").select(*PRODUCT, "row.*")
