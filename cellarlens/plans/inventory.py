"""Questions asked of the stock snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRODUCT = ["Store", "Brand"]


def _on_hand(snapshot: DataFrame, name: str) -> DataFrame:
    """Units per store and product; NULL where any of its rows wasn't counted."""
    uncounted = F.count_if(F.col("OnHand").isNull()) > 0
    return snapshot.groupBy(*PRODUCT).agg(
        F.when(~uncounted, F.sum("OnHand")).alias(name), F.lit(True).alias(f"_in_{name}"))


def inventory_turnover(begin: DataFrame, end: DataFrame, sales: DataFrame) -> DataFrame:
    """Units sold per unit held, for every store and product in either snapshot.

    Each table is summed per store and product before the joins, so no product's sales
    gather in one task.  A product missing from a snapshot had 0 on hand there; returns
    are negative sales.  Turnover is NULL unless the average stock is known and positive.
    """
    held = _on_hand(begin, "BeginOnHand").join(_on_hand(end, "EndOnHand"), PRODUCT, "full")
    sold = sales.groupBy(*PRODUCT).agg(F.sum("SalesQuantity").alias("UnitsSold"))
    counted = [F.when(F.col(f"_in_{name}"), F.col(name)).otherwise(F.lit(0)).cast("bigint").alias(name)
               for name in ("BeginOnHand", "EndOnHand")]
    average = (F.col("BeginOnHand") + F.col("EndOnHand")) / F.lit(2.0)
    return (held.select(*PRODUCT, *counted).join(sold, PRODUCT, "left")
            .select(*PRODUCT, "BeginOnHand", "EndOnHand", average.cast("double").alias("AverageOnHand"),
                    F.coalesce("UnitsSold", F.lit(0)).cast("bigint").alias("UnitsSold"))
            .withColumn("Turnover", F.when(F.col("AverageOnHand") > 0, F.col("UnitsSold") / F.col("AverageOnHand"))))


INVENTORY_TURNOVER_SQL = """
WITH b AS (SELECT Store, Brand, CASE WHEN count(*) = count(OnHand) THEN sum(OnHand) END AS n, true AS here
           FROM begin_inventory GROUP BY ALL),
e AS (SELECT Store, Brand, CASE WHEN count(*) = count(OnHand) THEN sum(OnHand) END AS n, true AS here
      FROM end_inventory GROUP BY ALL),
h AS (SELECT Store, Brand, CASE WHEN b.here THEN b.n ELSE 0 END::BIGINT AS BeginOnHand,
             CASE WHEN e.here THEN e.n ELSE 0 END::BIGINT AS EndOnHand
      FROM b FULL JOIN e USING (Store, Brand)),
s AS (SELECT Store, Brand, sum(SalesQuantity) AS n FROM store_sales GROUP BY ALL)
SELECT Store, Brand, BeginOnHand, EndOnHand, (BeginOnHand + EndOnHand) / 2.0::DOUBLE AS AverageOnHand,
       coalesce(s.n, 0)::BIGINT AS UnitsSold,
       CASE WHEN BeginOnHand + EndOnHand > 0
            THEN coalesce(s.n, 0)::DOUBLE / ((BeginOnHand + EndOnHand) / 2.0::DOUBLE) END AS Turnover
FROM h LEFT JOIN s USING (Store, Brand)
"""
