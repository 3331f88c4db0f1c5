"""Keep the vendor sales summary current as purchases, sales and invoices arrive.

The three fact streams are unioned into one stream of (kind, keys, amounts).  Each
micro-batch is reduced to unrounded partial sums at the summary's three grains and
merged into the running sums after the previous batch.  Sums of exact decimals
merge exactly, so the summary rebuilt from them (rounded, joined to the static
price list and cleaned) equals a full rebuild over all rows so far, whatever the
batch split; late rows simply add to their group's sums.

The running sums live in two slots: batch N reads slot (N - 1) mod 2 and writes
slot N mod 2.  A replayed batch N therefore re-reads the intact sums of batch N - 1
and replaces its own output instead of adding to it, and storage stays at two
copies however long the stream runs.  Each slot records the batch that wrote it,
and a batch that finds any other predecessor fails instead of merging wrong sums.

Each batch stores the summary as a new version (``cellarlens.sources.versions``), so a
reader sees the summary before or after a refresh, never a mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from cellarlens.plans.summary import list_prices, summary_clean, summary_from_totals
from cellarlens.schemas import MONEY, PURCHASE_GRAIN
from cellarlens.sources.versions import drop_oldest, write_version
from cellarlens.streaming.common import with_trigger

STATE_KEYS = ["kind", *PURCHASE_GRAIN]
AMOUNTS = ["Quantity", "Dollars", "SalesPrice", "ExciseTax", "Freight"]


def _facts(kind: str, df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    def pick(name, data_type):
        source = mapping.get(name)
        return (F.col(source) if source else F.lit(None)).cast(data_type).alias(name)

    return df.select(
        F.lit(kind).alias("kind"),
        pick("VendorNumber", "bigint"), pick("VendorName", "string"), pick("Brand", "bigint"),
        pick("Description", "string"), pick("PurchasePrice", MONEY),
        pick("Quantity", "bigint"), pick("Dollars", MONEY), pick("SalesPrice", MONEY),
        pick("ExciseTax", MONEY), pick("Freight", MONEY))


def fact_stream(purchases: DataFrame, store_sales: DataFrame, vendor_invoice: DataFrame) -> DataFrame:
    """The three fact streams (or tables) as one, tagged 'p', 's' and 'i'."""
    p = _facts("p", purchases, {c: c for c in (*PURCHASE_GRAIN, "Quantity", "Dollars")})
    s = _facts("s", store_sales, {"VendorNumber": "VendorNo", "Brand": "Brand",
                                  "Quantity": "SalesQuantity", "Dollars": "SalesDollars",
                                  "SalesPrice": "SalesPrice", "ExciseTax": "ExciseTax"})
    i = _facts("i", vendor_invoice, {"VendorNumber": "VendorNumber", "Freight": "Freight"})
    return p.unionByName(s).unionByName(i)


def partial_sums(facts: DataFrame) -> DataFrame:
    """Unrounded sums per grain: purchases (positive price only), sales, freight.

    Keys a grain does not use are NULL, so one grouping covers all three kinds.
    """
    priced = (F.col("kind") != "p") | (F.col("PurchasePrice") > 0)
    return (facts.where(priced).groupBy(*STATE_KEYS)
            .agg(*[F.sum(a).alias(a) for a in AMOUNTS]))


def merge_sums(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    both = batch if previous is None else previous.unionByName(batch)
    return both.groupBy(*STATE_KEYS).agg(*[F.sum(a).alias(a) for a in AMOUNTS])


def summary_from_sums(sums: DataFrame, purchase_prices: DataFrame) -> DataFrame:
    """Round the running sums and build the cleaned summary from them."""
    bought = sums.where(F.col("kind") == "p").select(
        *PURCHASE_GRAIN, F.col("Quantity").alias("TotalPurchasedQuantity"),
        F.round("Dollars", 2).alias("TotalPurchasedDollars"))
    sold = sums.where(F.col("kind") == "s").select(
        "VendorNumber", "Brand", F.col("Quantity").alias("TotalSalesQuantity"),
        F.round("Dollars", 2).alias("TotalSalesDollars"),
        F.round("SalesPrice", 2).alias("TotalSalesPrice"),
        F.round("ExciseTax", 2).alias("TotalExciseTax"))
    freight = sums.where(F.col("kind") == "i").select(
        "VendorNumber", F.round("Freight", 2).alias("FreightCost"))
    return summary_clean(summary_from_totals(bought, list_prices(purchase_prices), sold, freight))


def _slot(state: str, batch_id: int) -> str:
    return f"{state}/slot={batch_id % 2}"


def _previous_sums(spark: SparkSession, state: str, batch_id: int) -> DataFrame | None:
    """The running sums written by batch ``batch_id - 1`` (None before the first)."""
    if batch_id == 0:
        return None
    try:
        stored = spark.read.parquet(_slot(state, batch_id - 1))
    except AnalysisException:
        stored = None
    if stored is None:
        raise RuntimeError(f"running sums of batch {batch_id - 1} are missing")
    checked = F.when(F.col("_batch") == batch_id - 1, F.lit(True)).otherwise(
        F.raise_error(F.lit(f"running sums do not come from batch {batch_id - 1}")))
    return stored.where(checked).drop("_batch")


def refresh_batch(facts: DataFrame, batch_id: int, purchase_prices: DataFrame,
                  state: str, summary: str) -> str:
    """Fold one micro-batch into the running sums and store the summary's new version; returns its folder."""
    spark = facts.sparkSession
    merged = merge_sums(_previous_sums(spark, state, batch_id), partial_sums(facts))
    merged.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite") \
        .parquet(_slot(state, batch_id))
    current = spark.read.parquet(_slot(state, batch_id)).drop("_batch")
    return write_version(summary_from_sums(current, purchase_prices), summary, batch_id)


def start_summary_refresh(purchases: DataFrame, store_sales: DataFrame,
                          vendor_invoice: DataFrame, purchase_prices: DataFrame,
                          state: str, summary: str, checkpoint: str,
                          available_now: bool = False) -> StreamingQuery:
    """Start the refresh over three fact streams and a static price list.

    ``state`` and ``checkpoint`` belong together: the running-sum slots are chosen by
    batch id, and a new checkpoint starts the ids again from 0.  Read the summary with
    ``read_version``; of the versions that a run writes, the last few are kept.
    """
    facts = fact_stream(purchases, store_sales, vendor_invoice)
    written: list[str] = []

    def run(batch: DataFrame, batch_id: int) -> None:
        written.append(refresh_batch(batch, batch_id, purchase_prices, state, summary))
        drop_oldest(batch.sparkSession, written)

    writer = (facts.writeStream.queryName("summary_refresh")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(run))
    return with_trigger(writer, available_now).start()
