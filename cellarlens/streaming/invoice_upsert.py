"""Merge arriving vendor invoices into the current invoice table.

The table has one row per (VendorNumber, PONumber): the latest by LoadedAt, so a re-sent
invoice replaces the earlier one and exact repeats collapse.  A micro-batch only adds its
own latest rows, as one set of changes; nothing stored is rewritten.  Now and then the
changes are folded into a new version of the whole table.  Readers take the last whole
version with the changes since and keep the latest row of each key, so they see a batch
wholly or not at all.  Taking a change twice makes no difference, so replayed batches and
a fold that stops halfway do no harm.  Rows with a NULL key part are not merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellarlens.sources.versions import committed, write_version
from cellarlens.streaming.common import with_trigger

KEYS = ["VendorNumber", "PONumber"]
DEFAULT_FOLD_EVERY = 96  # sets of changes: those of a day, at one batch every 15 minutes


def latest_per_key(rows: DataFrame) -> DataFrame:
    """The latest row of each complete key; of rows loaded at the same time, the one with the larger values."""
    keyed = rows.where(F.col("VendorNumber").isNotNull() & F.col("PONumber").isNotNull())
    others = [c for c in rows.columns if c not in (*KEYS, "LoadedAt")]
    latest = keyed.groupBy(*KEYS).agg(F.max(F.struct("LoadedAt", *others)).alias("_row"))
    return latest.select(*KEYS, "_row.*").select(*rows.columns)


def _parts(spark: SparkSession, table: str) -> tuple[list[str], list[tuple[int, str]]]:
    """The last whole version, if there is one, and the numbered changes that it lacks."""
    whole = committed(spark, f"{table}/whole")[-1:]
    folded = whole[0][0] if whole else -1
    return [path for _, path in whole], [c for c in committed(spark, f"{table}/changes") if c[0] > folded]


def upsert_batch(batch: DataFrame, table: str, fold_every: int = DEFAULT_FOLD_EVERY) -> None:
    """Add one micro-batch to the table, and fold the changes once there are ``fold_every`` sets.

    A batch may bring new columns or lack some; missing values are NULL.  One writer at a
    time: changes are numbered in the order in which they are stored.
    """
    spark = batch.sparkSession
    numbers = [number for part in ("whole", "changes") for number, _ in committed(spark, f"{table}/{part}")]
    write_version(latest_per_key(batch), f"{table}/changes", max(numbers, default=-1) + 1)
    _, changes = _parts(spark, table)
    if len(changes) >= fold_every:
        write_version(read_current_invoices(spark, table), f"{table}/whole", changes[-1][0])


def start_invoice_upsert(invoices: DataFrame, table: str, checkpoint: str,
                         fold_every: int = DEFAULT_FOLD_EVERY,
                         available_now: bool = False) -> StreamingQuery:
    writer = (invoices.writeStream.queryName("invoice_upsert")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: upsert_batch(df, table, fold_every)))
    return with_trigger(writer, available_now).start()


def read_current_invoices(spark: SparkSession, table: str) -> DataFrame:
    """The latest row of each invoice, from the last whole version and the changes since."""
    whole, changes = _parts(spark, table)
    paths = whole + [path for _, path in changes]
    if not paths:
        raise FileNotFoundError(f"no invoices have been stored in {table}")
    return latest_per_key(spark.read.option("mergeSchema", True).parquet(*paths))
