"""Checks of assumed keys and of exact repeats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, keys: Sequence[str], check_name: str,
                   width: int = 2) -> DataFrame:
    """Key values held by more than one row or with a NULL part, with their row counts.

    Output: check_name, key1..key{width} (bigint, NULL-padded), rows.  Rows whose
    NULL-part keys are equal form one group.
    """
    keys = list(keys)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    padded = [F.col(k).cast("bigint").alias(f"key{i + 1}") for i, k in enumerate(keys)]
    padded += [F.lit(None).cast("bigint").alias(f"key{i + 1}") for i in range(len(keys), width)]
    return counts.where((F.col("rows") > 1) | any_null).select(
        F.lit(check_name).alias("check_name"), *padded, "rows")


def repeat_counts(df: DataFrame, table_name: str, rows_per_task: int = 250_000) -> DataFrame:
    """Row count, distinct-row count (NULL equal to NULL) and repeats of one table.

    Nearly all rows are distinct, so grouping them before they are shuffled would only
    keep a whole scan split in a task's memory.  Rows first go to tasks by their hash,
    about ``rows_per_task`` to each, and are grouped there; copies of one row meet in one
    task, where they take the room of one.  ``df`` is counted first to choose the number
    of tasks, which for a table in Parquet files reads no rows.
    """
    tasks = df.count() // rows_per_task + 2  # one task alone would also group the next small tables of a union
    groups = (df.withColumn("_hash", F.xxhash64(*df.columns)).repartition(tasks, "_hash")
              .groupBy("_hash", *df.columns).agg(F.count(F.lit(1)).alias("_c")))
    return groups.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select(F.lit(table_name).alias("table_name"), "rows", "distinct_rows",
             (F.col("rows") - F.col("distinct_rows")).alias("repeats"))
