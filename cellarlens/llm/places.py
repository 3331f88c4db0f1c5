"""Every row's place within its group, however large the group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from cellarlens.session import materialize


def numbered(rows: DataFrame, group: str, order: str, name: str) -> DataFrame:
    """``rows`` with ``name``: the place, from 0 and gapless, within ``group`` in ascending ``order``.

    All rows are sorted together over many tasks, so a group takes as many tasks as it
    needs; each task's rows start where the tasks before it end.  ``group`` holds no
    nulls.  The rows are stored once, with the number of the task that sorted them, in a
    column ``part_`` that the result no longer has.  Rows equal in ``order`` are told apart
    by their other columns, so a task that is run again gives the same places.
    """
    stored = materialize(rows.repartitionByRange(group, order).withColumn("part_", F.spark_partition_id()), "places")
    before = Window.partitionBy(group).orderBy("part_").rowsBetween(Window.unboundedPreceding, -1)
    starts = (stored.groupBy(group, "part_").agg(F.count("*").alias("n_"))
              .select(group, "part_", F.coalesce(F.sum("n_").over(before), F.lit(0)).alias("start_")))
    within = F.row_number().over(Window.partitionBy(group, "part_").orderBy(
        order, *(name for name in rows.columns if name not in (group, order)))) - 1
    return (stored.withColumn("within_", within).join(starts, [group, "part_"])
            .select(*rows.columns, (F.col("start_") + F.col("within_")).alias(name)))
