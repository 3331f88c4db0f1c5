"""Top-k, shares of a total and running shares.

Without groups, an ordered limit becomes ``TakeOrderedAndProject``: each partition keeps
k rows, and only the k that remain are numbered.  With groups, ``row_number() <= k`` is a
partial and a final ``WindowGroupLimit`` around the shuffle.  No task sorts a whole
table or group.  Ties are always broken by the key, ascending, so results are
deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarlens.operators.attach import attach_stats


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank",
          by: Sequence[str] = ()) -> DataFrame:
    """The first ``k`` rows in ``order`` (per group of ``by``), numbered from 1."""
    if not by:
        return df.orderBy(*order).limit(k).withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    spec = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(spec)).where(F.col(rank_col) <= k)


def largest(df: DataFrame, value: str, key: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows with the ``k`` largest ``value``; ties by ascending ``key``; NULLs last."""
    return top_k(df, [F.col(value).desc_nulls_last(), F.col(key).asc()], k, rank_col)


def smallest(df: DataFrame, value: str, key: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows with the ``k`` smallest ``value``; ties by ascending ``key``; NULLs last."""
    return top_k(df, [F.col(value).asc_nulls_last(), F.col(key).asc()], k, rank_col)


def share_of_total(df: DataFrame, value: str, out: str, scale: float = 100.0) -> DataFrame:
    """Each row's ``value`` as a share (default percent) of the column total.

    The total is one global aggregate read back as a scalar, not an unpartitioned
    window, so rows never gather in one task.
    """
    total = df.agg(F.sum(F.col(value)).cast("double").alias("_total"))
    with_total = attach_stats(df, total)
    return with_total.withColumn(
        out, F.lit(scale) * F.try_divide(F.col(value).cast("double"), F.col("_total"))
    ).drop("_total")


def running_total(ranked: DataFrame, value: str, order_col: str, out: str) -> DataFrame:
    """Cumulative sum of ``value`` down ``order_col``; meant for a top-k result."""
    spec = Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranked.withColumn(out, F.sum(value).over(spec))
