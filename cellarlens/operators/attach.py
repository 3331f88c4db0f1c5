"""Attach per-group statistics to rows without a cross join.

With group keys the statistics (one row per group) join on those keys: broadcast
when the caller knows the groups are few, else left to adaptive execution, which
broadcasts them when they prove small.  Without keys the one statistics
row becomes a scalar subquery: Spark runs it once and reads its fields as
constants, so no Cartesian product or nested-loop join enters the plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_stats(df: DataFrame, stats: DataFrame, by: Sequence[str] = (),
                 few_groups: bool = False) -> DataFrame:
    """Every row of ``df`` with the statistics columns of its group added.

    ``stats`` holds one row per value of ``by`` (exactly one row when ``by`` is
    empty).  Keys match NULL-safely, so a NULL group keeps its statistics.  Set
    ``few_groups`` when the number of groups is fixed by the caller's parameters
    (columns, subsets, cohorts): the statistics are then broadcast, so the rows are
    never shuffled onto a handful of group keys.
    """
    by = list(by)
    extra = [c for c in stats.columns if c not in by]
    if not by:
        one = stats.select(F.struct(*extra).alias("_stats")).scalar()
        return df.select("*", *[one.getField(c).alias(c) for c in extra])
    renamed = stats.select(*[F.col(k).alias(f"_key_{i}") for i, k in enumerate(by)], *extra)
    condition = None
    for i, k in enumerate(by):
        term = df[k].eqNullSafe(renamed[f"_key_{i}"])
        condition = term if condition is None else condition & term
    joined = df.join(F.broadcast(renamed) if few_groups else renamed, condition, "inner")
    return joined.drop(*[f"_key_{i}" for i in range(len(by))])
