"""Exact quantiles computed without gathering a group into one task.

Spark's ``percentile`` is exact but merges every distinct value of a group into one
buffer.  Here a small KLL sketch per group only proposes cut points around each wanted
position.  The values between neighbouring cuts are then counted exactly, which tells
in which interval a position lies, and only those intervals are ranked.  The result is
exact wherever the cuts fall; a good sketch just keeps the ranked intervals short.  In
very large groups those intervals are cut again until each is short enough for one task.
It interpolates linearly between the order statistics at floor and ceil of
``p * (n - 1)``, as pandas, NumPy and DuckDB's ``quantile_cont`` do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from cellarlens.operators.attach import attach_stats
from cellarlens.session import materialize

DEFAULT_ACCURACY = 10_000
SKETCH_PARTS = 200
RANKED_VALUES = 1_000_000  # distinct values that one task ranks at most
NARROWING_PARTS = 64


def value_sketches(df: DataFrame, columns: Sequence[str], by: Sequence[str] = (),
                   accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Per group and column of doubles: ``<column>__n`` values and their KLL sketch ``<column>__sketch``.

    Sketches of many partitions merge in two levels, so no task merges more than those
    of one part in ``SKETCH_PARTS`` or one sketch of each part.
    """
    size = F.lit(min(max(accuracy, 8), 65_535))
    parts = df.withColumn("_part", F.spark_partition_id() % SKETCH_PARTS).groupBy(*by, "_part").agg(
        *[F.count(c).alias(f"{c}__n") for c in columns],
        *[F.kll_sketch_agg_double(c, size).alias(f"{c}__sketch") for c in columns])
    return parts.groupBy(*by).agg(
        *[F.coalesce(F.sum(f"{c}__n"), F.lit(0)).alias(f"{c}__n") for c in columns],
        *[F.kll_merge_agg_double(f"{c}__sketch", size).alias(f"{c}__sketch") for c in columns])


def sketched_quantile(column: str, p: float) -> Column:
    """The value near rank ``p`` by the sketch of ``column``; NULL without values."""
    return F.when(F.col(f"{column}__n") > 0,
                  F.kll_sketch_get_quantile_double(f"{column}__sketch", F.lit(float(p))))


def _numeric_values(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    x = F.col(value).cast("double")
    return (df.select(*[F.col(c) for c in by], x.alias("_x"))
            .where(F.col("_x").isNotNull() & ~F.isnan("_x")))


def _holds(position: Column, size: str) -> tuple[Column, Column]:
    """Whether the ``size`` values from ``_start`` on include the order statistics below and above ``position``."""
    return tuple((F.col("_start") <= k) & (k < F.col("_start") + F.col(size))
                 for k in (F.floor(position), F.ceil(position)))


def _position(p: float) -> Column:
    return F.lit(p) * (F.col("_n") - 1).cast("double")


def _holds_any(probs: Sequence[float], size: str) -> Column:
    found = F.lit(False)
    for p in probs:
        low, high = _holds(_position(p), size)
        found = found | low | high
    return found


def narrowed(held: DataFrame, probs: Sequence[float], by: Sequence[str], ranked_values: int,
             few_groups: bool = True) -> DataFrame:
    """Only the parts of intervals that hold a wanted position, none with over ``ranked_values`` distinct values.

    ``held`` has each distinct value ``_x`` of an interval once, with its count ``_c``, the
    group's size ``_n`` and the number ``_start`` of the group's values before the interval,
    which also names the interval.  Each pass cuts the intervals at quantiles of their
    distinct values and stores what is left, about one part in ``NARROWING_PARTS`` for each
    position, so a few passes do for any size.
    """
    keys = [*by, "_start"]
    while True:
        held = materialize(held, "intervals")
        longest = held.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
        if longest <= ranked_values:
            return held
        cuts = materialize(value_sketches(held, ["_x"], keys).select(*keys, F.array(
            *[sketched_quantile("_x", i / NARROWING_PARTS) for i in range(1, NARROWING_PARTS)]).alias("_cuts")), "cuts")
        parts = attach_stats(held, cuts, keys, few_groups).withColumn(
            "_part", F.size(F.filter("_cuts", lambda cut: cut < F.col("_x")))).drop("_cuts")
        before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        sizes = (parts.groupBy(*keys, "_n", "_part").agg(F.sum("_c").alias("_size"))
                 .withColumn("_from", F.col("_start") + F.coalesce(F.sum("_size").over(before), F.lit(0))))
        wanted = (sizes.withColumn("_whole", F.col("_start")).withColumn("_start", F.col("_from"))
                  .where(_holds_any(probs, "_size"))
                  .select(*by, F.col("_whole").alias("_start"), "_part", "_from"))
        held = (attach_stats(parts, wanted, [*keys, "_part"], few_groups)
                .select(*by, F.col("_from").alias("_start"), "_n", "_x", "_c"))


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    by: Sequence[str] = (), accuracy: int = DEFAULT_ACCURACY,
                    wide_names: Sequence[str] | None = None,
                    few_groups: bool = True, ranked_values: int = RANKED_VALUES) -> DataFrame:
    """Exact linear-interpolation quantiles of ``value`` per group.

    Returns one row per group present and probability: ``*by, p, value``; with
    ``wide_names``, one row per group with one named column per probability.  NULL
    (and NaN) values are skipped; a group without values gives no rows.
    ``few_groups`` (the default) broadcasts the per-group cuts; pass False when
    the number of groups grows with the data.  A higher ``accuracy`` ranks fewer values
    (about 16 in ``accuracy`` of the distinct ones per probability) with larger sketches.
    The cuts are computed at once and stored: sketches are random, and all later steps
    must see the same ones.  Where a group is so large that a task might rank more than
    ``ranked_values`` distinct values, its intervals are narrowed first.
    """
    by = list(by)
    probs = [float(p) for p in probs]
    margin = 8.0 / accuracy
    ranks = sorted({min(max(q, 0.0), 1.0) for p in probs for q in (p - margin, p + margin)})
    base = _numeric_values(df, value, by)
    largest = Observation()
    sketches = value_sketches(base, ["_x"], by, accuracy).observe(largest, F.max("_x__n").alias("n"))
    cuts = materialize(sketches.select(
        *by, *[sketched_quantile("_x", q).alias(f"_cut{i}") for i, q in enumerate(ranks)]), "cuts")

    x = F.col("_x")
    interval = sum([(x > F.col(f"_cut{i}")).cast("int") for i in range(1, len(ranks))],
                   (x > F.col("_cut0")).cast("int"))
    counts = (attach_stats(base.groupBy(*by, "_x").agg(F.count(F.lit(1)).alias("_c")), cuts, by, few_groups)
              .select(*by, "_x", "_c", interval.alias("_interval")))

    group = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    before = group.orderBy("_interval").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (counts.groupBy(*by, "_interval").agg(F.sum("_c").alias("_size"))
             .withColumn("_start", F.coalesce(F.sum("_size").over(before), F.lit(0)))
             .withColumn("_n", F.sum("_size").over(group)))

    held = (attach_stats(counts, sizes.where(_holds_any(probs, "_size")).drop("_size"), [*by, "_interval"], few_groups)
            .select(*by, "_start", "_n", "_x", "_c"))
    # An interval spans two margins, and up to two more where the sketch errs
    if (largest.get["n"] or 0) * min(1.0, 4 * margin) > ranked_values:
        held = narrowed(held, probs, by, ranked_values, few_groups)
    earlier = Window.partitionBy(*by, "_start").orderBy("_x").rowsBetween(Window.unboundedPreceding, -1)
    ranked = held.withColumn("_start", F.col("_start") + F.coalesce(F.sum("_c").over(earlier), F.lit(0)))

    picks = [F.max(F.when(here, x)).alias(f"_{side}{i}")
             for i, p in enumerate(probs) for side, here in zip(("low", "high"), _holds(_position(p), "_c"))]
    found = ranked.groupBy(*by).agg(F.max("_n").alias("_n"), *picks)

    def interpolated(i: int, p: float) -> Column:
        share = _position(p) - F.floor(_position(p))
        return F.col(f"_low{i}") + share * (F.col(f"_high{i}") - F.col(f"_low{i}"))

    if wide_names is not None:
        return found.select(*by, *[interpolated(i, p).alias(name)
                                   for i, (p, name) in enumerate(zip(probs, wide_names))])
    cells = F.array(*[F.struct(F.lit(p).alias("p"), interpolated(i, p).alias("value"))
                      for i, p in enumerate(probs)])
    return found.where(F.col("_n").isNotNull()).select(*by, F.inline(cells))


def quantile_row(df: DataFrame, value: str, probs: Sequence[float], names: Sequence[str],
                 by: Sequence[str] = (), accuracy: int = DEFAULT_ACCURACY,
                 few_groups: bool = True) -> DataFrame:
    """The quantiles of each group as one row with one named column per probability."""
    return exact_quantiles(df, value, probs, by, accuracy, wide_names=list(names),
                           few_groups=few_groups)


def column_quantiles(df: DataFrame, wanted: dict[str, Sequence[tuple[float, str]]],
                     accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Quantiles of several columns in one pass, as a single row.

    ``wanted`` maps a column to (probability, output name) pairs.  The columns are
    unpivoted and ranked together as groups, so the passes are shared.
    """
    columns = list(wanted)
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], columns, "_column", "_value")
    probs = sorted({p for pairs in wanted.values() for p, _ in pairs})
    names = [f"_q{i}" for i in range(len(probs))]
    per_column = exact_quantiles(long, "_value", probs, ["_column"], accuracy, wide_names=names)
    return per_column.agg(*[
        F.max(F.when(F.col("_column") == c, F.col(names[probs.index(p)]))).alias(out)
        for c, pairs in wanted.items() for p, out in pairs])


def quantile_buckets(df: DataFrame, value: str, labels: Sequence[str], label_col: str,
                     ordinal_col: str | None = None, decimals: int = 9) -> DataFrame:
    """Bin rows at equal-probability quantile edges (``len(labels)`` bins over all rows).

    Edges are the 0, 1/k, ..., 1 quantiles rounded to ``decimals`` places, so a value
    on an edge always takes the lower bin.  Equal edges raise an error, as bins would
    be empty or ambiguous.  Rows with a NULL value get NULL labels.
    """
    k = len(labels)
    probs = [i / k for i in range(k + 1)]
    names = [f"_edge{i}" for i in range(k + 1)]
    edges = quantile_row(df, value, probs, names).select(
        *[F.round(F.col(n), decimals).alias(n) for n in names])
    with_edges = attach_stats(df, edges)
    distinct = F.lit(True)
    for a, b in zip(names, names[1:]):
        distinct = distinct & (F.col(a) < F.col(b))
    x = F.col(value).cast("double")
    label = F.lit(None).cast("string")
    ordinal = F.lit(None).cast("int")
    for i in reversed(range(k)):
        hit = x <= F.col(names[i + 1]) if i < k - 1 else x.isNotNull()
        label = F.when(hit, F.lit(labels[i])).otherwise(label)
        ordinal = F.when(hit, F.lit(i + 1)).otherwise(ordinal)
    guard = F.when(distinct, F.lit(True)).otherwise(
        F.raise_error(F.lit("quantile bin edges are not distinct")))
    out = with_edges.withColumn(label_col, F.when(guard, label))
    if ordinal_col:
        out = out.withColumn(ordinal_col, F.when(guard, ordinal))
    return out.drop(*names)
