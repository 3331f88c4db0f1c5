"""Column profiles: describe, histograms, density curves, box figures, frequent
values, correlations, sign and NULL audits.

Many columns are profiled together: either one wide aggregate over all columns, or
an ``unpivot`` to (column_name, value) followed by one grouped aggregate.  There is
never one job per column.  The groups are the profiled columns and subsets, a
number fixed by the caller, so their statistics are broadcast back to the values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarlens.operators.attach import attach_stats
from cellarlens.operators.quantiles import quantile_row
from cellarlens.operators.ranking import top_k

GRID_BLOCK = 20  # density grid points that one row serves


def unpivot_numeric(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = (),
                    name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """Long form (ids..., column_name, value double) of the listed columns."""
    typed = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns])
    return typed.unpivot(list(ids), list(columns), name_col, value_col)


def unpivot_text(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = (),
                 name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    typed = df.select(*ids, *[F.col(c).cast("string").alias(c) for c in columns])
    return typed.unpivot(list(ids), list(columns), name_col, value_col)


def describe(long: DataFrame, by: Sequence[str], value: str = "value") -> DataFrame:
    """n, mean, sample deviation, min, exact quartiles and max per group."""
    by = list(by)
    present = long.where(F.col(value).isNotNull())
    stats = long.groupBy(*by).agg(
        F.count(value).alias("n"), F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("stddev"), F.min(value).alias("min"),
        F.max(value).alias("max"))
    quartiles = quantile_row(present, value, [0.25, 0.5, 0.75], ["q25", "q50", "q75"], by)
    return (stats.join(F.broadcast(quartiles), by, "left")
            .select(*by, "n", "mean", "stddev", "min", "q25", "q50", "q75", "max"))


def histogram(long: DataFrame, by: Sequence[str], bins: int = 30,
              value: str = "value") -> DataFrame:
    """Equal-width bin counts per group, empty bins included.

    Bins run from the group minimum to its maximum (widened by 0.5 each way when
    they are equal); bin b holds lower <= x < upper, and the maximum falls in the
    last bin.  Counts add up to the non-NULL count.
    """
    by = list(by)
    present = long.where(F.col(value).isNotNull())
    lo, hi = F.col("_min"), F.col("_max")
    ranges = (present.groupBy(*by).agg(F.min(value).alias("_min"), F.max(value).alias("_max"))
              .select(*by, F.when(lo == hi, lo - 0.5).otherwise(lo).alias("_lo"),
                      F.when(lo == hi, hi + 0.5).otherwise(hi).alias("_hi")))
    width = (F.col("_hi") - F.col("_lo")) / float(bins)

    def lower(b: Column) -> Column:
        return F.col("_lo") + (b - 1).cast("double") * width

    x = F.col(value)
    guess = (F.floor((x - F.col("_lo")) / width) + 1).cast("long")
    corrected = (F.when(x < lower(guess), guess - 1)
                 .when(x >= lower(guess + 1), guess + 1).otherwise(guess))
    binned = attach_stats(present, ranges, by, few_groups=True).select(
        *by, F.least(F.greatest(corrected, F.lit(1)), F.lit(bins)).cast("int").alias("bin"))
    counts = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("rows"))
    grid = ranges.select(*by, "_lo", "_hi",
                         F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(F.broadcast(counts), [*by, "bin"], "left")
            .select(*by, "bin", lower(F.col("bin")).alias("lower"),
                    lower(F.col("bin") + 1).alias("upper"),
                    F.coalesce("rows", F.lit(0).cast("long")).alias("rows")))


def density_curve(long: DataFrame, by: Sequence[str], points: int = 200,
                  value: str = "value") -> DataFrame:
    """Gaussian kernel density on an even grid from the group minimum to maximum.

    Bandwidth h = s * n^(-1/5) (Scott's rule).  Equal values are counted first.  Each
    distinct one then gives a row per block of ``GRID_BLOCK`` grid points, whose kernels
    are summed side by side before the shuffle, so only (group, block) sums move.
    Density is NULL when n < 2 or h = 0.
    """
    by = list(by)
    present = long.where(F.col(value).isNotNull())
    stats = present.groupBy(*by).agg(
        F.count(value).alias("_n"), F.stddev_samp(value).alias("_s"),
        F.min(value).alias("_min"), F.max(value).alias("_max"))
    stats = stats.withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), -0.2))
    step = (F.col("_max") - F.col("_min")) / float(points - 1)

    def grid_x(i: Column) -> Column:
        return F.col("_min") + i.cast("double") * step

    usable = (F.col("_n") >= 2) & (F.col("_h") > 0)
    distinct = present.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    blocks = F.sequence(F.lit(0), F.lit((points - 1) // GRID_BLOCK))
    kernel = attach_stats(distinct, stats, by, few_groups=True).where(usable).select(
        *by, F.explode(blocks).alias("_block"), F.col(value), "_c", "_h", "_min", "_max")

    def weight(i: int) -> Column:
        z = (grid_x(F.col("_block") * GRID_BLOCK + i) - F.col(value)) / F.col("_h")
        return F.col("_c") * F.exp(-0.5 * z * z)

    sums = (kernel.groupBy(*by, "_block").agg(*[F.sum(weight(i)).alias(f"_k{i}") for i in range(GRID_BLOCK)])
            .select(*by, "_block", F.posexplode(F.array(*[f"_k{i}" for i in range(GRID_BLOCK)])).alias("_i", "_k"))
            .select(*by, (F.col("_block") * GRID_BLOCK + F.col("_i")).alias("point"), "_k"))
    grid = stats.select(*by, "_n", "_h", "_min", "_max",
                        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    norm = F.col("_n").cast("double") * F.col("_h") * math.sqrt(2.0 * math.pi)
    return (grid.join(F.broadcast(sums), [*by, "point"], "left")
            .select(*by, F.col("point").cast("int").alias("point"),
                    grid_x(F.col("point")).alias("x"),
                    F.when(usable, F.coalesce("_k", F.lit(0.0)) / norm).alias("density")))


def box_stats(long: DataFrame, by: Sequence[str], value: str = "value") -> DataFrame:
    """Quartiles, IQR, whiskers at the furthest values inside 1.5 IQR, outlier count."""
    by = list(by)
    present = long.where(F.col(value).isNotNull())
    quartiles = quantile_row(present, value, [0.25, 0.5, 0.75], ["q1", "median", "q3"], by)
    fences = quartiles.select(
        *by, "q1", "median", "q3", (F.col("q3") - F.col("q1")).alias("iqr"),
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lf"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_uf"))
    x = F.col(value)
    whiskers = attach_stats(present, fences.select(*by, "_lf", "_uf"), by,
                            few_groups=True).groupBy(*by).agg(
        F.min(F.when(x >= F.col("_lf"), x)).alias("lower_whisker"),
        F.max(F.when(x <= F.col("_uf"), x)).alias("upper_whisker"),
        F.count_if((x < F.col("_lf")) | (x > F.col("_uf"))).alias("outliers"))
    return (fences.join(F.broadcast(whiskers), by, "inner")
            .select(*by, "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
                    "outliers"))


def top_value_counts(long_text: DataFrame, by: Sequence[str], k: int = 10,
                     value: str = "value") -> DataFrame:
    """The k most frequent values per group; ties by ascending value (binary order)."""
    by = list(by)
    counts = (long_text.where(F.col(value).isNotNull())
              .groupBy(*by, value).agg(F.count(F.lit(1)).alias("rows")))
    ranked = top_k(counts, [F.col("rows").desc(), F.col(value).asc()], k, "rank", by)
    return ranked.select(*by, value, "rows", F.col("rank").cast("int").alias("rank"))


def correlation_matrix(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Pearson r for every ordered pair of columns, over rows where both are present.

    Each row is emitted once per column, and a column's rows feed one set of co-moments
    with each column from it on, under a map-side partial aggregate; only one row per
    column and partition moves.  The ``regr_*`` aggregates skip rows where either value
    is NULL, so every pair gets a row even when its columns never co-occur.  r is NULL
    when fewer than two rows pair up or a column is constant over them (no error, unlike
    ``corr`` under ANSI mode).
    """
    by = list(by)
    cols = list(columns)
    # Offsets instead of names: the k-th value from a row's own column on, NULL past the last
    ahead = F.array(*[F.struct(F.lit(i).alias("_i"), *[
        (F.col(cols[i + k]).cast("double") if i + k < len(cols) else F.lit(None).cast("double")).alias(f"_v{k}")
        for k in range(len(cols))]) for i in range(len(cols))])
    long = df.select(*by, F.inline(ahead))
    moments = long.groupBy(*by, "_i").agg(
        F.var_samp("_v0").alias("_own"),
        *[F.struct(F.regr_sxy(f"_v{k}", "_v0").alias("xy"), F.regr_sxx(f"_v{k}", "_v0").alias("xx"),
                   F.regr_syy(f"_v{k}", "_v0").alias("yy")).alias(f"_m{k}") for k in range(1, len(cols))])
    names = F.array(*[F.lit(c) for c in cols])
    own = F.element_at(names, F.col("_i") + 1)

    def cell(x: Column, y: Column, r: Column) -> Column:
        return F.struct(x.alias("x"), y.alias("y"), r.alias("r"))

    cells = [cell(own, own, F.when(F.col("_own") > 0, F.lit(1.0)))]
    for k in range(1, len(cols)):
        other = F.get(names, F.col("_i") + k)
        r = F.try_divide(F.col(f"_m{k}.xy"), F.sqrt(F.col(f"_m{k}.xx") * F.col(f"_m{k}.yy")))
        cells += [cell(own, other, r), cell(other, own, r)]
    return moments.select(*by, F.inline(F.array(*cells))).where(F.col("y").isNotNull() & F.col("x").isNotNull())


def sign_audit(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Negative, zero and NULL counts and the range of each column, in one pass."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count_if(x < 0).alias(f"{c}__neg"), F.count_if(x == 0).alias(f"{c}__zero"),
                 F.count_if(x.isNull()).alias(f"{c}__null"), F.min(x).alias(f"{c}__min"),
                 F.max(x).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__neg").alias("negatives"),
                      F.col(f"{c}__zero").alias("zeros"), F.col(f"{c}__null").alias("nulls"),
                      F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
             for c in columns]
    return wide.select(F.explode(F.array(*cells)).alias("_c")).select("_c.*")


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """NULL count of each column and the total row count, in one pass."""
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"),
                      F.col("_rows").alias("rows")) for i, c in enumerate(columns)]
    return wide.select(F.explode(F.array(*cells)).alias("_c")).select("_c.*")
