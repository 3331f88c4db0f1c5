"""Confidence intervals and Welch's two-sample t test over labelled rows.

Both run as one conditional aggregate per labelled group, so every requested
group appears even when it is empty, and the t distribution is evaluated in the
plan (see ``cellarlens.functions.student_t``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarlens.functions.student_t import critical_value, two_sided_p_value


def _moments(df: DataFrame, value: str, label_col: str, labels: Sequence[str]) -> DataFrame:
    x = F.col(value).cast("double")
    aggs = []
    for i, label in enumerate(labels):
        hit = (F.col(label_col) == label) & x.isNotNull()
        v = F.when(hit, x)
        aggs += [F.count(v).alias(f"_n{i}"), F.avg(v).alias(f"_m{i}"),
                 F.var_samp(v).alias(f"_v{i}")]
    return df.agg(*aggs)


def mean_confidence_interval(df: DataFrame, value: str, label_col: str,
                             labels: Sequence[str], confidence: float = 0.95) -> DataFrame:
    """Per label: n, mean, s and mean -/+ t * s / sqrt(n) with n - 1 degrees of freedom.

    mean is NULL when n = 0; s and the bounds are NULL when n < 2.
    """
    moments = _moments(df, value, label_col, labels)
    rows = []
    for i, label in enumerate(labels):
        n, m, v = F.col(f"_n{i}"), F.col(f"_m{i}"), F.col(f"_v{i}")
        s = F.when(n >= 2, F.sqrt(v))
        half = critical_value(confidence, n - 1) * s / F.sqrt(n.cast("double"))
        rows.append(F.struct(F.lit(label).alias(label_col), n.alias("n"), m.alias("mean"),
                             s.alias("stddev"), F.when(n >= 2, m - half).alias("lower"),
                             F.when(n >= 2, m + half).alias("upper")))
    return moments.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def welch_t_test(df: DataFrame, value: str, label_col: str, a: str, b: str,
                 alpha: float = 0.05) -> DataFrame:
    """Two-sided unequal-variance test of mean(a) - mean(b); one row.

    t, df, p and the verdict are NULL when either group has fewer than two values or
    both variances are zero.
    """
    moments = _moments(df, value, label_col, [a, b])
    na, ma, va = F.col("_n0"), F.col("_m0"), F.col("_v0")
    nb, mb, vb = F.col("_n1"), F.col("_m1"), F.col("_v1")
    qa, qb = va / na.cast("double"), vb / nb.cast("double")
    valid = (na >= 2) & (nb >= 2) & ~((va == 0) & (vb == 0))
    t = F.when(valid, (ma - mb) / F.sqrt(qa + qb))
    dof = F.when(valid, (qa + qb) * (qa + qb)
                 / (qa * qa / (na - 1).cast("double") + qb * qb / (nb - 1).cast("double")))
    return moments.select(na.alias("n_a"), nb.alias("n_b"), ma.alias("mean_a"),
                          mb.alias("mean_b"), t.alias("t_stat"), dof.alias("df")) \
        .withColumn("p_value", two_sided_p_value(F.col("t_stat"), F.col("df"))) \
        .withColumn("significant", F.col("p_value") < F.lit(alpha))
