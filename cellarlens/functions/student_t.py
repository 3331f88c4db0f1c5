"""Student t probabilities as plan expressions (no Python in the hot path).

The two-sided tail probability of |T| >= t with ``df`` degrees of freedom is the
regularized incomplete beta function I_x(df/2, 1/2) at x = df / (df + t^2); Spark
ships Apache Commons Math, whose static ``Beta.regularizedBeta`` is called in the
plan.  The critical value inverts it by bisection on x inside ``aggregate``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BISECTION_STEPS = 60


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    return F.java_method(F.lit("org.apache.commons.math3.special.Beta"),
                         F.lit("regularizedBeta"),
                         x.cast("double"), a.cast("double"), b.cast("double")).cast("double")


def two_sided_p_value(t: Column, df: Column) -> Column:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    t = t.cast("double")
    df = df.cast("double")
    x = df / (df + t * t)
    return F.when(t.isNull() | df.isNull() | (df <= 0), F.lit(None).cast("double")) \
        .otherwise(regularized_beta(x, df / 2.0, F.lit(0.5)))


def critical_value(confidence: float, df: Column) -> Column:
    """t such that P(|T| <= t) = confidence (the (1 + confidence) / 2 quantile)."""
    alpha = F.lit(1.0 - confidence)
    df = df.cast("double")
    start = F.struct(F.lit(0.0).alias("lo"), F.lit(1.0).alias("hi"))

    def step(acc: Column, _: Column) -> Column:
        mid = (acc["lo"] + acc["hi"]) / 2.0
        tail = regularized_beta(mid, df / 2.0, F.lit(0.5))
        return F.when(tail < alpha, F.struct(mid.alias("lo"), acc["hi"].alias("hi"))) \
            .otherwise(F.struct(acc["lo"].alias("lo"), mid.alias("hi")))

    x = F.aggregate(F.sequence(F.lit(1), F.lit(BISECTION_STEPS)), start, step,
                    lambda acc: (acc["lo"] + acc["hi"]) / 2.0)
    return F.when(df.isNull() | (df <= 0), F.lit(None).cast("double")) \
        .otherwise(F.sqrt(df * (1.0 - x) / x))
