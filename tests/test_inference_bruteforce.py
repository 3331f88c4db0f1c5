"""Cohort intervals and the Welch test on real tables, against a NumPy brute force.

The t distribution is evaluated independently of the library: the two-sided tail is
a Simpson-rule integral of the t density, and the critical value is found by
bisection on it.
"""

from __future__ import annotations

import math

import numpy as np
import pytest

from cellarlens import queries as q
from cellarlens.plans.summary import profitable_rows, summary_from_tables
from cellarlens.sources.tables import load_tables


def t_density(x, df):
    c = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(df * math.pi)
    return c * (1 + x * x / df) ** (-(df + 1) / 2)


def two_sided_tail(t, df, steps=20000):
    # P(|T| > t) = 1 - 2 * integral from 0 to t of the density.
    xs = np.linspace(0.0, abs(t), steps + 1)
    ys = np.array([t_density(x, df) for x in xs])
    h = xs[1] - xs[0]
    area = h / 3 * (ys[0] + ys[-1] + 4 * ys[1:-1:2].sum() + 2 * ys[2:-1:2].sum())
    return 1 - 2 * area


def critical(confidence, df):
    lo, hi = 0.0, 50.0
    for _ in range(60):
        mid = (lo + hi) / 2
        lo, hi = (mid, hi) if two_sided_tail(mid, df, 4000) > 1 - confidence else (lo, mid)
    return (lo + hi) / 2


@pytest.fixture(scope="module")
def cohorts(spark, sf01):
    rows = profitable_rows(summary_from_tables(load_tables(spark, sf01))).toPandas()
    sales = rows.TotalSalesDollars.astype(float).to_numpy()
    margin = rows.ProfitMargin.astype(float).to_numpy()
    low, high = np.quantile(sales, [0.25, 0.75])
    top = margin[(sales >= high) & ~np.isnan(margin)]
    bottom = margin[(sales <= low) & ~np.isnan(margin)]
    return {"top": top, "low": bottom}


def test_margin_intervals_match_bruteforce(spark, sf01, cohorts):
    got = {r.cohort: r for r in q.margin_intervals(spark, sf01).collect()}
    for name, xs in cohorts.items():
        n, m, s = len(xs), xs.mean(), xs.std(ddof=1)
        half = critical(0.95, n - 1) * s / math.sqrt(n)
        assert got[name].n == n
        assert got[name].mean == pytest.approx(m, rel=1e-9)
        assert got[name].stddev == pytest.approx(s, rel=1e-9)
        assert got[name].lower == pytest.approx(m - half, rel=1e-6)
        assert got[name].upper == pytest.approx(m + half, rel=1e-6)


def test_welch_test_matches_bruteforce(spark, sf01, cohorts):
    a, b = cohorts["top"], cohorts["low"]
    qa, qb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    t = (a.mean() - b.mean()) / math.sqrt(qa + qb)
    df = (qa + qb) ** 2 / (qa ** 2 / (len(a) - 1) + qb ** 2 / (len(b) - 1))
    got = q.margin_difference_test(spark, sf01).collect()[0]
    assert (got.n_top, got.n_low) == (len(a), len(b))
    assert got.t_stat == pytest.approx(t, rel=1e-9)
    assert got.df == pytest.approx(df, rel=1e-9)
    assert got.p_value == pytest.approx(two_sided_tail(t, df), rel=1e-5, abs=1e-12)
    assert got.significant == (got.p_value < 0.05)
