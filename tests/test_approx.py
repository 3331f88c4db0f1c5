"""Approximate line quantiles stay within their rank tolerance of the exact ranks."""

from __future__ import annotations

import numpy as np

from cellarlens import queries as q
from cellarlens.sources.tables import read_table


def test_approx_quantiles_within_rank_tolerance(spark, sf01):
    got = q.approx_line_quantiles(spark, sf01).collect()
    assert len(got) == 18
    data = {t: read_table(spark, sf01, t).toPandas() for t in ("purchases", "store_sales")}
    for r in got:
        table, column = r.measure.split(".")
        xs = data[table][column].dropna().astype(float).to_numpy()
        assert r.n == len(xs)
        below = np.mean(xs < r.value)
        above = np.mean(xs > r.value)
        assert below <= r.p + 0.01 and above <= 1 - r.p + 0.01
