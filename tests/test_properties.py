"""Property checks on random inputs: exact quantiles, shares and histogram totals."""

from __future__ import annotations

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellarlens.operators import profile
from cellarlens.operators.quantiles import exact_quantiles
from cellarlens.operators.ranking import share_of_total

small_floats = st.lists(st.one_of(st.integers(-50, 50).map(float),
                                  st.floats(-1e6, 1e6, allow_nan=False, width=32)),
                        min_size=1, max_size=60)
SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(xs=small_floats, p=st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]),
       parts=st.integers(1, 5))
def test_quantiles_match_numpy_for_any_partitioning(spark, xs, p, parts):
    df = spark.createDataFrame([(float(x),) for x in xs], "x double").repartition(parts)
    got = exact_quantiles(df, "x", [p], accuracy=20).collect()[0].value
    want = float(np.quantile(np.array(xs, dtype=float), p))
    assert np.isclose(got, want, rtol=1e-9, atol=1e-9)


@SETTINGS
@given(xs=st.lists(st.integers(1, 1000), min_size=1, max_size=40))
def test_shares_add_to_one_hundred(spark, xs):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "k int, v bigint")
    total = share_of_total(df, "v", "share").agg(F.sum("share")).collect()[0][0]
    assert np.isclose(total, 100.0)


@SETTINGS
@given(xs=small_floats, bins=st.integers(1, 12))
def test_histogram_counts_add_to_non_null_count(spark, xs, bins):
    long = spark.createDataFrame([("g", float(x)) for x in xs] + [("g", None)],
                                 "g string, value double")
    rows = profile.histogram(long, ["g"], bins).collect()
    assert len(rows) == bins
    assert sum(r.rows for r in rows) == len(xs)


def test_summary_survives_repartitioning(spark, sf01):
    from cellarlens.plans.summary import summary_from_tables
    from cellarlens.sources.tables import load_tables
    from tests.oracle import normalise

    tables = load_tables(spark, sf01)
    shuffled = {name: df.repartition(13) for name, df in tables.items()}
    assert normalise(summary_from_tables(shuffled).toPandas()) == \
        normalise(summary_from_tables(tables).toPandas())


def test_purchased_dollars_are_conserved_with_unique_listings(spark, sf01):
    from cellarlens.plans.summary import priced_purchases, summary_from_tables
    from cellarlens.sources.tables import load_tables

    tables = load_tables(spark, sf01)
    listed_once = tables["purchase_prices"].groupBy("Brand").count().where("count = 1")
    tables["purchase_prices"] = tables["purchase_prices"].join(listed_once.select("Brand"), "Brand")
    summary = summary_from_tables(tables)
    total = summary.agg(F.sum("TotalPurchasedDollars"), F.count(F.lit(1))).collect()[0]
    lines = priced_purchases(tables["purchases"]).agg(F.sum("Dollars")).collect()[0][0]
    # Each group's sum is rounded to cents once, so the totals differ by at most half a
    # cent per group.
    assert abs(float(total[0]) - float(lines)) <= 0.005 * total[1]


def test_describe_matches_pandas(spark, sf01):
    from cellarlens.plans.profiling import summary_describe
    from cellarlens.plans.summary import summary_from_tables
    from cellarlens.schemas import NUMERIC_SUMMARY_COLUMNS
    from cellarlens.sources.tables import load_tables

    summary = summary_from_tables(load_tables(spark, sf01))
    frame = summary.toPandas()[list(NUMERIC_SUMMARY_COLUMNS)].astype(float)
    want = frame.describe()
    got = {r.column_name: r for r in summary_describe(summary).where("subset = 'all'").collect()}
    for column in NUMERIC_SUMMARY_COLUMNS:
        row, ref = got[column], want[column]
        assert row.n == int(ref["count"])
        for ours, theirs in [("mean", "mean"), ("stddev", "std"), ("min", "min"), ("q25", "25%"),
                             ("q50", "50%"), ("q75", "75%"), ("max", "max")]:
            assert np.isclose(getattr(row, ours), ref[theirs], rtol=1e-9, atol=1e-9), (column, ours)
