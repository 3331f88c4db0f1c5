"""Single operators on small inputs, including odd values."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellarlens.functions.labels import compact_amount
from cellarlens.functions.numeric import round_half_even
from cellarlens.functions.text import strip_text
from cellarlens.operators import profile
from cellarlens.operators.inference import mean_confidence_interval, welch_t_test
from cellarlens.operators.keys import key_violations, repeat_counts
from cellarlens.operators.quantiles import exact_quantiles, narrowed, quantile_buckets


def values(spark, xs, name="x"):
    return spark.createDataFrame([(None if v is None else float(v),) for v in xs], f"{name} double")


def test_quartiles_interpolate(spark):
    got = [r.value for r in exact_quantiles(values(spark, [1, 2, 3, 10]), "x",
                                            [0.25, 0.5, 0.75]).orderBy("p").collect()]
    assert got == [1.75, 2.5, 4.75]


@pytest.mark.parametrize("few_groups", [True, False])
def test_exact_quantiles_match_numpy_on_skewed_groups(spark, few_groups):
    rng = np.random.default_rng(7)
    xs = np.concatenate([rng.lognormal(size=3000), np.full(2500, 3.0), rng.integers(0, 9, 1500)])
    groups = rng.integers(0, 4, len(xs))
    df = spark.createDataFrame([(int(g), float(x)) for g, x in zip(groups, xs)], "g int, x double")
    probs = [0.0, 0.15, 0.25, 0.5, 0.75, 0.85, 1.0]
    got = exact_quantiles(df.repartition(7), "x", probs, by=["g"], accuracy=100,
                          few_groups=few_groups).collect()
    for r in got:
        assert r.value == pytest.approx(float(np.quantile(xs[groups == r.g], r.p)), rel=1e-12)


def test_quantiles_skip_nulls_and_empty_groups(spark):
    got = exact_quantiles(values(spark, [None, 4, None, 2]), "x", [0.5]).collect()
    assert [r.value for r in got] == [3.0]
    assert exact_quantiles(values(spark, [None]), "x", [0.5]).count() == 0


def test_quantile_buckets_on_edges(spark):
    df = values(spark, [1, 2, 2, 2, 3, 4, 9])
    got = [(r.x, r.size) for r in quantile_buckets(df, "x", ["Small", "Medium", "Large"], "size")
           .orderBy("x").collect()]
    assert got == [(1, "Small"), (2, "Small"), (2, "Small"), (2, "Small"), (3, "Medium"),
                   (4, "Large"), (9, "Large")]


def test_quantile_buckets_reject_equal_edges(spark):
    df = values(spark, [1, 1, 1, 1, 2])
    with pytest.raises(Exception, match="not distinct"):
        quantile_buckets(df, "x", ["Small", "Medium", "Large"], "size").collect()


def test_histogram_counts_max_in_last_bin(spark):
    long = values(spark, [0, 1, 2, 3, 10, None], "value").withColumn("g", F.lit("a"))
    got = profile.histogram(long, ["g"], bins=5).orderBy("bin").collect()
    assert [r.rows for r in got] == [2, 2, 0, 0, 1]
    assert sum(r.rows for r in got) == 5
    constant = values(spark, [4, 4], "value").withColumn("g", F.lit("c"))
    edges = profile.histogram(constant, ["g"], bins=2).orderBy("bin").collect()
    assert (edges[0].lower, edges[-1].upper) == (3.5, 4.5)


def test_density_integrates_to_one(spark):
    rng = np.random.default_rng(3)
    long = spark.createDataFrame([("a", float(v)) for v in rng.normal(size=400)], "g string, value double")
    got = profile.density_curve(long, ["g"], points=200).orderBy("point").collect()
    xs = np.array([r.x for r in got])
    ys = np.array([r.density for r in got])
    area = float(np.sum((ys[1:] + ys[:-1]) / 2 * np.diff(xs)))
    assert 0.9 < area < 1.0


def test_correlation_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 7.0, 5.0)], "a double, b double, c double")
    got = {(r.x, r.y): r.r for r in profile.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "a")] == 1.0 and got[("c", "c")] is None
    assert got[("a", "c")] is None and got[("a", "b")] == pytest.approx(got[("b", "a")])
    assert got[("a", "b")] == pytest.approx(float(np.corrcoef([1, 2, 3], [2, 4, 7])[0, 1]))


def test_box_stats_whiskers_and_outliers(spark):
    long = values(spark, [1, 2, 3, 4, 5, 100], "value").withColumn("g", F.lit("a"))
    r = profile.box_stats(long, ["g"]).collect()[0]
    assert (r.q1, r.median, r.q3) == (2.25, 3.5, 4.75)
    assert (r.lower_whisker, r.upper_whisker, r.outliers) == (1.0, 5.0, 1)


def test_strip_text_removes_any_outer_whitespace(spark):
    df = spark.createDataFrame([("\t a  b\n",), (" x　",), ("   ",), (None,)], "s string")
    assert [r[0] for r in df.select(strip_text("s")).collect()] == ["a  b", "x", "", None]


def test_round_half_even_matches_numpy(spark):
    xs = [0.125, 0.575, 1.005, 2.675, -0.125]
    got = [r[0] for r in values(spark, xs).select(round_half_even("x")).collect()]
    assert got == [float(np.round(x, 2)) for x in xs]


def test_compact_amount_labels(spark):
    df = values(spark, [999.5, 1000, 999999, 2500000, -5000, 1.125])
    assert [r[0] for r in df.select(compact_amount("x")).collect()] == \
        ["999.50", "1.00k", "1000.00k", "2.50M", "-5000.00", "1.12"]


STATS = {"a": [0.28, 0.30, 0.31, 0.33, 0.35], "b": [0.36, 0.40, 0.42, 0.45, 0.47],
         "c": [0.29, 0.32, 0.35, 0.37, 0.40]}


@pytest.fixture(scope="module")
def cohorts(spark):
    return spark.createDataFrame([(k, v) for k, vs in STATS.items() for v in vs],
                                 "cohort string, value double")


def test_confidence_intervals(cohorts):
    got = {r.cohort: r for r in mean_confidence_interval(
        cohorts, "value", "cohort", ["a", "b", "c", "empty"]).collect()}
    assert (round(got["a"].lower, 6), round(got["a"].upper, 6)) == (0.280452, 0.347548)
    assert (round(got["b"].lower, 6), round(got["b"].upper, 6)) == (0.366594, 0.473406)
    assert (round(got["c"].lower, 6), round(got["c"].upper, 6)) == (0.292883, 0.399117)
    assert got["empty"].n == 0 and got["empty"].mean is None


def test_welch_tests(cohorts):
    ab = welch_t_test(cohorts, "value", "cohort", "a", "b").collect()[0]
    assert (round(ab.t_stat, 6), round(ab.df, 6), round(ab.p_value, 6)) == (-4.66639, 6.731456, 0.002548)
    assert ab.significant is True
    ac = welch_t_test(cohorts, "value", "cohort", "a", "c").collect()[0]
    assert (round(ac.t_stat, 6), round(ac.df, 6), round(ac.p_value, 6)) == (-1.414214, 6.753156, 0.201706)
    assert ac.significant is False


def test_key_violations_group_null_keys(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (2, None), (2, None), (3, 3)], "a bigint, b bigint")
    got = sorted((r.key1, r.key2, r.rows) for r in key_violations(df, ["a", "b"], "t:a,b").collect())
    assert got == [(1, 1, 2), (2, None, 2)]


def test_repeat_counts_treat_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a bigint, b string")
    r = repeat_counts(df, "t").collect()[0]
    assert (r.rows, r.distinct_rows, r.repeats) == (3, 2, 1)


def test_repeat_counts_group_rows_only_after_spreading_them(spark):
    df = spark.createDataFrame([(0.0, None), (-0.0, None), (math.nan, "x"), (math.nan, "x"), (1.0, "y")], "a double, b string")
    counts = repeat_counts(df, "t", rows_per_task=1)
    r = counts.collect()[0]
    assert (r.rows, r.distinct_rows, r.repeats) == (5, 3, 2)
    plan = repeat_counts(df, "t", rows_per_task=1)._jdf.queryExecution().executedPlan().toString()
    grouping, spreading = plan.split("REPARTITION_BY_NUM")
    assert "hashpartitioning(_hash" in grouping and ", 7)" in grouping
    assert "Aggregate" in grouping and "Aggregate" not in spreading
    assert "ENSURE_REQUIREMENTS" not in grouping.split("_hash", 1)[1]


def test_no_nan_in_profiles(spark):
    long = values(spark, [1.0], "value").withColumn("g", F.lit("one"))
    r = profile.describe(long, ["g"]).collect()[0]
    assert r.n == 1 and r.stddev is None and not math.isnan(r.mean)


def test_cast_volume_strict_and_lenient(spark):
    from cellarlens.functions.numeric import cast_volume

    df = spark.createDataFrame([("750",), ("Unknown",)], "v string")
    assert [r[0] for r in df.select(cast_volume("v", lenient=True)).collect()] == [750.0, None]
    with pytest.raises(Exception):
        df.select(cast_volume("v")).collect()


def test_describe_all_null_group_keeps_its_row(spark):
    long = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", None)], "g string, value double")
    got = {r.g: r for r in profile.describe(long, ["g"]).collect()}
    assert got["b"].n == 0 and got["b"].mean is None and got["b"].q50 is None
    assert got["a"].q50 == 2.0 and got["a"].stddev == pytest.approx(math.sqrt(2))


def test_density_of_one_value_is_null_on_its_grid(spark):
    long = spark.createDataFrame([("a", 5.0)], "g string, value double")
    rows = profile.density_curve(long, ["g"], points=4).collect()
    assert len(rows) == 4 and all(r.density is None and r.x == 5.0 for r in rows)


def test_columns_that_never_pair_still_get_a_row(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (None, 3.0), (None, 4.0)],
                               "a double, b double")
    got = {(r.x, r.y): r.r for r in profile.correlation_matrix(df, ["a", "b"]).collect()}
    assert set(got) == {("a", "a"), ("a", "b"), ("b", "a"), ("b", "b")}
    assert got[("a", "b")] is None and got[("a", "a")] == 1.0


@pytest.mark.parametrize("n, parts", [(1, 1), (2, 3), (9_999, 5), (10_001, 5), (300_000, 300)])
def test_exact_quantiles_equal_numpy_at_every_size(spark, n, parts):
    df = spark.range(0, n, 1, parts).select((F.pmod(F.xxhash64("id"), F.lit(2 * n)) / 7).alias("x"))
    probs = [0.0, 0.15, 0.5, 0.85, 1.0]
    want = np.quantile([r.x for r in df.collect()], probs)
    assert [r.value for r in exact_quantiles(df, "x", probs).orderBy("p").collect()] == pytest.approx(want, rel=1e-12)


@pytest.mark.parametrize("few_groups", [True, False])
def test_quantiles_narrow_until_one_task_can_rank_an_interval(spark, few_groups):
    rng = np.random.default_rng(5)
    # A long tail, many copies of one value, and a group without a name
    groups = {"tail": rng.pareto(1.1, 6_000), "copies": np.where(rng.random(4_000) < 0.4, 7.0, rng.normal(7, 2, 4_000)),
              None: rng.random(3_000), "one": np.array([3.5])}
    df = spark.createDataFrame([(g, float(x)) for g, xs in groups.items() for x in xs], "g string, x double")
    probs = [0.0, 0.1, 0.5, 0.501, 0.99, 1.0]
    got = exact_quantiles(df.repartition(5), "x", probs, by=["g"], accuracy=20, few_groups=few_groups, ranked_values=40)
    rows = got.collect()
    assert len(rows) == len(groups) * len(probs)
    for r in rows:
        assert r.value == pytest.approx(float(np.quantile(groups[r.g], r.p)), rel=1e-12)


def test_narrowed_intervals_stay_short_and_keep_their_places(spark):
    values = spark.range(5_000).select(
        F.lit(100).cast("bigint").alias("_start"), F.lit(10_200).cast("bigint").alias("_n"),
        F.col("id").cast("double").alias("_x"), F.lit(2).cast("bigint").alias("_c"))
    left = narrowed(values, [0.5], [], 30).groupBy("_start").agg(F.count("*").alias("n"), F.min("_x").alias("x")).collect()
    # Values from place 100 on come in pairs; the median lies between places 5099 and 5100
    assert all(r.n <= 30 and r._start == 100 + 2 * r.x for r in left)
    assert any(r._start <= 5_099 < r._start + 2 * r.n for r in left)
    assert any(r._start <= 5_100 < r._start + 2 * r.n for r in left)


def test_quantiles_of_empty_tables(spark):
    df = spark.createDataFrame([], "g string, x double")
    assert exact_quantiles(df, "x", [0.5], by=["g"]).count() == 0
    assert exact_quantiles(spark.range(5).where("id < 0").withColumnRenamed("id", "x"), "x", [0.5]).count() == 0
    assert exact_quantiles(spark.createDataFrame([("a", None)], df.schema), "x", [0.5], by=["g"]).count() == 0
