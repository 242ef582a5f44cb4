import numpy as np
import pytest

from txnrisk.operators import profile


def _values(spark, xs):
    return spark.createDataFrame([(x,) for x in xs], "x double")


def test_describe_quartiles(spark):
    r = profile.describe_numeric(_values(spark, [1.0, 2.0, 3.0, 10.0, None]), ["x"]).first()
    assert (r["count"], r.q25, r.q50, r.q75, r.min, r.max) == (4, 1.75, 2.5, 4.75, 1.0, 10.0)


def test_empty_column_is_described_with_nulls(spark):
    r = profile.describe_numeric(_values(spark, [None, None]), ["x"]).first()
    assert r["count"] == 0 and r.mean is None and r.q50 is None


def test_histogram_of_four_values(spark):
    rows = profile.histogram(_values(spark, [1.0, 2.0, 3.0, 10.0]), ["x"]).orderBy("bin").collect()
    assert [(r.lower, r.upper, r["count"]) for r in rows] == [(1.0, 4.0, 3), (4.0, 7.0, 0), (7.0, 10.0, 1)]


def test_histogram_constant_column(spark):
    rows = profile.histogram(_values(spark, [5.0, 5.0]), ["x"]).collect()
    assert [(r.lower, r.upper, r["count"]) for r in rows] == [(4.5, 5.5, 2)]


def test_box_fences(spark):
    r = profile.box_stats(_values(spark, [1.0, 2.0, 3.0, 10.0]), ["x"]).first()
    assert (r.lower_fence, r.upper_fence, r.lower_whisker, r.upper_whisker, r.outliers) == (-2.75, 9.25, 1.0, 3.0, 1)


def test_correlation_with_gaps_and_constant(spark):
    df = spark.createDataFrame([(1.0, 1.0, 2.0), (2.0, 5.0, 2.0), (4.0, 4.0, 2.0), (None, 9.0, 2.0), (7.0, None, 2.0)],
                               "a double, b double, c double")
    r = {(x.col_a, x.col_b): x.r for x in profile.correlations(df, ["a", "b", "c"]).collect()}
    assert r[("a", "b")] == pytest.approx(0.576557, abs=1e-6)
    assert r[("a", "b")] == r[("b", "a")]
    assert r[("a", "a")] == pytest.approx(1.0)
    assert r[("a", "c")] is None and r[("c", "c")] is None


def test_top_values_ties_by_text(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "b", "a", "c", None, ""]], "v string")
    rows = profile.top_values(df, ["v"], 10).orderBy("rank").collect()
    assert [(r.value, r["count"]) for r in rows] == [("a", 2), ("b", 2), ("", 1), ("c", 1)]


def test_category_shares_fold_tail(spark):
    vals = ["a"] * 5 + ["b"] * 4 + ["c"] * 3 + ["d"] * 2 + ["e"] * 2 + ["f", "g"]
    rows = profile.category_shares(spark.createDataFrame([(v,) for v in vals], "v string"), ["v"], 5).orderBy("rank").collect()
    assert [(r.value, r.rank, r.transactions) for r in rows] == [
        ("a", 1, 5), ("b", 2, 4), ("c", 3, 3), ("d", 4, 2), ("e", 5, 2), ("Other", 6, 2)]
    assert sum(r.share for r in rows) == pytest.approx(1.0)


def test_rate_by_quantile_keeps_ties_together(spark):
    rows = [(float(x), int(x == 10.0)) for x in [1, 2, 2, 2, 3, 4, 10, 10]]
    df = spark.createDataFrame(rows, "x double, flag long")
    out = {r.band: r for r in profile.rate_by_quantile(df, "x", "flag", 2).collect()}
    assert (out[1].lower, out[1].upper, out[1].transactions) == (None, 2.5, 4)
    assert (out[2].lower, out[2].upper, out[2].transactions, out[2].frauds) == (2.5, None, 4, 2)
    assert out[2].fraud_rate == 0.5


def test_density_equals_the_sum_over_all_values(spark):
    rng = np.random.default_rng(0)
    values = np.concatenate([rng.normal(size=900) * 50, np.exp(3 * rng.normal(size=200)), [1e4, 3e4, 3e4]])
    df = spark.createDataFrame([(float(v), 1.0) for v in values], "a double, constant double")
    rows = profile.kernel_density(df, ["a", "constant"]).orderBy("k").collect()
    assert [r.column for r in rows] == ["a"] * 200
    width = np.std(values, ddof=1) * len(values) ** -0.2
    distances = (np.array([r.grid for r in rows])[:, None] - values) / width
    expected = np.exp(-0.5 * distances**2).sum(axis=1) / np.sqrt(2 * np.pi) / width / len(values)
    np.testing.assert_allclose([r.density for r in rows], expected, rtol=1e-8, atol=1e-290)


def test_columns_without_values_keep_their_outlier_row(spark):
    df = spark.createDataFrame([(float(v), None) for v in (1, 2, 3, 4, 100)], "a double, b double")
    rows = {r.column: tuple(r)[1:] for r in profile.outlier_counts(df, ["a", "b"]).collect()}
    assert rows == {"a": (2.0, 4.0, 2.0, -1.0, 7.0, 0, 1, 0.2), "b": (None, None, None, None, None, 0, 0, None)}
