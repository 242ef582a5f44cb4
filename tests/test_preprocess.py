import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array

from txnrisk.models import preprocess


def test_median_fill_then_population_scaling(spark):
    df = spark.createDataFrame([(i, x) for i, x in enumerate([1.0, 2.0, 3.0, 10.0, None])], "id long, x double")
    fitted = preprocess.Preprocessing(preprocess.fit_numeric(df, ["x"]), [])
    assert fitted.numeric[0].median == 2.5
    out = [r.num__x for r in fitted.wide(df, keep=["id"]).orderBy("id").collect()]
    assert out == pytest.approx([-0.838849, -0.528164, -0.217479, 1.957315, -0.372822], abs=1e-6)


def test_constant_column_scales_to_zero(spark):
    df = spark.createDataFrame([(0.1,), (0.1,), (None,)], "x double")
    fitted = preprocess.Preprocessing(preprocess.fit_numeric(df, ["x"]), [])
    assert [r.num__x for r in fitted.wide(df).collect()] == [0.0, 0.0, 0.0]


def test_mode_ties_take_smallest(spark):
    df = spark.createDataFrame([(v, n) for v, n in [("b", 10), ("a", 2), ("b", 10), ("a", 2), (None, None)]],
                               "t string, PricingStrategy long")
    stats = {s.column: s for s in preprocess.fit_categorical(df, ["t", "PricingStrategy"])}
    assert stats["t"].mode == "a"
    assert stats["PricingStrategy"].mode == 2
    assert stats["PricingStrategy"].vocabulary == [2, 10]


def test_one_hot_layout_and_unseen_values(spark):
    fit_df = spark.createDataFrame([(2,), (10,)], "PricingStrategy long")
    fitted = preprocess.Preprocessing([], preprocess.fit_categorical(fit_df, ["PricingStrategy"]))
    assert fitted.feature_names == ["cat__PricingStrategy_2", "cat__PricingStrategy_10"]
    apply_df = spark.createDataFrame([(0, 2), (1, 10), (2, 7)], "id long, PricingStrategy long")
    rows = fitted.transform(apply_df).select("id", vector_to_array("features").alias("v")).orderBy("id").collect()
    assert [list(r.v) for r in rows] == [[1.0, 0.0], [0.0, 1.0], [0.0, 0.0]]


def test_text_values_with_quotes_and_spaces(spark):
    values = ["it's", "a`b", "airtime ", "AIRTIME", "ü"]
    df = spark.createDataFrame([(v,) for v in values], "ProductCategory string")
    fitted = preprocess.Preprocessing([], preprocess.fit_categorical(df, ["ProductCategory"]))
    assert fitted.categorical[0].vocabulary == sorted(values)
    wide = fitted.wide(df).collect()
    for r in wide:
        assert sum(r) == 1.0


def test_saved_pipeline_reloads_and_scores_identically(spark, tmp_path):
    df = spark.createDataFrame(
        [(i, float(i % 7) if i % 5 else None, ["x", "y", None][i % 3], i % 4) for i in range(60)],
        "id long, Amount double, ChannelId string, PricingStrategy long",
    )
    fitted = preprocess.fit(df, ["Amount"], ["ChannelId", "PricingStrategy"])
    fitted.save(spark, str(tmp_path / "pp"))
    before = fitted.transform(df).select("id", vector_to_array("features").alias("v")).orderBy("id").collect()
    native = PipelineModel.load(str(tmp_path / "pp" / "pipeline"))
    after = native.transform(df).select("id", vector_to_array("features").alias("v")).orderBy("id").collect()
    assert before == after
    again = preprocess.Preprocessing.load(spark, str(tmp_path / "pp"))
    assert again.feature_names == fitted.feature_names


def test_transform_never_refits(spark):
    fit_df = spark.createDataFrame([(1.0,), (3.0,)], "x double")
    fitted = preprocess.Preprocessing(preprocess.fit_numeric(fit_df, ["x"]), [])
    other = spark.createDataFrame([(100.0,), (None,)], "x double")
    out = [r.num__x for r in fitted.wide(other).collect()]
    assert out == [pytest.approx((100.0 - 2.0) / 1.0), pytest.approx(0.0)]
