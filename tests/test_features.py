import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array

from larder.operators import features


def test_assemble_keeps_order_and_fails_on_missing(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0)], "code bigint, a double, b double")
    assert features.assemble_features(df, ["b", "a"]).first().features == [2.0, 1.0]
    for bad in (None, float("nan")):
        df = spark.createDataFrame([(1, 1.0, bad)], "code bigint, a double, b double")
        with pytest.raises(PySparkException):
            features.assemble_features(df, ["a", "b"]).collect()


def test_scaling_divides_without_centring(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 2.0, 5.0), (3, 3.0, 5.0)], "code bigint, x double, y double")
    assert features.fit_scaler(df, ["x", "y"]) == [1.0, 0.0]
    out = {r.code: r.scaled_features for r in features.scale_features(df, ["x", "y"]).collect()}
    assert out == {1: [1.0, 0.0], 2: [2.0, 0.0], 3: [3.0, 0.0]}


def test_single_row_scales_to_zero_and_empty_fails(spark):
    one = spark.createDataFrame([(1, 4.0)], "code bigint, x double")
    assert features.scale_features(one, ["x"]).first().scaled_features == [0.0]
    empty = spark.createDataFrame([], "code bigint, x double")
    with pytest.raises(PySparkException):
        features.fit_scaler(empty, ["x"])


def test_matches_spark_ml_standard_scaler(spark):
    rng = np.random.default_rng(3)
    data = rng.normal(size=(300, 4)) * [1, 10, 100, 1e-3]
    rows = [(i, *map(float, r)) for i, r in enumerate(data)]
    df = spark.createDataFrame(rows, "code bigint, a double, b double, c double, d double")
    cols = ["a", "b", "c", "d"]
    ours = {r.code: r.scaled_features for r in features.scale_features(df, cols).collect()}
    assembled = VectorAssembler(inputCols=cols, outputCol="f").transform(df)
    model = StandardScaler(inputCol="f", outputCol="s", withMean=False, withStd=True).fit(assembled)
    theirs = {r.code: r.s for r in model.transform(assembled).select("code", vector_to_array("s").alias("s")).collect()}
    for k in ours:
        assert np.allclose(ours[k], theirs[k], rtol=1e-12)
    assert np.allclose(features.fit_scaler(df, cols), data.std(axis=0, ddof=1), rtol=1e-12)


def test_scale_features_with_raw_array(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 3.0)], "code bigint, x double")
    row = features.scale_features(df, ["x"], with_raw="features").orderBy("code").first()
    assert row.features == [1.0] and row.scaled_features == [pytest.approx(1 / np.std([1, 3], ddof=1))]
