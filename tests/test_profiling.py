import random

import pytest
from pyspark.errors import PySparkException

from larder.operators import profiling


def test_count_missing_and_profile_agree(spark):
    df = spark.createDataFrame(
        [("a", 1.0, True), (None, float("nan"), None), ("", None, False)], "s string, d double, b boolean"
    )
    missing = {r.column_name: r.missing_count for r in profiling.count_missing_values(df).collect()}
    assert missing == {"s": 1, "d": 2, "b": 1}
    profile = profiling.profile_columns(df).orderBy("position").collect()
    assert [(r.position, r.column_name, r.data_type, r.present_count) for r in profile] == [
        (1, "s", "string", 2),
        (2, "d", "double", 1),
        (3, "b", "boolean", 2),
    ]
    for r in profile:
        assert r.present_count + missing[r.column_name] == 3


def test_count_table_rows(spark):
    a = spark.range(5)
    b = spark.createDataFrame([(1,), (1,)], "x int")
    got = {r.table_name: r.row_count for r in profiling.count_table_rows({"a": a, "b": b}).collect()}
    assert got == {"a": 5, "b": 2}


def test_feature_summary_single_row_std_is_zero(spark):
    df = spark.createDataFrame([(2.0, 5.0)], "x double, y double")
    rows = profiling.feature_summary(df, ["x", "y"]).orderBy("position").collect()
    assert [(r.feature, r.min_value, r.max_value, r.mean_value, r.std_dev) for r in rows] == [
        ("x", 2.0, 2.0, 2.0, 0.0),
        ("y", 5.0, 5.0, 5.0, 0.0),
    ]


def test_feature_std_devs_are_sample_deviations(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, y double")
    rows = profiling.feature_std_devs(df, ["x", "y"]).orderBy("position").collect()
    assert [r.std_dev for r in rows] == [1.0, 0.0]


def test_feature_std_devs_fail_on_empty_input(spark):
    df = spark.createDataFrame([], "x double")
    with pytest.raises(PySparkException):
        profiling.feature_std_devs(df, ["x"]).collect()


def test_feature_std_devs_fail_on_nan(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),)], "x double")
    with pytest.raises(PySparkException):
        profiling.feature_std_devs(df, ["x"]).collect()


def test_approx_quantiles_within_rank_error(spark):
    rng = random.Random(7)
    values = [rng.choice([0.0, 1.0, 2.5]) if i % 3 == 0 else rng.gauss(10, 5) for i in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = profiling.approx_quantiles(df, ["x"], accuracy=10_000).collect()
    n = len(values)
    for r in rows:
        assert r.value in values
        below = sum(v < r.value for v in values)
        at_or_below = sum(v <= r.value for v in values)
        assert below <= r.q * n + 0.01 * n
        assert at_or_below >= r.q * n - 0.01 * n


def test_approx_distinct_by_within_error_on_skewed_groups(spark):
    rows = [("hot", f"c{i % 3000}") for i in range(20000)]
    rows += [(f"u{i % 50}", f" c{i}") for i in range(2000)] + [(None, "x"), (None, "y")]
    df = spark.createDataFrame(rows, "creator string, code string")
    got = {r.creator: r.est for r in profiling.approx_distinct_by(df, "creator", "code", 0.01, "est").collect()}
    assert abs(got["hot"] - 3000) <= 0.08 * 3000
    assert got[None] == 2
    assert all(abs(got[f"u{i}"] - 40) <= 0.08 * 40 for i in range(50))


def test_feature_correlations_match_numpy(spark):
    import numpy as np

    rng = np.random.default_rng(4)
    x = rng.normal(size=200)
    data = np.column_stack([x, 2 * x + rng.normal(scale=0.1, size=200), rng.normal(size=200), np.full(200, 3.0)])
    df = spark.createDataFrame([tuple(map(float, r)) for r in data], "a double, b double, c double, d double")
    got = {(r.feature_a, r.feature_b): r.correlation for r in profiling.feature_correlations(df, ["a", "b", "c", "d"]).collect()}
    assert len(got) == 6
    ref = np.corrcoef(data[:, :3], rowvar=False)
    assert got[("a", "b")] == pytest.approx(ref[0, 1], rel=1e-12)
    assert got[("b", "c")] == pytest.approx(ref[1, 2], rel=1e-9)
    assert got[("a", "d")] is None
