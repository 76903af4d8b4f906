import pytest
from pyspark.sql import types as T

from larder.operators import cleaning


def test_select_id_and_numeric_columns_by_type(spark):
    df = spark.createDataFrame(
        [(1, "a", "t", True, 2.0, "2020-01-01")],
        "code bigint, product_name string, tags string, flag boolean, x double, when string",
    )
    out = cleaning.select_id_and_numeric_columns(df)
    assert out.columns == ["code", "product_name", "flag", "x"]


def test_drop_sparse_columns_threshold_is_strict(spark):
    rows = [(1, None, None, "a"), (2, 1.0, None, None), (3, float("nan"), 1.0, ""), (4, 2.0, None, "")]
    df = spark.createDataFrame(rows, "id bigint, half double, most double, txt string")
    # 4 rows, threshold 2: 'half' has 2 missing (null + NaN) and is dropped,
    # 'most' has 3, 'txt' has 1 (empty text is a value).
    assert cleaning.drop_sparse_columns(df).columns == ["id", "txt"]
    assert cleaning.drop_sparse_columns(df, threshold=3).columns == ["id", "half", "txt"]


def test_identifiers_are_not_exempt(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0), (1, 3.0)], "code bigint, x double")
    assert cleaning.drop_sparse_columns(df).columns == ["x"]


def test_drop_incomplete_rows(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), "b"), (None, "c"), (2.0, "")], "x double, s string")
    assert [r.s for r in cleaning.drop_incomplete_rows(df).orderBy("x").collect()] == ["a", ""]


def test_drop_incomplete_rows_on_subset_keeps_repeats(spark):
    df = spark.createDataFrame([(1.0, None), (1.0, None), (None, 2.0)], "x double, y double")
    assert cleaning.drop_incomplete_rows(df, ["x"]).count() == 2


def test_select_and_drop_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert cleaning.select_columns(df, ["c", "a"]).columns == ["c", "a"]
    assert cleaning.drop_columns(df, ["b"]).columns == ["a", "c"]


def test_missing_counts_single_pass(spark):
    df = spark.createDataFrame([(None, "x"), (float("nan"), None)], T.StructType([
        T.StructField("d", T.DoubleType()), T.StructField("s", T.StringType())]))
    counts, rows = cleaning.missing_counts(df)
    assert rows == 2 and counts == {"d": 2, "s": 1}


@pytest.mark.parametrize("threshold", [0, 1])
def test_threshold_zero_or_one_drops_everything_missing(spark, threshold):
    df = spark.createDataFrame([(1.0, None)], "a double, b double")
    kept = cleaning.drop_sparse_columns(df, threshold=threshold).columns
    assert ("a" in kept) == (threshold == 1)
    assert "b" not in kept
