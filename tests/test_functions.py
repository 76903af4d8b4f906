import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import types as T

from larder.functions import (
    code_is_numeric,
    code_is_padded,
    code_number,
    epoch_to_timestamp,
    is_missing,
    parse_wall_time,
    split_lines,
    split_on_spaces,
)


def test_epoch_seconds_give_utc_wall_time_in_any_session_zone(spark):
    df = spark.createDataFrame([(1700000000,), (None,), (0,)], "t bigint")
    rows = df.select(epoch_to_timestamp("t").alias("ts")).collect()
    assert rows[0].ts == dt.datetime(2023, 11, 14, 22, 13, 20)
    assert rows[1].ts is None
    assert rows[2].ts == dt.datetime(1970, 1, 1)
    assert df.select(epoch_to_timestamp("t")).schema[0].dataType == T.TimestampNTZType()


def test_nanosecond_unit_reproduces_legacy_load(spark):
    df = spark.createDataFrame([(1700000000,), (2_500_000_000,)], "t bigint")
    rows = df.select(epoch_to_timestamp("t", "ns").alias("ts")).collect()
    assert rows[0].ts == dt.datetime(1970, 1, 1, 0, 0, 1)
    assert rows[1].ts == dt.datetime(1970, 1, 1, 0, 0, 2)


def test_unknown_unit_is_rejected():
    with pytest.raises(ValueError):
        epoch_to_timestamp("t", "days")


def test_parse_wall_time_keeps_the_wall_time(spark):
    df = spark.createDataFrame([("2023-11-14 22:13:20",), (None,)], "s string")
    rows = df.select(parse_wall_time("s").alias("ts")).collect()
    assert rows[0].ts == dt.datetime(2023, 11, 14, 22, 13, 20)
    assert rows[1].ts is None


@pytest.mark.parametrize("bad", ["x", "2023-02-30 00:00:00", "2023-11-14", "2023-11-14T22:13:20", " 2023-11-14 22:13:20"])
def test_parse_wall_time_fails_on_malformed_text(spark, bad):
    df = spark.createDataFrame([(bad,)], "s string")
    with pytest.raises(PySparkException):
        df.select(parse_wall_time("s")).collect()


def test_parse_wall_time_fails_in_non_ansi_mode_too(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        df = spark.createDataFrame([("not a time",)], "s string")
        with pytest.raises(PySparkException):
            df.select(parse_wall_time("s")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_code_rules(spark):
    rows = [("0012",), (" 3001",), ("3001 ",), ("pl-00-1",), ("1234567890123456789",), ("",), (None,), ("\t42",)]
    df = spark.createDataFrame(rows, "code string")
    got = df.select(
        code_is_numeric("code").alias("n"), code_is_padded("code").alias("p"), code_number("code").alias("v")
    ).collect()
    assert [(r.n, r.p, r.v) for r in got] == [
        (True, False, 12),
        (True, True, 3001),
        (True, True, 3001),
        (False, False, None),
        (False, False, None),
        (False, False, None),
        (False, False, None),
        (True, True, 42),
    ]


def test_split_on_spaces_keeps_empty_tokens(spark):
    df = spark.createDataFrame([("a  b ",), ("",), ("x\ty",)], "v string")
    got = [r[0] for r in df.select(split_on_spaces("v")).collect()]
    assert got == [["a", "", "b", ""], [""], ["x\ty"]]


def test_split_lines(spark):
    df = spark.createDataFrame([("a\nb\r\nc\rd",)], "v string")
    assert df.select(split_lines("v")).first()[0] == ["a", "b", "c", "d"]


def test_missing_means_null_or_nan_but_not_empty_text(spark):
    df = spark.createDataFrame([(1.0, "x"), (float("nan"), ""), (None, None)], "d double, s string")
    got = df.select(
        is_missing("d", T.DoubleType()).alias("d"), is_missing("s", T.StringType()).alias("s")
    ).collect()
    assert [(r.d, r.s) for r in got] == [(False, False), (True, False), (True, True)]
