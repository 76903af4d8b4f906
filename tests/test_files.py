import math

import pytest
from pyspark.sql import functions as F

from larder.sources import files

# Made-up text rows with the dirt a product dump carries.
DIRTY = [
    ("0012", "Tab\there, \"quoted\", comma", 1.5, True),
    (" 3001", "line\nbreak and\r\ncrlf", float("nan"), None),
    ("3001 ", "", None, False),
    ("x", None, 1e-300, True),
    ("émoji 🍎", "  padded  ", -0.0, False),
    ("q", "\\N-like but not null? no: literal", 0.1 + 0.2, True),
]


def _dirty(spark):
    return spark.createDataFrame(DIRTY, "code string, name string, x double, flag boolean")


def _same(a, b):
    def key(r):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)
    return sorted(map(key, a), key=repr) == sorted(map(key, b), key=repr)


def test_tsv_gzip_round_trip_is_lossless(spark, scratch):
    df = _dirty(spark)
    path = f"{scratch}/dump.tsv.gz"
    files.write_tsv_gzip(df, path)
    back = files.read_tsv_gzip(spark, path, df.schema)
    assert _same(back.collect(), df.collect())
    got = {r.code: r.name for r in back.collect()}
    assert got["3001 "] == "" and got["x"] is None
    x = {r.code: r.x for r in back.collect()}
    assert math.copysign(1.0, x["émoji 🍎"]) == -1.0 and x["q"] == 0.1 + 0.2
    import glob
    import gzip

    parts = glob.glob(f"{path}/*.gz")
    assert parts
    for part in parts:
        with gzip.open(part, "rt", encoding="utf-8") as fh:
            assert fh.readline() == "code\tname\tx\tflag\n"


def test_csv_round_trip_overwrites(spark, scratch):
    df = _dirty(spark)
    path = f"{scratch}/subset"
    files.write_csv(df, path)
    files.write_csv(df, path)
    back = files.read_csv(spark, path, schema=df.schema)
    assert back.count() == len(DIRTY)
    assert _same(back.collect(), df.collect())


def test_text_lines_keep_empty_repeated_and_carriage_returns(spark, scratch):
    lines = ["a b", "", "a b", "cr\rinside", "  ", "tab\t"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    path = f"{scratch}/lines"
    files.write_text_lines(df, path)
    back = files.read_text_lines(spark, path)
    assert sorted(r.value for r in back.collect()) == sorted(lines)


def test_csv_with_many_missing_tokens_is_typed_from_content(spark, scratch):
    rows = [
        ("0012", "1", "1.5", "x", "NA"),
        ("NA", "N/A", "NaN", "", ""),
        ("pl-1", "NULL", "None", "y", "None"),
        ("3", "-4", "2.0E-5", "NA", "NULL"),
    ]
    df = spark.createDataFrame(rows, "code string, whole string, num string, txt string, empty string")
    path = f"{scratch}/tokens.csv"
    files.write_csv(df, path, quoteAll=True)
    back = files.read_csv_missing_tokens(spark, path)
    assert dict(back.dtypes) == {"code": "string", "whole": "bigint", "num": "double", "txt": "string", "empty": "double"}
    got = sorted(back.collect(), key=lambda r: (r.code is None, r.code or ""))
    assert [tuple(r) for r in got] == [
        ("0012", 1, 1.5, "x", None),
        ("3", -4, 2.0e-5, None, None),
        ("pl-1", None, None, "y", None),
        (None, None, None, None, None),
    ]
    assert back.filter(F.isnan("num")).count() == 0


def test_texts_with_backslashes_survive(spark, scratch):
    rows = [(k, t) for k, t in enumerate(["\\N", "\\", "\\\\N", "a\\N", "", None, "\\\"x\\"])]
    df = spark.createDataFrame(rows, "k int, t string")
    files.write_csv(df, f"{scratch}/csv")
    files.write_tsv_gzip(df, f"{scratch}/tsv")
    assert sorted(map(tuple, files.read_csv(spark, f"{scratch}/csv", df.schema).collect())) == rows
    assert sorted(map(tuple, files.read_tsv_gzip(spark, f"{scratch}/tsv", df.schema).collect())) == rows


def test_typed_read_takes_every_missing_token_and_fails_on_others(spark, scratch):
    from larder.schema import MISSING_TOKENS

    rows = [("a", "1"), ("\\N", "2.5"), (" NA", "NaN"), *[(t, t) for t in MISSING_TOKENS], (None, None)]
    df = spark.createDataFrame(rows, "name string, x string")
    schema = spark.createDataFrame([], "name string, x double").schema
    write = lambda rows, path: files.write_csv(rows, path, escaped=False, nullValue="", emptyValue="")
    write(df, f"{scratch}/tokens")
    found = files.read_typed_missing_tokens(spark, f"{scratch}/tokens", schema).collect()
    assert sorted(map(tuple, found), key=repr) == sorted([("a", 1.0), ("\\N", 2.5), (" NA", None), *[(None, None)] * (len(MISSING_TOKENS) + 1)], key=repr)
    write(spark.createDataFrame([("a", "1,5")], "name string, x string"), f"{scratch}/wrong")
    with pytest.raises(Exception, match="not a double for column x"):
        files.read_typed_missing_tokens(spark, f"{scratch}/wrong", schema).collect()
