import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import types as T

from larder.sources import tables

SCHEMA = T.StructType([
    T.StructField("c01", T.LongType()),
    T.StructField("c02", T.StringType()),
    T.StructField("c03", T.DoubleType()),
    T.StructField("c04", T.TimestampNTZType()),
])


def _table(spark, scratch):
    db = f"t_{uuid.uuid4().hex[:8]}"
    tables.create_database_if_absent(spark, db, f"{scratch}/db")
    name = f"`{db}`.`target`"
    tables.create_table_if_absent(spark, name, SCHEMA)
    tables.create_table_if_absent(spark, name, SCHEMA)
    return name


def test_text_is_parsed_only_when_asked(spark, scratch):
    name = _table(spark, scratch)
    src = spark.createDataFrame(
        [("7", "a", "1.25", "2020-01-02 03:04:05"), ("-8", "", "2", "2021-12-31 23:59:59")],
        "x string, y string, z string, w string",
    )
    with pytest.raises(TypeError):
        tables.insert_typed(spark, src, name)
    assert spark.table(name).count() == 0
    tables.insert_typed(spark, tables.parsed_numbers(src, SCHEMA), name)
    rows = sorted(spark.table(name).collect())
    assert [(r.c01, r.c02, r.c03) for r in rows] == [(-8, "", 2.0), (7, "a", 1.25)]
    assert str(rows[1].c04) == "2020-01-02 03:04:05"


@pytest.mark.parametrize(
    "row",
    [
        ("1.5", "a", "1", "2020-01-01 00:00:00"),
        ("abc", "a", "1", "2020-01-01 00:00:00"),
        (" 7 ", "a", "1", "2020-01-01 00:00:00"),
        ("1", "a", "12d", "2020-01-01 00:00:00"),
        ("1", None, "1", "2020-01-01 00:00:00"),
        ("1", "a", "one", "2020-01-01 00:00:00"),
        ("1", "a", "1", "2020-01-01"),
        ("1", "a", "NaN", "2020-01-01 00:00:00"),
    ],
)
def test_wrong_values_fail_and_leave_the_table_empty(spark, scratch, row):
    name = _table(spark, scratch)
    good = [("2", "b", "3", "2020-01-01 00:00:00")] * 50
    src = spark.createDataFrame(good + [row], "x string, y string, z string, w string").repartition(4)
    with pytest.raises(PySparkException):
        tables.insert_typed(spark, tables.parsed_numbers(src, SCHEMA), name)
    assert spark.table(name).count() == 0


def test_double_fraction_into_bigint_fails(spark, scratch):
    name = _table(spark, scratch)
    src = spark.createDataFrame([(1.5, "a", 1.0, "2020-01-01 00:00:00")], "a double, b string, c double, d string")
    with pytest.raises(PySparkException):
        tables.insert_typed(spark, src, name)
    whole = spark.createDataFrame([(2.0, "a", 1.0, "2020-01-01 00:00:00")], "a double, b string, c double, d string")
    tables.insert_typed(spark, whole, name)
    assert spark.table(name).first().c01 == 2


def test_column_count_must_match(spark, scratch):
    name = _table(spark, scratch)
    with pytest.raises(ValueError):
        tables.insert_typed(spark, spark.createDataFrame([(1,)], "a bigint"), name)


def test_load_if_empty_loads_once(spark, scratch):
    name = _table(spark, scratch)
    src = spark.createDataFrame([(1, "a", 1.0, "2020-01-01 00:00:00")] * 3, "a bigint, b string, c double, d string")
    assert tables.load_if_empty(spark, src, name) is True
    assert tables.load_if_empty(spark, src, name) is False
    assert spark.table(name).count() == 3


def test_write_sorted_files_have_disjoint_ascending_ranges(spark, scratch):
    rows = [(i % 97, f"r{i}") for i in range(3000)] + [(50, "hot")] * 3000
    df = spark.createDataFrame(rows, "code bigint, v string").repartition(7)
    path = f"{scratch}/sorted"
    tables.write_sorted(df, path, "code", num_partitions=8)
    back = spark.read.parquet(path)
    assert back.count() == 6000
    ranges = []
    import glob

    for f in sorted(glob.glob(f"{path}/*.parquet")):
        codes = pq.read_table(f, columns=["code"]).column("code").to_pylist()
        if not codes:
            continue
        assert codes == sorted(codes)
        ranges.append((codes[0], codes[-1]))
    ranges.sort()
    for (lo1, hi1), (lo2, hi2) in zip(ranges, ranges[1:]):
        assert hi1 <= lo2
    assert sum(1 for lo, hi in ranges if lo <= 50 <= hi) >= 2


def test_appends_sorted_by_label_split_a_large_one(spark, scratch):
    """Two appends; most rows of each have one label."""
    import glob

    create_table = "CREATE TABLE {} (code BIGINT, prediction BIGINT) USING parquet LOCATION '{}'"
    name = f"labels_{uuid.uuid4().hex[:8]}"
    spark.sql(create_table.format(name, f"{scratch}/labels"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    seen = set()
    try:
        for shift in (0, 5):
            rows = spark.range(4000).selectExpr("id AS code", f"IF(id % 4 = 0, id % 9, 3) + {shift} AS prediction")
            tables.append_sorted(rows, name, "prediction")
            new = set(glob.glob(f"{scratch}/labels/*.parquet")) - seen
            seen |= new
            labels = [pq.read_table(f, columns=["prediction"]).column("prediction").to_pylist() for f in new]
            assert all(x == sorted(x) for x in labels)
            ranges = sorted((x[0], x[-1]) for x in labels if x)
            assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:])) and len(ranges) > 4
            assert sum(low <= 3 + shift <= high for low, high in ranges) > 2
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert spark.table(name).count() == 8000
