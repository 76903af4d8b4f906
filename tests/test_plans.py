import uuid

import pytest
from pyspark.errors import PySparkException

from larder.plans.ingest import CatalogTables, ingest_subset
from larder.plans.subset import build_subset, clean_dump
from larder.schema import FEATURES, PRODUCT_SCHEMA
from larder.sources.catalog import with_file_position
from larder.sources.files import write_csv

from dump_rows import NAN, dump_frame, dump_row


def _dump(spark, scratch):
    rows = []
    for i in range(60):
        feats = [float((i * 7 + j) % 11) for j in range(12)]
        rows.append(dump_row(f"{1000 + i}", features=feats, name=f"p{i}"))
    rows[3] = dump_row("1003", features=None)
    rows[4] = dump_row("1004", **{"salt_100g": NAN})
    rows.append(rows[10])
    path = f"{scratch}/dump"
    dump_frame(spark, rows).coalesce(2).write.parquet(path)
    return with_file_position(spark.read.parquet(path)), rows


def test_build_subset_writes_exact_clean_sample(spark, scratch):
    dump, _ = _dump(spark, scratch)
    out = build_subset(spark, dump, f"{scratch}/subset.csv", head=50, n=20, seed=42)
    rows = out.collect()
    assert len(rows) == 20
    assert "creator" not in out.columns and "trans_fat_100g" not in out.columns
    assert dict(out.dtypes)["created_t"] == "timestamp_ntz" and dict(out.dtypes)["last_image_t"] == "bigint"
    again = build_subset(spark, dump, f"{scratch}/subset.csv", head=50, n=20, seed=42)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))
    with pytest.raises(ValueError):
        build_subset(spark, dump, f"{scratch}/subset2.csv", head=50, n=49, seed=42)


def test_clean_dump_keeps_repeats(spark, scratch):
    dump, rows = _dump(spark, scratch)
    clean = clean_dump(spark, dump.drop("_file", "_row"), f"{scratch}/clean")
    assert clean.count() == len(rows) - 2
    assert clean.filter("code = '1010'").count() == 2


def _subset_file(spark, scratch, rows):
    df = spark.createDataFrame(rows, "code string, " + ", ".join(
        f"{f.name} string" for f in PRODUCT_SCHEMA.fields[1:]))
    path = f"{scratch}/subset-{uuid.uuid4().hex[:6]}.csv"
    write_csv(df, path)
    return path


def _subset_row(code, name="n, \"q\"", created="2020-01-01 00:00:00"):
    return (code, name, created, created, created, "1.0", "2.0", "3.0", "4.0", "0.5", "1700000000") + tuple(
        str(float(j)) for j in range(12)
    )


def test_a_name_like_the_null_token_is_ingested(spark, scratch):
    path = _subset_file(spark, scratch, [_subset_row("5", name="\\N"), _subset_row("6", name="\\\\N")])
    tables = CatalogTables(f"ingest_{uuid.uuid4().hex[:8]}")
    assert ingest_subset(spark, path, tables, location=f"{scratch}/db")
    assert sorted(r.product_name for r in spark.table(tables.product_table).collect()) == ["\\N", "\\\\N"]


def test_ingest_loads_once_and_rejects_bad_rows(spark, scratch):
    good = _subset_file(spark, scratch, [_subset_row("5"), _subset_row("3"), _subset_row("3")])
    tables = CatalogTables(f"ingest_{uuid.uuid4().hex[:8]}")
    assert ingest_subset(spark, good, tables, location=f"{scratch}/db") is True
    assert ingest_subset(spark, good, tables, location=f"{scratch}/db") is False
    stored = spark.table(tables.product_table).collect()
    assert sorted(r.code for r in stored) == [3, 3, 5]
    assert str(stored[0].last_image_t) == "2023-11-14 22:13:20"
    assert spark.table(tables.prediction_table).count() == 0
    for bad in (_subset_row("1.5"), _subset_row("7", created="2020-13-01 00:00:00"), _subset_row("8", name=None)):
        path = _subset_file(spark, scratch, [_subset_row("1"), bad])
        fresh = CatalogTables(f"ingest_{uuid.uuid4().hex[:8]}")
        with pytest.raises(PySparkException):
            ingest_subset(spark, path, fresh, location=f"{scratch}/db2")
        assert spark.table(fresh.product_table).count() == 0


def _products(spark):
    rows = []
    for i in range(90):
        base = [0.0, 50.0, 100.0][i % 3]
        rows.append((i // 2, *[base + (i % 5) * 0.1 + j for j in range(12)]))
    return spark.createDataFrame(rows, "code bigint, " + ", ".join(f"{c} double" for c in FEATURES))


def test_ingest_stores_rows_sorted_by_code(spark, scratch):
    import glob

    import pyarrow.parquet as pq

    rows = [_subset_row(str(code)) for code in (50, 7, 7, 900, 3, 12, 640, 5, 88, 1)]
    path = _subset_file(spark, scratch, rows)
    tables = CatalogTables(f"sorted_{uuid.uuid4().hex[:8]}")
    location = f"{scratch}/db-sorted"
    assert ingest_subset(spark, path, tables, location=location) is True
    files = sorted(glob.glob(f"{location}/**/*.parquet", recursive=True))
    ranges = []
    for f in files:
        codes = pq.read_table(f, columns=["code"]).column("code").to_pylist()
        if codes:
            assert codes == sorted(codes)
            ranges.append((codes[0], codes[-1]))
    ranges.sort()
    assert all(hi1 <= lo2 for (_, hi1), (lo2, _) in zip(ranges, ranges[1:]))
    assert sorted(r.code for r in spark.table(tables.product_table).collect()) == [1, 3, 5, 7, 7, 12, 50, 88, 640, 900]
