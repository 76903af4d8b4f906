import os

import pytest

from larder.operators.sampling import head_rows, sample_exact
from larder.sources.catalog import with_file_position


def _write_files(spark, folder, chunks):
    for i, rows in enumerate(chunks):
        spark.createDataFrame(rows, "k bigint, v string").coalesce(1).write.parquet(f"{folder}/part{i}")
    return spark.read.parquet(*[f"{folder}/part{i}" for i in range(len(chunks))])


def test_head_rows_follow_file_then_row_order(spark, scratch):
    chunks = [[(i, "a")] for i in range(3)] + [[(100 + i, "b") for i in range(50)], [(200, "c"), (200, "c")]]
    df = _write_files(spark, scratch, chunks)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        head = head_rows(with_file_position(df), 10).orderBy("row_position").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r.row_position for r in head] == list(range(1, 11))
    files = sorted(os.listdir(scratch))
    assert files == ["part0", "part1", "part2", "part3", "part4"]
    assert [r.k for r in head] == [0, 1, 2, 100, 101, 102, 103, 104, 105, 106]


def test_head_rows_never_open_later_files(spark, scratch):
    """Files behind the head are broken, so reading any of them would fail."""
    folder = f"{scratch}/a b"
    spark.range(4000).repartitionByRange(40, "id").write.parquet(folder)
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    sizes = [spark.read.parquet(f"{folder}/{f}").count() for f in files]
    for f in files[21:]:
        with open(f"{folder}/{f}", "wb") as out:
            out.write(b"no parquet")
    df = with_file_position(spark.read.schema("id long").parquet(folder))
    n = sum(sizes[:6]) + 1
    assert [r.id for r in head_rows(df, n).orderBy("row_position").collect()] == list(range(n))
    with pytest.raises(Exception):
        df.count()


def test_head_rows_larger_than_table_returns_all(spark, scratch):
    df = _write_files(spark, scratch, [[(1, "x"), (1, "x")], [(2, None)]])
    head = head_rows(with_file_position(df), 1000).orderBy("row_position").collect()
    assert [(r.row_position, r.k, r.v) for r in head] == [(1, 1, "x"), (2, 1, "x"), (3, 2, None)]


def test_sample_exact_size_and_reproducibility(spark):
    df = spark.range(5000).selectExpr("id", "id % 7 AS v")
    a = sample_exact(df, 300, 42, ["id"])
    b = sample_exact(df.repartition(13), 300, 42, ["id"])
    ids_a = sorted(r.id for r in a.collect())
    ids_b = sorted(r.id for r in b.collect())
    assert len(ids_a) == 300 and ids_a == ids_b
    ids_c = sorted(r.id for r in sample_exact(df, 300, 7, ["id"]).collect())
    assert ids_c != ids_a


def test_sample_exact_draws_copies_separately(spark):
    rows = [(i, "same") for i in range(2000)]
    df = spark.createDataFrame(rows, "pos bigint, v string")
    out = sample_exact(df, 1000, 42, ["pos"]).collect()
    assert len(out) == 1000 and len({r.pos for r in out}) == 1000


def test_sample_exact_whole_table_and_failure(spark):
    df = spark.range(10)
    assert sorted(r.id for r in sample_exact(df, 10, 1, ["id"]).collect()) == list(range(10))
    with pytest.raises(ValueError):
        sample_exact(df, 11, 1, ["id"])


def test_sample_exact_is_roughly_uniform(spark):
    df = spark.range(4000)
    hits = [0] * 4
    for seed in range(20):
        for r in sample_exact(df, 400, seed, ["id"]).collect():
            hits[r.id // 1000] += 1
    assert sum(hits) == 8000
    assert all(1700 < h < 2300 for h in hits)


def test_sample_exact_band_halving_equals_full_sort(spark, monkeypatch):
    from larder.operators import sampling

    df = spark.range(20000).selectExpr("id", "id % 3 AS v")
    brute = (
        df.withColumn("_u", sampling._unit_hash(3, ["id"])).orderBy("_u", "id").limit(7000).select("id").collect()
    )
    expect = sorted(r.id for r in brute)
    assert sorted(r.id for r in sampling.sample_exact(df, 7000, 3, ["id"]).collect()) == expect
    monkeypatch.setattr(sampling, "BAND_ROW_LIMIT", 50)
    assert sorted(r.id for r in sampling.sample_exact(df, 7000, 3, ["id"]).collect()) == expect
    assert sorted(r.id for r in sampling.sample_exact(df, 20000, 3, ["id"]).collect()) == list(range(20000))


def test_head_rows_of_text_files_follow_stored_order(spark, scratch):
    from larder.sources.catalog import with_scan_order
    from larder.sources.files import read_csv, write_csv

    parts = {
        "a": [(f"a{i}", i) for i in range(7)],
        "b": [(f"b{i}", i) for i in range(3000)],
        "c": [(f"c{i}", i) for i in range(40)],
    }
    for name, rows in parts.items():
        df = spark.createDataFrame(rows, "k string, v bigint").coalesce(1)
        write_csv(df, f"{scratch}/{name}", sep="\t", **({"compression": "gzip"} if name == "a" else {}))
    expect = [k for name in "abc" for k, _ in parts[name]]
    schema = "k string, v bigint"
    for split_bytes in ("2048", None):
        if split_bytes:
            spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        try:
            scan = read_csv(spark, [f"{scratch}/{n}" for n in "abc"], schema=schema, sep="\t", multiLine=False)
            ordered = with_scan_order(scan)
            head = head_rows(ordered, 3010).orderBy("row_position").collect()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert [r.row_position for r in head] == list(range(1, 3011))
        assert [r.k for r in head] == expect[:3010]
        assert head[0].__fields__ == ["row_position", "k", "v"]
