"""Catalogue jobs compared with their DuckDB SQL over the catalogue tables."""

import math

import duckdb
import pytest

from larder.plans import catalogue

TABLES = ["food_dump", "food_products", "product_subset", "word_lines"]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sorted(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: repr(tuple(round(x, 6) if isinstance(x, float) else x for x in r)))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    root = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return root, con


def test_word_count_sql(spark, tables):
    root, con = tables
    got = {r.word: r.est_count for r in catalogue.approx_top_words(spark, root).collect()}
    counts = dict(con.execute(catalogue.WORD_COUNT_SQL).fetchall())
    total = sum(counts.values())
    c100 = sorted(counts.values(), reverse=True)[99]
    assert len(got) == 100
    for w, c in got.items():
        assert abs(c - counts[w]) <= 0.001 * total
    for w, c in counts.items():
        if c >= c100 + 0.002 * total:
            assert w in got
        if c < c100 - 0.002 * total:
            assert w not in got


def test_head_rows_in_stored_order(spark, tables):
    root, con = tables
    n = 1000
    got = catalogue.head_rows_file_order(spark, root, n).orderBy("row_position").collect()
    expect = con.execute(
        f"SELECT * FROM read_parquet('{root}/food_dump.parquet', file_row_number=true) ORDER BY file_row_number LIMIT {n}"
    ).fetchall()
    assert [r.row_position for r in got] == list(range(1, n + 1))
    assert [tuple(_norm(v) for v in r[1:]) for r in got] == [tuple(_norm(v) for v in r[:-1]) for r in expect]


def test_sample_exact_rows_laws(spark, tables):
    root, con = tables
    total = con.execute("SELECT count(*) FROM food_products").fetchone()[0]
    n = total // 3
    a = catalogue.sample_exact_rows(spark, root, n=n)
    rows = a.collect()
    assert len(rows) == n
    source = {}
    for r in con.execute("SELECT * FROM food_products").fetchall():
        key = tuple(_norm(v) for v in r)
        source[key] = source.get(key, 0) + 1
    drawn = {}
    for r in rows:
        key = tuple(_norm(v) for v in r)
        drawn[key] = drawn.get(key, 0) + 1
    assert all(source.get(k, 0) >= c for k, c in drawn.items())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        again = catalogue.sample_exact_rows(spark, root, n=n).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(repr, again)) == sorted(map(repr, rows))
    with pytest.raises(ValueError):
        catalogue.sample_exact_rows(spark, root, n=total + 1)


def test_approx_distinct_codes_within_eight_percent(spark, tables):
    root, con = tables
    exact = dict(con.execute("SELECT creator, count(DISTINCT code) FROM food_dump GROUP BY creator").fetchall())
    got = {r.creator: r.est_codes for r in catalogue.approx_distinct_codes_by_creator(spark, root).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.08 * exact[k] for k in exact)


def test_sample_does_not_depend_on_folder_or_files(spark, scratch, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.01/food_products.parquet").coalesce(1)
    rows.write.parquet(f"{scratch}/one/food_products.parquet")
    rows.write.option("maxRecordsPerFile", 400).parquet(f"{scratch}/many/food_products.parquet")
    drawn = [sorted(map(repr, catalogue.sample_exact_rows(spark, f"{scratch}/{d}", n=200).collect())) for d in ("one", "many")]
    assert drawn[0] == drawn[1]
