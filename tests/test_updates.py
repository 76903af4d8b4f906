"""Merging dumps into a stored product table, on rows that the tests make up."""

import pytest
from pyspark.sql import functions as F

from larder.operators.products import typed_products, version_periods
from larder.plans.updates import merge_dump, repaired_image_times
from larder.session import unique_name
from larder.sources.tables import create_database_if_absent, create_table_over

from dump_rows import NAN, dump_frame, dump_row


@pytest.fixture()
def stored(spark, scratch):
    """A product table made from dump rows."""

    def store(rows):
        database = unique_name("merge")
        create_database_if_absent(spark, database, f"{scratch}/{database}")
        typed_products(dump_frame(spark, rows)).write.parquet(f"{scratch}/products")
        create_table_over(spark, f"`{database}`.`products`", f"{scratch}/products")
        return f"`{database}`.`products`"

    return store


def content(spark, table):
    return sorted((r["code"], r["product_name"], r["last_modified_t"].year) for r in spark.table(table).collect())


LATER, LATEST = 1_650_000_000, 1_700_000_000


def test_merge_adds_and_replaces(spark, stored, scratch):
    table = stored([dump_row("1", name="old"), dump_row("1", name="old, too"), dump_row("2", name="kept", modified=LATEST), dump_row("2", name="kept"), dump_row("3", name="alone")])
    rows = [
        dump_row(" 001", name="new", modified=LATER),
        dump_row("1", name="newest", modified=LATEST),
        dump_row("1", name="newest, updated", modified=LATEST, updated=LATEST),
        dump_row("2", name="as late as one row", modified=LATEST),
        dump_row("4", name="added"),
        dump_row("4", name="added"),
        dump_row("shop", name="not typed"),
        dump_row("5", name="not typed", features=NAN),
    ]
    merge_dump(spark, dump_frame(spark, rows).repartition(3), table, f"{scratch}/aside")
    merged = [(1, "newest, updated", 2023), (2, "kept", 2020), (2, "kept", 2023), (3, "alone", 2020), (4, "added", 2020)]
    assert content(spark, table) == merged
    assert {r["reason"] for r in spark.read.parquet(f"{scratch}/aside").collect()} == {"code_not_numeric", "value_missing"}
    merge_dump(spark, dump_frame(spark, rows), table, f"{scratch}/aside")
    assert content(spark, table) == merged
    assert spark.read.parquet(f"{scratch}/products").count() == 5


def test_a_merge_that_stops_leaves_the_old_table(spark, stored, scratch):
    table = stored([dump_row("1", name="old")])
    broken = dump_frame(spark, [dump_row("1", name="new", modified=LATEST)])
    broken = broken.withColumn("serving_quantity", F.when(F.col("code") == "1", F.raise_error("lost")).cast("double"))
    with pytest.raises(Exception, match="lost"):
        merge_dump(spark, broken, table, f"{scratch}/aside")
    assert content(spark, table) == [(1, "old", 2020)]


@pytest.fixture()
def many_files(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_merged_files_follow_the_code(spark, stored, scratch, many_files):
    table = stored([dump_row(str(k)) for k in range(500)])
    merge_dump(spark, dump_frame(spark, [dump_row(str(k)) for k in range(400, 900)]), table, f"{scratch}/aside")
    files = spark.table(table).groupBy(F.input_file_name()).agg(F.min("code").alias("low"), F.max("code").alias("high")).orderBy("low").collect()
    assert len(files) > 1 and all(a["high"] < b["low"] for a, b in zip(files, files[1:]))
    assert spark.table(table).count() == 900


def test_image_times_are_looked_up_by_number(spark):
    products = typed_products(dump_frame(spark, [dump_row("1", last_image_t=1), dump_row("2", last_image_t=1), dump_row("3", last_image_t=LATER)]))
    dump = dump_frame(spark, [dump_row(" 01", last_image_t=LATEST), dump_row("1", last_image_t=None), dump_row("1", last_image_t=5), dump_row("2", last_image_t=None), dump_row("3")])
    once = repaired_image_times(products, dump)
    assert {r["code"]: r["last_image_t"].year for r in once.collect()} == {1: 2023, 2: 1970, 3: 2022}
    assert sorted(repaired_image_times(once, dump).collect()) == sorted(once.collect())


def test_versions_follow_each_other(spark):
    rows = [
        dump_row("007", name="first", modified=1000, updated=None), dump_row(" 7", name="corrected", modified=1000, updated=5),
        dump_row("7", name="second", modified=2000), dump_row("7", name="second", modified=2000), dump_row("7 ", name="Second", modified=2000),
        dump_row("0", name="zero", modified=10), dump_row("shop 7", name="other", modified=10, features=NAN),
    ]
    seconds = lambda t: t and (t.minute * 60 + t.second)
    found = version_periods(dump_frame(spark, rows)).collect()
    assert sorted((r["product_code"], r["product_name"], seconds(r["valid_from"]), seconds(r["valid_to"])) for r in found if r["valid_to"]) == [("7", "corrected", 1000, 2000)]
    assert sorted((r["product_code"], r["product_name"]) for r in found if not r["valid_to"]) == [("", "zero"), ("7", "Second"), ("7", "second"), ("shop 7", "other")]
