"""Keeping the product table up to date with newer raw dumps.

Jobs read whole tables and write a new, complete copy; a table's readers see the old rows
until the new ones are all there.  ``*_SQL`` constants state in DuckDB SQL what a job
returns; tests compare the two.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.codes import code_number
from larder.functions.times import epoch_to_timestamp
from larder.operators.products import newer_versions, quarantined_rows, typed_products, version_periods
from larder.plans.catalogue import DUMP_TO_TYPED_PRODUCTS_SQL, NUMERIC_CODE_SQL
from larder.schema import DUMP_SCHEMA, PRODUCT_COLUMNS
from larder.session import materialised, new_run_dir, table_path, unique_name
from larder.sources.catalog import load
from larder.sources.tables import create_database_if_absent, create_table_over, replace_rows, write_sorted

log = logging.getLogger(__name__)


def merge_dump(spark: SparkSession, dump: DataFrame, product_table: str, quarantine_path: str) -> None:
    """Bring a stored product table up to date from a newer dump.

    Of each code, the dump's latest typed row is added if the table lacks the code, and
    replaces all rows of the code if it is later than every one of them.  All other rows
    stay.  Merging the same dump again changes nothing.  Dump rows that can't be typed
    are written to ``quarantine_path`` with a reason.

    The merged table is stored in order of code and takes the old one's place in one
    step.  If the job stops before that, the old table is still there, whole.
    """
    quarantined_rows(dump).write.mode("overwrite").parquet(quarantine_path)
    products = spark.table(product_table)
    newer = materialised(newer_versions(products, typed_products(dump)), "newer-versions")
    kept = products.join(newer.select("code"), "code", "left_anti").select(products.columns)
    replace_rows(spark, product_table, kept.unionByName(newer), "code")


def _product_table(spark: SparkSession, root: str) -> str:
    """A catalog table over the stored products; its files are only read."""
    database = unique_name("products")
    create_database_if_absent(spark, database, new_run_dir(spark, "products-db"))
    table = f"`{database}`.`products`"
    create_table_over(spark, table, table_path(root, "food_products"))
    return table


def merge_dump_into_products(spark: SparkSession, root: str) -> DataFrame:
    """The product table after merging the dump into it: new products added, changed ones
    replaced, the rest as it was."""
    table = _product_table(spark, root)
    quarantine = f"{new_run_dir(spark, 'merge')}/quarantine"
    merge_dump(spark, load(spark, root, "food_dump"), table, quarantine)
    log.info("merged products in %s, rows set aside in %s", table, quarantine)
    return spark.table(table)


MERGE_DUMP_INTO_PRODUCTS_SQL = f"""
WITH typed AS ({DUMP_TO_TYPED_PRODUCTS_SQL}),
candidates AS (
  SELECT * FROM typed
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY last_modified_t DESC, last_updated_t DESC,
    {', '.join(f'{c} DESC' for c in PRODUCT_COLUMNS if c not in ('code', 'last_modified_t', 'last_updated_t'))}) = 1),
stored AS (SELECT code, max(last_modified_t) AS latest FROM food_products GROUP BY code),
newer AS (SELECT c.* FROM candidates c LEFT JOIN stored s USING (code)
          WHERE s.latest IS NULL OR c.last_modified_t > s.latest)
SELECT * FROM food_products WHERE code NOT IN (SELECT code FROM newer)
UNION ALL SELECT * FROM newer
"""


def repaired_image_times(products: DataFrame, dump: DataFrame) -> DataFrame:
    """Products whose image time lies on 1970-01-01, with the latest one in the dump.

    Barcodes are compared as numbers.  A product that the dump doesn't know, or knows
    without an image time, stays as it is.
    """
    known = dump.select(code_number("code").alias("code"), "last_image_t").filter("code IS NOT NULL AND last_image_t IS NOT NULL")
    latest = known.groupBy("code").agg(F.max("last_image_t").alias("_seconds"))
    wrong = F.to_date("last_image_t") == F.lit("1970-01-01").cast("date")
    repaired = F.when(wrong & F.col("_seconds").isNotNull(), epoch_to_timestamp("_seconds")).otherwise(F.col("last_image_t"))
    joined = products.join(latest, "code", "left")
    return joined.select(*[repaired.alias(c) if c == "last_image_t" else c for c in products.columns])


def repair_image_times(spark: SparkSession, root: str) -> DataFrame:
    """The product table with its true image times, which a load in the wrong unit had
    turned into 1970; stored in order of code."""
    table = _product_table(spark, root)
    replace_rows(spark, table, repaired_image_times(spark.table(table), load(spark, root, "food_dump")), "code")
    log.info("repaired products in %s", table)
    return spark.table(table)


REPAIR_IMAGE_TIMES_SQL = f"""
WITH latest AS (SELECT CAST(trim(code, ' \t\n\r\f') AS BIGINT) AS code, max(last_image_t) AS seconds
                FROM food_dump WHERE {NUMERIC_CODE_SQL} GROUP BY 1)
SELECT {', '.join('CASE WHEN last_image_t::DATE = DATE ' + "'1970-01-01'" + ' AND seconds IS NOT NULL THEN '
                  "TIMESTAMP '1970-01-01 00:00:00' + to_seconds(seconds) ELSE last_image_t END AS last_image_t"
                  if c == 'last_image_t' else c for c in PRODUCT_COLUMNS)}
FROM food_products LEFT JOIN latest USING (code)
"""


def build_product_history(spark: SparkSession, root: str) -> DataFrame:
    """Every state of every product with the time it was valid, to read the catalogue as
    it stood at any past moment; stored in order of product."""
    path = f"{new_run_dir(spark, 'history')}/products"
    write_sorted(version_periods(load(spark, root, "food_dump")), path, "product_code")
    log.info("product history in %s", path)
    return spark.read.parquet(path)


_OTHERS = [f.name for f in DUMP_SCHEMA.fields if f.name not in ("code", "last_modified_t")]

BUILD_PRODUCT_HISTORY_SQL = f"""
WITH states AS (
  SELECT DISTINCT ltrim(trim(code, ' '), '0') AS product_code, last_modified_t, {', '.join(_OTHERS)} FROM food_dump
  QUALIFY rank() OVER (PARTITION BY product_code, last_modified_t ORDER BY last_updated_t DESC NULLS LAST) = 1),
times AS (SELECT product_code, last_modified_t, lead(last_modified_t) OVER (PARTITION BY product_code ORDER BY last_modified_t) AS until
          FROM (SELECT DISTINCT product_code, last_modified_t FROM states))
SELECT product_code, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(last_modified_t) AS valid_from,
       TIMESTAMP '1970-01-01 00:00:00' + to_seconds(until) AS valid_to, {', '.join(_OTHERS)}
FROM states JOIN times USING (product_code, last_modified_t)
"""
