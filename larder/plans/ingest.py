"""Typed ingest of the subset file into the product table.

The product table and the prediction table are created when absent.  The
subset file is loaded only when the product table holds no row, so re-runs,
even after a load that stopped part-way, change nothing.  Values fill columns
by position and are checked: malformed times, text in numeric columns,
fractional codes and nulls fail the whole load, leaving the table empty.
Rows are stored sorted by code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.times import epoch_to_timestamp
from larder.schema import PREDICTION_SCHEMA, PRODUCT_SCHEMA
from larder.sources.files import read_csv
from larder.sources.tables import (
    create_database_if_absent,
    create_table_if_absent,
    checked_value,
    load_if_empty,
    parsed_number,
    parsed_numbers,
)

# Position (0-based) of the epoch-second image time in the subset file.
IMAGE_TIME_POSITION = 10


@dataclass(frozen=True)
class CatalogTables:
    """Names of the product and prediction tables of one database."""

    database: str
    products: str = "products"
    predictions: str = "predictions"

    @property
    def product_table(self) -> str:
        return f"`{self.database}`.`{self.products}`"

    @property
    def prediction_table(self) -> str:
        return f"`{self.database}`.`{self.predictions}`"


def ensure_tables(spark: SparkSession, tables: CatalogTables, location: str | None = None) -> None:
    """Create the database and both tables unless they exist."""
    create_database_if_absent(spark, tables.database, location)
    create_table_if_absent(spark, tables.product_table, PRODUCT_SCHEMA)
    create_table_if_absent(spark, tables.prediction_table, PREDICTION_SCHEMA)


def subset_rows(raw: DataFrame) -> DataFrame:
    """Subset-file rows ready for a positional insert into the product table.

    The image time, stored as epoch seconds, becomes a zone-less UTC time;
    text in number columns is parsed strictly, and the insert checks the rest.
    """
    exprs = []
    for i, field in enumerate(raw.schema.fields):
        col = F.col(f"`{field.name}`")
        if i == IMAGE_TIME_POSITION and not isinstance(field.dataType, T.TimestampNTZType):
            parse = isinstance(field.dataType, T.StringType)
            seconds = parsed_number(col, field.name, T.LongType()) if parse else checked_value(col, field.name, field.dataType, T.LongType())
            exprs.append(epoch_to_timestamp(seconds).alias(field.name))
        else:
            exprs.append(col)
    return parsed_numbers(raw.select(*exprs), PRODUCT_SCHEMA)


def ingest_subset(
    spark: SparkSession, subset_path: str, tables: CatalogTables, location: str | None = None
) -> bool:
    """Create tables if absent and load the subset file once; returns whether
    rows were loaded.  The file is read as text, so every value's type is
    checked rather than guessed by the reader."""
    ensure_tables(spark, tables, location)
    raw = read_csv(spark, subset_path)
    return load_if_empty(spark, subset_rows(raw), tables.product_table, sort_key="code")
