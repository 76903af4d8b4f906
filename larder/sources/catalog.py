"""Catalogue tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import table_path

FILE_COLUMN = "_file"
ROW_COLUMN = "_row"
BLOCK_COLUMN = "_block"
SEQ_COLUMN = "_seq"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one catalogue table."""
    return spark.read.parquet(table_path(root, name))


def load_with_position(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table with each row's stored position.

    ``_file`` is the data file's path and ``_row`` the row's index inside it,
    both taken from the Parquet reader's metadata.  They identify each copy of
    a repeated row and do not depend on how the scan is split into tasks.
    """
    df = spark.read.parquet(table_path(root, name))
    return with_file_position(df)


def with_file_position(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_row`` to a DataFrame that is a plain file scan."""
    return df.select(
        "*",
        F.col("_metadata.file_path").alias(FILE_COLUMN),
        F.col("_metadata.row_index").alias(ROW_COLUMN),
    )


def with_scan_order(df: DataFrame) -> DataFrame:
    """Add the stored order of rows of any file scan (CSV, TSV, text, ...).

    ``_file`` is the file path, ``_block`` the start of the file split the
    row was read from, and ``_seq`` an id that increases, without gaps, in
    read order within each split.  (file, block, seq) orders the rows as
    stored and does not depend on how splits are packed into tasks.  Must be
    applied directly to the scan, before any shuffle.
    """
    return df.select(
        "*",
        F.col("_metadata.file_path").alias(FILE_COLUMN),
        F.col("_metadata.file_block_start").alias(BLOCK_COLUMN),
        F.monotonically_increasing_id().alias(SEQ_COLUMN),
    )
