"""Session-catalog tables: creation, typed positional inserts, guarded loads
and storage sorted by a key.

Parquet tables do not enforce NOT NULL, and a positional insert would
silently truncate 1.5 to 1, so ``insert_typed`` checks every value with
expressions that fail the write job.  A failed job commits no file, so the
target keeps the rows it had.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.guards import fail_if
from larder.functions.times import parse_wall_time
from larder.schema import ddl
from larder.session import new_run_dir

_WHOLE_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_MAX_EXACT_DOUBLE = float(2**53)


def create_database_if_absent(spark: SparkSession, database: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def create_table_if_absent(spark: SparkSession, table: str, schema: T.StructType) -> None:
    """Create a Parquet table with the given columns unless one exists."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl(schema)}) USING parquet")


def create_table_over(spark: SparkSession, table: str, path: str) -> None:
    """Create a table over existing Parquet files, which stay where they are."""
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")


def table_is_empty(spark: SparkSession, table: str) -> bool:
    """True when the table holds no row; reads at most one row."""
    return spark.table(table).isEmpty()


def checked_value(source: Column, name: str, source_type: T.DataType, target_type: T.DataType) -> Column:
    """``source`` as ``target_type``, failing the job where it does not fit.

    Missing values (null, or NaN) never fit.  Text never fills a number column
    (see ``parsed_number``), doubles fill integer columns only when whole, and
    bigints fill double columns only when exactly representable.
    """
    label = f"value for column {name}"
    missing = source.isNull()
    if isinstance(source_type, (T.DoubleType, T.FloatType)):
        missing = missing | F.isnan(source)
    if source_type == target_type:
        return fail_if(missing, source, f"null or NaN {label}")

    if isinstance(source_type, T.StringType):
        if isinstance(target_type, T.TimestampNTZType):
            return fail_if(missing, parse_wall_time(source), f"null {label}")
        raise TypeError(f"cannot insert text into {target_type.simpleString()} column {name}")

    if isinstance(source_type, (T.DoubleType, T.FloatType)) and isinstance(target_type, T.LongType):
        whole = (source == F.floor(source)) & (F.abs(source) < F.lit(9.2e18))
        return fail_if(missing | ~whole, source.cast("bigint"), f"fraction or out-of-range {label}")

    if isinstance(source_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        if isinstance(target_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            value = source.try_cast(target_type)
            return fail_if(missing | value.isNull(), value, f"out-of-range {label}")
        if isinstance(target_type, T.DoubleType):
            exact = F.abs(source.cast("double")) <= F.lit(_MAX_EXACT_DOUBLE)
            return fail_if(missing | ~exact, source.cast("double"), f"inexact {label}")

    raise TypeError(
        f"cannot insert {source_type.simpleString()} into {target_type.simpleString()} column {name}"
    )


def parsed_number(source: Column, name: str, target_type: T.DataType) -> Column:
    """The number that a text spells in plain digits, failing the job otherwise.

    White space around it, type suffixes such as ``12d``, NaN and nulls fail.
    """
    pattern = _DECIMAL_TEXT if isinstance(target_type, (T.DoubleType, T.FloatType)) else _WHOLE_TEXT
    value = source.try_cast(target_type)
    bad = source.isNull() | ~source.rlike(pattern) | value.isNull()
    found = F.coalesce(source, F.lit("NULL"))
    return fail_if(bad, value, F.concat(F.lit(f"not a {target_type.simpleString()} for column {name}: "), found))


def parsed_numbers(df: DataFrame, target: T.StructType) -> DataFrame:
    """Text columns of ``df`` as numbers where ``target`` has one at their position."""
    pairs = zip(df.schema.fields, target.fields, strict=True)
    return df.select(*[
        (parsed_number(F.col(f"`{f.name}`"), f.name, t.dataType).alias(f.name)
         if isinstance(f.dataType, T.StringType) and isinstance(t.dataType, T.NumericType) else F.col(f"`{f.name}`"))
        for f, t in pairs
    ])


def typed_for_table(df: DataFrame, target: T.StructType) -> DataFrame:
    """Match ``df`` to ``target`` by position, checking every value."""
    if len(df.columns) != len(target.fields):
        raise ValueError(f"{len(df.columns)} source columns for {len(target.fields)} target columns")
    exprs = [
        checked_value(F.col(f"`{src.name}`"), tgt.name, src.dataType, tgt.dataType).alias(tgt.name)
        for src, tgt in zip(df.schema.fields, target.fields)
    ]
    return df.select(*exprs)


def sorted_by(df: DataFrame, key: str, num_partitions: int | None = None) -> DataFrame:
    """Range-partition and sort rows by ``key`` so files cover disjoint ranges.

    A row hash is a second range key, so a key value holding a large share
    of the rows spreads over neighbouring files instead of one task; such
    files share only that boundary value.  The hash is deterministic, so a
    retried task sends every row to the same file again.
    """
    spread = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    parts = [F.col(f"`{key}`"), spread]
    ranged = df.repartitionByRange(num_partitions, *parts) if num_partitions else df.repartitionByRange(*parts)
    return ranged.sortWithinPartitions(F.col(f"`{key}`"))


def insert_typed(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    sort_key: str | None = None,
) -> None:
    """Insert ``df`` into ``table`` by column position, rejecting wrong types.

    With ``sort_key`` (a target column name) the rows are stored sorted by it.
    """
    target = spark.table(table).schema
    typed = typed_for_table(df, target)
    if sort_key is not None:
        typed = sorted_by(typed, sort_key)
    typed.write.insertInto(table)


def append_sorted(df: DataFrame, table: str, key: str) -> None:
    """Append rows in files sorted by ``key``, leaving the rows already there.

    The files of one append share no key but at their ends; a key with many rows fills
    several files.
    """
    sorted_by(df, key).write.insertInto(table)


def load_if_empty(spark: SparkSession, source: DataFrame, table: str, sort_key: str | None = None) -> bool:
    """Insert ``source`` only when ``table`` has no row; return whether it did.

    An existing empty table is loaded.  A table holding any row, even from a
    load that stopped part-way, is left exactly as it is.  Assumes a single
    writer, as the check and the insert are separate steps.
    """
    if not table_is_empty(spark, table):
        return False
    insert_typed(spark, source, table, sort_key=sort_key)
    return True


def write_sorted(
    df: DataFrame, path: str, key: str, num_partitions: int | None = None, mode: str = "overwrite"
) -> None:
    """Store rows as Parquet files sorted by ``key`` with disjoint key ranges,
    so readers can skip files by the key's min/max statistics."""
    sorted_by(df, key, num_partitions).write.mode(mode).parquet(path)


def replace_rows(spark: SparkSession, table: str, df: DataFrame, key: str) -> None:
    """Put new rows in the place of all rows of a table, in one step.

    ``df`` may read the table itself.  The rows are written to a new folder, sorted by
    ``key``, and the catalog then points the table there.  Until that moment, and if the job
    stops before it, the table has its old rows.  The old files are left to whoever owns
    them, so queries that still read them can finish.
    """
    path = f"{new_run_dir(spark, 'table-rows')}/rows"
    write_sorted(df, path, key)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)
