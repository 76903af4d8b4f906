"""Delimited text and plain text files.

CSV conventions used throughout:

* quotes are doubled inside quoted fields (``escape='"'``) and quoted fields
  may span lines (``multiLine``), so text with commas, tabs, quotes and line
  breaks survives;
* surrounding white space is neither trimmed on write nor on read;
* zone-less times are written as ``yyyy-MM-dd HH:mm:ss``;
* a null is written as ``\\N`` and an empty string as ``""``, so the two stay
  apart; on read an unquoted empty field is null as well;
* a text that starts with a backslash gets a second one in the file, so the text
  ``\\N`` isn't taken for a null.  Files from elsewhere are read, and files for
  others written, with ``escaped=False``.

Gzip and multi-line files cannot be split, so each file is read by one task;
writers therefore produce one file per partition and readers parallelise over
files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.guards import fail_if
from larder.schema import MISSING_TOKENS

WALL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Written for a null when empty text must stay distinct from null.
NULL_TOKEN = "\\N"

_COMMON = {
    "nullValue": NULL_TOKEN,
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": WALL_TIME_FORMAT,
}


def _texts_replaced(df: DataFrame, prefix: str, change) -> DataFrame:
    """Apply ``change`` to all texts that start with ``prefix``."""
    texts = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    columns = {c: F.col(f"`{c}`") for c in df.columns}
    return df.select(*[F.when(v.startswith(prefix), change(v)).otherwise(v).alias(c) if c in texts else v for c, v in columns.items()])


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", escaped: bool = True, **options) -> None:
    """Write a headed CSV file set without an index, replacing old output."""
    if escaped:
        df = _texts_replaced(df, "\\", lambda v: F.concat(F.lit("\\"), v))
    df.write.mode(mode).options(header=True, **_COMMON).options(**options).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    infer_schema: bool = False,
    escaped: bool = True,
    **options,
) -> DataFrame:
    """Read a headed CSV file set.

    With a schema the columns are typed as given; otherwise every column is
    text unless ``infer_schema`` asks Spark to sample types from the data.
    """
    reader = spark.read.options(header=True, multiLine=True, mode="FAILFAST", **_COMMON)
    reader = reader.options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer_schema:
        reader = reader.option("inferSchema", True)
    rows = reader.csv(path)
    return _texts_replaced(rows, "\\\\", lambda v: v.substr(F.lit(2), F.length(v))) if escaped else rows


def write_tsv_gzip(df: DataFrame, path: str, mode: str = "overwrite", escaped: bool = True) -> None:
    """Write gzipped, tab-separated text with a header line.

    Doubles use Java's round-trip decimal form and NaN is written as ``NaN``,
    so numbers come back bit for bit.
    """
    write_csv(df, path, mode=mode, escaped=escaped, sep="\t", compression="gzip")


def read_tsv_gzip(spark: SparkSession, path: str, schema: T.StructType, escaped: bool = True) -> DataFrame:
    """Read gzipped tab-separated text written by ``write_tsv_gzip``."""
    return read_csv(spark, path, schema=schema, escaped=escaped, sep="\t")


def write_text_lines(df: DataFrame, path: str, column: str = "value", mode: str = "overwrite") -> None:
    """Write one line per row, each ended by a single line feed."""
    df.select(F.col(column).alias("value")).write.mode(mode).option("lineSep", "\n").text(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per line (column ``value``).

    Lines end at a line feed only, so carriage returns inside a line are
    kept; empty and repeated lines each give a row.
    """
    return spark.read.option("lineSep", "\n").text(path)


def read_csv_missing_tokens(
    spark: SparkSession,
    path: str,
    tokens: tuple[str, ...] = MISSING_TOKENS,
    **options,
) -> DataFrame:
    """Read a headed CSV whose missing values are written as several tokens.

    Spark's ``nullValue`` accepts one token, so every field is first read as
    text and each token becomes null.  Column types then come from one
    aggregation over the whole file: a column whose present values are all
    whole numbers becomes bigint, one whose values all parse as numbers
    becomes double, and any other column stays text.  A column with no
    present value becomes double, all null.
    """
    raw = read_csv(spark, path, **options)
    token_list = list(tokens)
    cleaned = raw.select(
        *[
            F.when(F.col(f"`{c}`").isin(token_list), F.lit(None).cast("string")).otherwise(F.col(f"`{c}`")).alias(c)
            for c in raw.columns
        ]
    )
    whole = r"^[+-]?[0-9]+$"
    decimal = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    checks = []
    for c in cleaned.columns:
        col = F.col(f"`{c}`")
        checks += [
            F.count(col).alias(f"{c}__present"),
            F.count_if(col.isNotNull() & ~(col.rlike(whole) & col.try_cast("bigint").isNotNull())).alias(
                f"{c}__not_whole"
            ),
            F.count_if(col.isNotNull() & ~(col.rlike(decimal) & col.try_cast("double").isNotNull())).alias(f"{c}__not_number"),
        ]
    counts = cleaned.agg(*checks).first().asDict()
    typed = []
    for c in cleaned.columns:
        col = F.col(f"`{c}`")
        if counts[f"{c}__present"] == 0:
            typed.append(col.cast("double").alias(c))
        elif counts[f"{c}__not_whole"] == 0:
            typed.append(col.cast("bigint").alias(c))
        elif counts[f"{c}__not_number"] == 0:
            typed.append(col.cast("double").alias(c))
        else:
            typed.append(col)
    return cleaned.select(*typed)


def read_typed_missing_tokens(
    spark: SparkSession, path: str, schema: T.StructType, tokens: tuple[str, ...] = MISSING_TOKENS, **options
) -> DataFrame:
    """Read a headed file from elsewhere whose missing values are written as several tokens.

    A field that is exactly one of ``tokens`` is null, in any column; an empty one always
    is.  All others must spell a value of the column's type, or the job fails.  Texts are
    kept as they are.
    """
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = read_csv(spark, path, schema=texts, escaped=False, **{"nullValue": "", "emptyValue": "", **options})
    columns = []
    for field in schema.fields:
        text = F.col(f"`{field.name}`")
        value = text if isinstance(field.dataType, T.StringType) else text.try_cast(field.dataType)
        wrong = F.concat(F.lit(f"not a {field.dataType.simpleString()} for column {field.name}: "), text)
        present = text.isNotNull() & ~text.isin("", *tokens)
        columns.append(F.when(present, fail_if(value.isNull(), value, wrong)).alias(field.name))
    return raw.select(*columns)
