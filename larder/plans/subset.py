"""From the raw dump to a clean numeric product table.

Cleaning keeps the identifiers and every numeric or boolean column, drops
columns missing in at least half of the rows (identifiers included), then
drops rows with any missing value.  The subset job applies this to the head
of the dump and draws a fixed-size sample; the full clean applies it to every
row.  Epoch-second audit times become zone-less UTC times, while
``last_image_t`` stays in epoch seconds.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from larder.functions.missing import missing_condition
from larder.functions.times import epoch_to_timestamp
from larder.operators.cleaning import missing_counts, select_id_and_numeric_columns
from larder.operators.sampling import head_rows, sample_exact
from larder.schema import DUMP_SCHEMA, SUBSET_HEAD_ROWS, SUBSET_SAMPLE_ROWS, SUBSET_SEED, SUBSET_TEXT_TIME_COLUMNS
from larder.sources.files import read_csv, read_typed_missing_tokens, write_csv

POSITION = "row_position"


def readable_times(df: DataFrame, columns: list[str] = SUBSET_TEXT_TIME_COLUMNS) -> DataFrame:
    """Convert the named epoch-second columns to zone-less UTC times."""
    present = set(df.columns)
    return df.select(
        *[epoch_to_timestamp(c).alias(c) if c in present and c in columns else c for c in df.columns]
    )


def clean_columns(df: DataFrame, carry: list[str] = ()) -> tuple[DataFrame, list[str]]:
    """Numeric selection, sparse-column pruning and complete rows.

    Columns named in ``carry`` (such as a row position) ride along untouched
    and are not judged.  Returns the cleaned rows and the kept column names.
    """
    data = df.drop(*carry)
    selected = select_id_and_numeric_columns(data)
    counts, rows = missing_counts(selected)
    kept = [c for c in selected.columns if counts[c] < rows / 2.0]
    clean = df.select(*carry, *kept)
    if kept:
        clean = clean.filter(~missing_condition(df, kept, "any"))
    return clean, kept


def build_subset(
    spark: SparkSession,
    dump_with_position: DataFrame,
    out_path: str,
    head: int = SUBSET_HEAD_ROWS,
    n: int = SUBSET_SAMPLE_ROWS,
    seed: int = SUBSET_SEED,
) -> DataFrame:
    """Write a clean, fixed-size product sample as a headed CSV file set.

    ``dump_with_position`` is the dump with its stored order (see
    ``catalog.load_with_position`` for Parquet, ``catalog.with_scan_order``
    for text files such as gzipped TSV).  Steps: the first ``head`` rows in
    stored order; cleaning as in ``clean_columns`` judged on those rows;
    exactly ``n`` rows drawn by seed, keyed on the stored position so the
    draw does not depend on partitioning; readable times; CSV output that
    replaces old output.  Returns the file read back with its schema.
    """
    first = head_rows(dump_with_position, head).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clean, kept = clean_columns(first, carry=[POSITION])
        sample = sample_exact(clean, n, seed, [POSITION]).drop(POSITION)
        out = readable_times(sample)
        write_csv(out, out_path)
        schema = out.schema
    finally:
        first.unpersist()
    return read_csv(spark, out_path, schema=schema)


def clean_dump(spark: SparkSession, dump: DataFrame, out_path: str) -> DataFrame:
    """Clean every dump row (no head, no sample) into a Parquet table.

    The missing counts are one pass over the dump and the cleaned write a
    second; nothing is cached, as re-reading Parquet columns is cheaper than
    holding the dump.  Returns the written table.
    """
    clean, _ = clean_columns(dump)
    readable_times(clean).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def clean_dump_file(spark: SparkSession, dump_path: str, out_path: str, schema: T.StructType = DUMP_SCHEMA) -> DataFrame:
    """Clean every row of a gzipped, tab-separated dump into a headed CSV file set.

    Missing values may be written as any of ``MISSING_TOKENS``.  The cleaning is that of
    ``clean_columns`` over the whole file; older output is replaced.  Returns the written
    rows.
    """
    clean, _ = clean_columns(read_typed_missing_tokens(spark, dump_path, schema, sep="\t"))
    out = readable_times(clean)
    write_csv(out, out_path)
    return read_csv(spark, out_path, schema=out.schema)
