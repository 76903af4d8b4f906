"""Heads in stored order and exact-size reproducible samples."""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.sources.catalog import BLOCK_COLUMN, FILE_COLUMN, ROW_COLUMN, SEQ_COLUMN

# Largest number of file offsets broadcast to every task by number_rows.
BROADCAST_ROW_LIMIT = 100_000

# Largest number of files named in the scan's filter by number_rows.
FILE_FILTER_LIMIT = 1_000

# Largest number of rows one task sorts when an exact sample is cut.
BAND_ROW_LIMIT = 100_000


def first_files(df: DataFrame, n: int) -> DataFrame:
    """The part of a file scan with stored order that holds its first ``n`` rows.

    Files are counted in order of their path, a few at first and then more at a time,
    until there are enough rows; later files are never opened.
    """
    files = sorted(re.sub("^file:/+", "file:/", f) for f in df.inputFiles())
    path, rows, counted = F.col(FILE_COLUMN), 0, 0
    while rows < n and counted < len(files):
        upto = min(len(files), 4 * counted + 1)
        after = path > files[counted - 1] if counted else F.lit(True)
        rows += df.filter(after & (path <= files[upto - 1])).count()
        counted = upto
    return df.filter(path <= files[counted - 1]) if counted < len(files) else df


def head_rows(df: DataFrame, n: int, position_col: str = "row_position") -> DataFrame:
    """The first ``n`` rows in stored order (file path, then place in file).

    ``df`` carries its stored order, as for ``number_rows``, which adds the 1-based
    ``row_position``.
    """
    return number_rows(first_files(df, n), position_col, n)


def number_rows(df: DataFrame, position_col: str = "row_position", n: int = 1 << 62) -> DataFrame:
    """Rows with their 1-based position in stored order, up to the ``n``-th.

    ``df`` carries its stored order, either as file and in-file row index
    (Parquet, ``catalog.load_with_position``) or as file, split start and
    in-split sequence (any format, ``catalog.with_scan_order``).  Rows are
    counted per file (or split), a running sum over that small list gives
    each one's first position, and rows are kept by position, so no task
    sorts or collects the data.  Only files or splits starting before
    position ``n`` take part; their offsets (one small row each) are
    broadcast when few enough.  The order columns are dropped.
    """
    if ROW_COLUMN in df.columns:
        units, order = [FILE_COLUMN], [FILE_COLUMN]
        counts = [F.count(F.lit(1)).alias("_rows")]
        within = F.col(ROW_COLUMN)
        helpers = [FILE_COLUMN, ROW_COLUMN]
    else:
        units, order = [FILE_COLUMN, BLOCK_COLUMN], [FILE_COLUMN, BLOCK_COLUMN]
        counts = [F.count(F.lit(1)).alias("_rows"), F.min(SEQ_COLUMN).alias("_first")]
        within = F.col(SEQ_COLUMN) - F.col("_first")
        helpers = [FILE_COLUMN, BLOCK_COLUMN, SEQ_COLUMN]
    per_unit = df.groupBy(*units).agg(*counts)
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_unit.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0))).filter(
        F.col("_offset") < n
    ).drop("_rows")
    first = offsets.limit(BROADCAST_ROW_LIMIT + 1).collect()
    if len(first) <= BROADCAST_ROW_LIMIT:
        spark = df.sparkSession
        small = spark.createDataFrame(first, offsets.schema) if first else offsets.limit(0)
        files = sorted({row[FILE_COLUMN] for row in first})
        if len(files) <= FILE_FILTER_LIMIT:  # lets the scan skip all other files
            df = df.filter(F.col(FILE_COLUMN).isin(files))
        positioned = df.join(F.broadcast(small), units, "inner")
    else:
        positioned = df.join(offsets, units, "inner")
    position = (F.col("_offset") + within + 1).cast("bigint")
    data = [c for c in df.columns if c not in helpers]
    out = positioned.select(position.alias(position_col), *[F.col(f"`{c}`") for c in data])
    return out.filter(F.col(position_col) <= n)


def _unit_hash(seed: int, keys: list[str]) -> F.Column:
    """A value in [0, 1) drawn from the 64-bit hash of the seed and keys."""
    h = F.xxhash64(F.lit(seed), *[F.col(f"`{k}`") for k in keys])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(2.0**53)


def sample_exact(df: DataFrame, n: int, seed: int, keys: list[str]) -> DataFrame:
    """Exactly ``n`` rows, uniformly without replacement, reproducible by seed.

    ``keys`` must identify every row, copies of a repeated row included (a
    stored position serves).  Each row gets a hash-drawn value u in [0, 1);
    the sample is the ``n`` rows with the smallest (u, keys), so it does not
    depend on partitioning.  No task sorts more than a bounded band of rows:
    a threshold keeps slightly more than ``n`` rows with overwhelming
    probability, then the band [lo, hi) of u that holds the n-th row is
    halved with exact counts until it has at most ``BAND_ROW_LIMIT`` rows;
    only that band is sorted.  Rows below the band are all kept.  Fails when
    fewer than ``n`` rows exist.  The input is read a few times; persist it
    first when it is costly to compute.
    """
    total = df.count()
    if total < n:
        raise ValueError(f"cannot sample {n} rows from {total}")
    if n == 0:
        return df.limit(0)
    u = F.col("_u")
    marked = df.withColumn("_u", _unit_hash(seed, keys))
    p = n / total
    hi = min(1.0, p + 8.0 * math.sqrt(p * (1.0 - p) / total) + 20.0 / total)
    band = marked.filter(u < F.lit(hi)).count() if hi < 1.0 else total
    if band < n:
        hi, band = 1.0, total
    lo, below = 0.0, 0
    for _ in range(64):
        if band <= BAND_ROW_LIMIT:
            break
        mid = (lo + hi) / 2.0
        lower = marked.filter((u >= F.lit(lo)) & (u < F.lit(mid))).count()
        if below + lower >= n:
            hi, band = mid, lower
        else:
            lo, below, band = mid, below + lower, band - lower
    inside = marked.filter((u >= F.lit(lo)) & (u < F.lit(hi)))
    chosen = inside.orderBy(u, *[F.col(f"`{k}`") for k in keys]).limit(n - below)
    if below:
        chosen = marked.filter(u < F.lit(lo)).unionByName(chosen)
    return chosen.drop("_u")
