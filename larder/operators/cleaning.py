"""Column selection, sparse-column pruning and incomplete-row removal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.missing import is_missing, missing_condition
from larder.schema import ID_COLUMNS


def select_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Keep the named columns, in the given order."""
    return df.select(*[F.col(f"`{n}`") for n in names])


def drop_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Remove the named columns; the rest keep table order."""
    return df.drop(*names)


def select_id_and_numeric_columns(df: DataFrame, ids: list[str] = ID_COLUMNS) -> DataFrame:
    """Identifiers first, then every numeric or boolean column in table order.

    Selection is by type, so text columns drop out while numbers and flags
    stay; an identifier that is itself numeric is selected once.
    """
    kept = list(ids) + [
        f.name
        for f in df.schema.fields
        if f.name not in ids and isinstance(f.dataType, (T.NumericType, T.BooleanType))
    ]
    return select_columns(df, kept)


def missing_counts(df: DataFrame) -> tuple[dict[str, int], int]:
    """Missing-value count of every column and the row count, in one pass."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(is_missing(f.name, f.dataType)).alias(f.name) for f in df.schema.fields
    ]
    row = df.agg(*aggs).first().asDict()
    rows = row.pop("__rows")
    return row, rows


def drop_sparse_columns(df: DataFrame, threshold: float | None = None) -> DataFrame:
    """Keep the columns whose missing count is strictly below ``threshold``.

    The default threshold is half the row count.  Identifier columns are not
    exempt.  Counting needs one job before the projection can be planned.
    """
    counts, rows = missing_counts(df)
    limit = rows / 2.0 if threshold is None else threshold
    return select_columns(df, [c for c in df.columns if counts[c] < limit])


def drop_incomplete_rows(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Remove rows where any (or any ``subset``) column is null or NaN."""
    names = subset or df.columns
    return df.filter(~missing_condition(df, names, "any"))
