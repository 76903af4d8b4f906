"""Missing values: null anywhere, and NaN in floating-point columns.

Empty or blank text is a value, not a missing one.  ``isnan`` is applied only
to float and double columns, because on text it raises in ANSI mode.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_missing(name: str, data_type: T.DataType) -> Column:
    """True when the column is null, or NaN for a floating-point type."""
    col = F.col(name)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def missing_condition(df: DataFrame, names: list[str], how: str = "any") -> Column:
    """True when any (or, with ``how='all'``, every) named column is missing."""
    if how not in ("any", "all"):
        raise ValueError(f"how must be 'any' or 'all', not {how!r}")
    types = {f.name: f.dataType for f in df.schema.fields}
    flags = [is_missing(n, types[n]) for n in names]
    if how == "any":
        return reduce(lambda a, b: a | b, flags, F.lit(False))
    return reduce(lambda a, b: a & b, flags, F.lit(True))
