"""Barcode text and its numeric form.

A barcode converts to a number when, without surrounding white space, it is
1 to 18 ASCII digits; 18 digits always fit a signed 64-bit integer.  The
number loses leading zeros and padding, so distinct texts can collide.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_CODE_PATTERN = r"^\s*([0-9]{1,18})\s*$"
PADDED_PATTERN = r"^\s|\s$"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def code_is_numeric(col: Column | str) -> Column:
    """True when the text converts to a number; false for null."""
    return F.coalesce(_col(col).rlike(NUMERIC_CODE_PATTERN), F.lit(False))


def code_is_padded(col: Column | str) -> Column:
    """True when the text starts or ends with white space; false for null."""
    return F.coalesce(_col(col).rlike(PADDED_PATTERN), F.lit(False))


def code_number(col: Column | str) -> Column:
    """The barcode as a bigint, or null when the text does not convert."""
    c = _col(col)
    return F.when(
        code_is_numeric(c), F.regexp_extract(c, NUMERIC_CODE_PATTERN, 1).cast("bigint")
    )
