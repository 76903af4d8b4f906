"""Epoch numbers and date-time text to zone-less (TIMESTAMP_NTZ) wall times.

Epoch values name UTC instants.  Adding whole seconds to the zone-less epoch
``1970-01-01 00:00:00`` gives the UTC wall time without consulting the
session time zone, unlike ``timestamp_seconds`` followed by a cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Divisors from each epoch unit down to whole seconds.
UNIT_PER_SECOND = {"s": 1, "ms": 1_000, "us": 1_000_000, "ns": 1_000_000_000}

# Date-time text accepted by parse_wall_time.
WALL_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_to_timestamp(col: Column | str, unit: str = "s") -> Column:
    """Whole-second UTC wall time of an epoch number given in ``unit``.

    Finer units are floored to whole seconds, as a store of second-precision
    date-times does.  ``unit='ns'`` reproduces loaders that read unit-less
    numbers as nanoseconds, putting second counts just after 1970-01-01.
    Null stays null.
    """
    if unit not in UNIT_PER_SECOND:
        raise ValueError(f"unit must be one of {sorted(UNIT_PER_SECOND)}, not {unit!r}")
    value = F.col(col) if isinstance(col, str) else col
    value = value.cast("bigint")
    per_second = UNIT_PER_SECOND[unit]
    if per_second == 1:
        seconds = value
    else:
        seconds = ((value - F.pmod(value, F.lit(per_second))) / per_second).cast("bigint")
    return F.timestamp_add("SECOND", seconds, _epoch())


def parse_wall_time(col: Column | str, allow_null: bool = True) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' text to TIMESTAMP_NTZ, failing on bad text.

    The check does not depend on ANSI mode: text of another shape, or naming
    a date that does not exist, raises an error instead of becoming null.
    """
    text = F.col(col) if isinstance(col, str) else col
    parsed = text.try_cast("timestamp_ntz")
    ok = text.rlike(WALL_TIME_PATTERN) & parsed.isNotNull()
    error = F.raise_error(F.concat(F.lit("malformed date-time text: "), F.coalesce(text, F.lit("NULL"))))
    if allow_null:
        return F.when(text.isNull(), F.lit(None).cast("timestamp_ntz")).when(ok, parsed).otherwise(error)
    return F.when(ok, parsed).otherwise(error)
