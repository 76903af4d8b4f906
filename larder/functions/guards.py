"""Expressions that fail the running job instead of passing a bad value on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.missing import is_missing


def fail_if(condition: Column, value: Column, message: Column | str) -> Column:
    """``value``, or a job failure with ``message`` where ``condition`` holds."""
    msg = F.lit(message) if isinstance(message, str) else message
    return F.when(condition, F.raise_error(msg)).otherwise(value)


def require_present(name: str, data_type: T.DataType) -> Column:
    """The column itself, failing the job on a null (or NaN) value."""
    return fail_if(
        is_missing(name, data_type),
        F.col(name),
        f"column {name} holds a null or NaN value",
    ).alias(name)
