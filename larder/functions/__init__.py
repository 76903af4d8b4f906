"""Column expressions shared by operators and jobs; all run inside the JVM."""

from larder.functions.codes import code_is_numeric, code_is_padded, code_number
from larder.functions.guards import fail_if, require_present
from larder.functions.missing import is_missing, missing_condition
from larder.functions.times import epoch_to_timestamp, parse_wall_time
from larder.functions.tokens import split_lines, split_on_spaces

__all__ = [
    "code_is_numeric",
    "code_is_padded",
    "code_number",
    "epoch_to_timestamp",
    "fail_if",
    "is_missing",
    "missing_condition",
    "parse_wall_time",
    "require_present",
    "split_lines",
    "split_on_spaces",
]
