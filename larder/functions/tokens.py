"""Splitting text into lines and space-separated tokens.

Tokens are cut at every single space (U+0020) and nothing else, so repeated,
leading or trailing spaces give empty tokens and an empty line gives one
empty token.  Case and punctuation are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line breaks recognised inside a text value, as a text-file reader does.
LINE_BREAK_PATTERN = r"\r\n|\r|\n"


def split_on_spaces(col: Column | str) -> Column:
    """Array of the tokens between single spaces, empty ones included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, " ", -1)


def split_lines(col: Column | str) -> Column:
    """Array of the lines of a text value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, LINE_BREAK_PATTERN, -1)
