"""Column expressions over the words of a text.

Words are runs of characters other than ASCII white space.  They are split, not
matched one by one: Spark's match-all functions copy the whole text for every
match, which is quadratic in its length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE_RUN = r"[\x20\x09-\x0D]+"


def split_words(text: Column | str) -> Column:
    """The words in order; an empty array for a null text or one without words."""
    parts = F.split(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), SPACE_RUN)
    return F.array_remove(parts, "")


def word_count(text: str) -> Column:
    """Number of words of a text; 0 if it is null."""
    parts = F.split(F.coalesce(F.col(text), F.lit("")), SPACE_RUN)
    ends_open = F.when((F.size(parts) > 1) & (F.element_at(parts, -1) == ""), 1).otherwise(0)
    return (F.size(parts) - F.when(F.element_at(parts, 1) == "", 1).otherwise(0) - ends_open).cast("long")


def count_characters(text: str, members: str) -> Column:
    """How many characters of a text are in a set, given as a regex class body."""
    return F.char_length(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), f"[^{members}]+", "")).cast("long")
