"""Tokens and word counts over lines of text.

Counting is a grouped count with map-side partial aggregation: each task
reduces its own tokens to (word, count) pairs before the shuffle, so a word
that makes up a large share of the text costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.tokens import split_lines, split_on_spaces


def tokenize(lines: DataFrame, text_col: str = "value", id_col: str = "line_id") -> DataFrame:
    """One row per token: ``id_col``, 0-based ``position`` and ``token``."""
    return lines.select(
        F.col(id_col), F.posexplode(split_on_spaces(text_col)).alias("position", "token")
    )


def words(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Every token of every line as column ``word``."""
    return lines.select(F.explode(split_on_spaces(text_col)).alias("word"))


def count_words(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """One row per distinct token: ``word`` and ``count``."""
    return words(lines, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def lines_of(df: DataFrame, text_col: str) -> DataFrame:
    """Split a text column at line breaks into one row per line (``value``);
    null texts give no line."""
    return df.select(F.explode(split_lines(text_col)).alias("value"))


def approx_top_words(lines: DataFrame, n: int = 100, text_col: str = "value", tracked: int = 100_000) -> DataFrame:
    """The ``n`` most frequent tokens, about: ``word`` and ``est_count``.

    Each task keeps a sketch of at most ``tracked`` words, and only sketches are merged.
    An estimate is off by at most 5 / ``tracked`` of all tokens, and so a word can take
    the place of another only if their counts are as near as twice that.
    """
    top = words(lines, text_col).agg(F.expr(f"approx_top_k(word, {int(n)}, {int(tracked)})").alias("top"))
    return top.select(F.inline("top").alias("word", "est_count"))
