"""Tokenizers and small text extractors, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode White_Space plus the information separators U+001C..U+001F:
# the characters Python's str.split() treats as white space.
WHITESPACE_CLASS = r"\x09-\x0d\x1c-\x1f\x85\p{Z}"
# The 32 ASCII punctuation characters !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~
ASCII_PUNCT_CLASS = r"!-/:-@\[-`{-~"

WHITESPACE_RUN = f"[{WHITESPACE_CLASS}]+"
WORD_SEPARATOR_RUN = f"[{ASCII_PUNCT_CLASS}{WHITESPACE_CLASS}]+"


def explode_tokens(df: DataFrame, column: str, pattern: str,
                   out: str = "word", lower: bool = False) -> DataFrame:
    """One row per non-empty token of ``column`` split on ``pattern``.

    NULL text yields no rows; leading or trailing separators make empty
    tokens, which are dropped.
    """
    token = F.explode(F.split(F.col(column), pattern))
    tokens = df.select(token.alias(out)).where(F.col(out) != "")
    if lower:
        tokens = tokens.select(F.lower(F.col(out)).alias(out))
    return tokens


def hour_from_file_name(file_name: Column) -> Column:
    """``name-YYYYMMDD-HHMMSS`` -> ``YYYYMMDD-HH`` (first match after a '-');
    NULL when the name has no such part."""
    hour = F.regexp_extract(file_name, r"-(\d{8}-\d{2})", 1)
    return F.when(hour != "", hour)


def split_field(column: Column, sep: str, index: int) -> Column:
    """The ``index``-th (0-based) field of ``column`` split on the regex
    ``sep``; NULL past the end instead of an error."""
    return F.get(F.split(column, sep), index)
