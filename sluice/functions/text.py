"""Whitespace tokenising that matches Java's ``split("\\s+")`` on ASCII whitespace.

Whitespace is exactly space, tab, line feed, carriage return, vertical tab and form feed;
U+3000 and other Unicode spaces are ordinary characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters, as a regex character class.
WS = r"[ \t\n\r\x0B\f]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_ws(c: str | Column) -> Column:
    return F.regexp_replace(_col(c), WS + r"+\z", "")


def strip_ws(c: str | Column) -> Column:
    return F.regexp_replace(_col(c), r"\A" + WS + "+|" + WS + r"+\z", "")


def is_blank(c: str | Column) -> Column:
    """True when the text has no non-whitespace character."""
    return ~_col(c).rlike(r"[^ \t\n\r\x0B\f]")


def split_tokens(c: str | Column) -> Column:
    """Tokens after removing trailing whitespace; leading whitespace gives an empty first token.

    A blank line gives an empty array, so its token count is 0.
    """
    stripped = strip_trailing_ws(c)
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, WS + "+"))


def word_tokens(c: str | Column) -> Column:
    """Maximal runs of non-whitespace characters (leading and trailing whitespace never make tokens)."""
    stripped = strip_ws(c)
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, WS + "+"))
