"""Exact decimal parsing of numeric text and integer-exact percentage rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional '.' followed by digits; nothing else.
DECIMAL_TEXT = r"\A[+-]?[0-9]+(?:[.][0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(c: str | Column) -> Column:
    return F.coalesce(_col(c).rlike(DECIMAL_TEXT), F.lit(False))


def parse_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """The exact decimal value of numeric text, or NULL when it is not decimal text or does not fit."""
    return F.when(is_decimal_text(c), _col(c).try_cast(f"decimal({precision},{scale})"))


def percent_half_up(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole to one decimal place, halves rounded up, computed from the two integers.

    (2000 * part + whole) div (2 * whole), divided by 10, is exact for non-negative integers, so
    66.65 becomes 66.7 with no floating-point rounding on the way. NULL when ``whole`` is 0.
    """
    p, w = _col(part).cast("long"), _col(whole).cast("long")
    tenths = F.call_function("div", p * 2000 + w, w * 2)
    return F.when(w > 0, (tenths / 10.0).cast("double"))


def integer_percent(part: str | Column, whole: str | Column) -> Column:
    """(part div whole) * 100: 100 when every order succeeded, otherwise 0 (integer division)."""
    p, w = _col(part).cast("long"), _col(whole).cast("long")
    return F.when(w > 0, (F.call_function("div", p, w) * 100).cast("int"))
