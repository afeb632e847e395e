"""Compact timestamps ``yyyyMMddHHmmssSSS`` read strictly in UTC.

The digits are put into Spark's own notation for timestamps and cast, which takes a fraction of the time of a pattern and
raises nothing for wrong text. The text must be exactly 17 ASCII digits; impossible dates such as 20260230 or hour 24 give
NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPACT_17 = r"\A[0-9]{17}\z"
COMPACT_12 = r"\A[0-9]{12}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_compact_millis(c: str | Column) -> Column:
    """TIMESTAMP for 17-digit ``yyyyMMddHHmmssSSS`` text in UTC, else NULL."""
    x = _col(c)
    part = lambda first, length: F.substring(x, first, length)
    text = F.concat(part(1, 4), F.lit("-"), part(5, 2), F.lit("-"), part(7, 2), F.lit("T"), part(9, 2), F.lit(":"), part(11, 2),
                    F.lit(":"), part(13, 2), F.lit("."), part(15, 3), F.lit("Z"))
    return F.when(x.rlike(COMPACT_17), text.try_cast("timestamp"))


def parse_compact_minute(c: str | Column) -> Column:
    """TIMESTAMP for 12-digit ``yyyyMMddHHmm`` text in UTC, else NULL."""
    x = _col(c)
    return F.when(x.rlike(COMPACT_12),
                  F.try_to_timestamp(F.concat(x, F.lit("+0000")), F.lit("yyyyMMddHHmmZ")))
