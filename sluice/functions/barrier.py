"""Pin computed columns so that later filters are evaluated on them instead of recomputing them.

Catalyst pushes a filter on a derived column below the projection that computes it by inlining
the expression, so an expensive expression (regexes, JSON parsing) would be evaluated twice, and
before any redistribution of the rows. Passing the rows through a one-element ``inline`` generator
keeps such filters above it; filters on plain input columns should be applied before it so they
still reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def materialize(df: DataFrame) -> DataFrame:
    """The same rows and columns, with computed columns evaluated once at this point."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
