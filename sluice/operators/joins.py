"""Joins against a lookup side whose size is checked before it is broadcast.

A lookup side is broadcast only after counting it (up to one row past the bound) and finding it
within ``max_broadcast_rows``.
Beyond that the join shuffles, and probe rows of hot keys are salted so that one hot key (a third
of all rows, say) is spread over many tasks instead of landing in one:

* When the lookup carries a ``weight`` column (how many probe rows each key draws, or a bound on
  it), only keys above ``rows_per_bucket`` are split, each into ``ceil(weight / rows_per_bucket)``
  buckets (at most ``max_split``). Their list is broadcast to the probe side behind its own size
  check, and only their lookup rows are replicated; every other key joins unsalted, so the shuffle
  carries the lookup once.
* Without a weight, or when the hot list itself is too large to broadcast, every probe row gets one
  of ``salt_buckets`` salts and every lookup row is replicated ``salt_buckets`` times.

Salts hash the probe row's content, so a retried task puts each row in the same bucket again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.session import shuffle_partitions

# About 50 MB for the narrow lookups used here (a code and a name, a key and a seq).
DEFAULT_MAX_BROADCAST_ROWS = 500_000
DEFAULT_SALT_BUCKETS = 16
# Probe rows one task joins for one key before the key is split further.
DEFAULT_ROWS_PER_BUCKET = 1_000_000
_SALT = "_lookup_salt"
_SPLIT = "_lookup_split"


def _within(df: DataFrame, max_rows: int) -> bool:
    # Counting at most max + 1 rows proves the bound without scanning all of a large table.
    return df.limit(max_rows + 1).count() <= max_rows


def _row_hash(probe: DataFrame) -> Column:
    return F.xxhash64(*[probe[c] for c in probe.columns])


def lookup_join(probe: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left",
                max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                salt_buckets: int = DEFAULT_SALT_BUCKETS, weight: str | None = None,
                rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, max_split: int | None = None) -> DataFrame:
    """Join ``probe`` to ``lookup`` (at most one row per key of ``on``) with an equi-join on ``on``.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``: every output row comes from one
    probe row, so salting the probe side never changes the result. ``weight`` names a lookup
    column with the number of probe rows per key (an estimate is enough; it only steers the split).
    """
    on = list(on)
    if _within(lookup, max_broadcast_rows):
        return probe.join(F.broadcast(lookup), on, how)
    if weight is not None:
        cap = max_split or max(salt_buckets, shuffle_partitions(probe.sparkSession))
        split = F.least(F.lit(cap), F.ceil(F.col(weight) / F.lit(rows_per_bucket))).cast("int")
        is_hot = F.coalesce(F.col(weight) > F.lit(rows_per_bucket), F.lit(False))
        hot = lookup.filter(is_hot).select(*on, split.alias(_SPLIT))
        if _within(hot, max_broadcast_rows):
            hashed = probe.withColumn(_SALT, _row_hash(probe))
            marked = hashed.join(F.broadcast(hot), on, "left")
            salted_probe = marked.withColumn(
                _SALT, F.when(F.col(_SPLIT).isNull(), F.lit(0)).otherwise(F.pmod(F.col(_SALT), F.col(_SPLIT))).cast("int"))
            salts = F.when(is_hot, F.sequence(F.lit(0), split - 1)).otherwise(F.array(F.lit(0)))
            salted_lookup = lookup.withColumn(_SALT, F.explode(salts))
            return salted_probe.join(salted_lookup, on + [_SALT], how).drop(_SALT, _SPLIT)
    salted_probe = probe.withColumn(_SALT, F.pmod(_row_hash(probe), F.lit(salt_buckets)))
    salted_lookup = lookup.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_probe.join(salted_lookup, on + [_SALT], how).drop(_SALT)
