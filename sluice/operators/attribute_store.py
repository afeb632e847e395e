"""A stored current-attribute table that accepts batches of changes as upserts.

The store is log-structured: a merge appends, under its batch id, the deciding change (put or
delete, with its seq) of every (key, field) the batch touches, deletions as tombstones. Readers
take, per pair, the stored change with the highest seq. So a merge costs only the size of its
batch, an older change merged late never overwrites a newer one, a late-arriving older put cannot
resurrect a deleted field, and merging the same batch again rewrites the same version and changes
nothing. ``sinks.tables.compact_keyed`` (with ``newest_by="seq"``) folds old versions when they pile up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import keyed as kv
from sluice.sinks.tables import read_keyed_current, write_keyed_versions

PAIR = ["key", "field"]


def deciding_changes(changes: DataFrame) -> DataFrame:
    """Per (key, field): the put or delete with the highest seq, as (key, field, value, seq, deleted)."""
    op = F.lower(F.col("op"))
    return (changes.filter(op.isin(kv.PUT, kv.DELETE))
            .groupBy(*PAIR).agg(F.max_by(F.struct(op.alias("op"), "value", "seq"), "seq").alias("w"))
            .select(*PAIR, "w.value", "w.seq", (F.col("w.op") == kv.DELETE).alias("deleted")))


def merge_attribute_changes(spark: SparkSession, path: str, changes: DataFrame, batch_id: int) -> None:
    """Upsert a batch of changes into the store at ``path`` (see the module notes)."""
    write_keyed_versions(deciding_changes(changes), path, batch_id, deleted_col="deleted")


def current_attributes(spark: SparkSession, path: str) -> DataFrame:
    """The stored table as latest_attributes: (key, field, value, seq) without deleted fields."""
    return read_keyed_current(spark, path, PAIR, newest_by="seq").select(*PAIR, "value", "seq")
