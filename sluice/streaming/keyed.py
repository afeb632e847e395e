"""Keyed state maintained from a change-log stream whose rows arrive in any order, some twice.

Attributes and set membership keep, per (key, field), the put or delete with the highest seq in
Spark's aggregation state (``max_by`` does not depend on arrival order or copies), and each
micro-batch publishes its changed pairs as a new version of a keyed table, deletions as
tombstones.

Counter balances need more: a reset that arrives late with a high seq must discard adds already seen
with lower seqs. The stream therefore keeps changes in a store, from which the batch operator
computes the balances. The store is folded as the stream goes on: changes before a counter's last
reset go, and adds that no late reset can reach any more are summed up. A hot counter's changes stay
spread over many tasks, which they would not in per-key streaming state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.numbers import is_decimal_text
from sluice.operators import keyed as kv
from sluice.operators.joins import lookup_join
from sluice.sinks.tables import BATCH, FOLD_EVERY, publish_keyed, read_keyed_current, write_folding

NOTHING_SETTLED = -2**63


def _op() -> F.Column:
    return F.lower(F.col("op"))


def _start(df: DataFrame, checkpoint: str, trigger: dict, mode: str, fn) -> StreamingQuery:
    return (df.writeStream.outputMode(mode).trigger(**trigger).option("checkpointLocation", checkpoint)
            .foreachBatch(fn).start())


def start_latest_attributes(changes: DataFrame, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    winners = (changes.filter(_op().isin(kv.PUT, kv.DELETE))
               .groupBy("key", "field")
               .agg(F.max_by(F.struct(_op().alias("op"), "value", "seq"), "seq").alias("w"))
               .select("key", "field", "w.op", "w.value", "w.seq"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("key", "field", "value", "seq", (F.col("op") == kv.DELETE).alias("_gone"))
        publish_keyed(rows, out, batch_id, ["key", "field"], deleted_col="_gone")

    return _start(winners, checkpoint, trigger, "update", publish)


def read_latest_attributes(spark: SparkSession, out: str) -> DataFrame:
    return read_keyed_current(spark, out, ["key", "field"]).select("key", "field", "value", "seq")


def start_set_members(changes: DataFrame, out: str, checkpoint: str, trigger: dict,
                      key_prefix: str = "set:") -> StreamingQuery:
    last = (changes.filter(F.col("key").startswith(key_prefix) & _op().isin(kv.PUT, kv.DELETE))
            .groupBy("key", F.col("field").alias("member"))
            .agg(F.max_by(_op(), "seq").alias("last_op")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("key", "member", (F.col("last_op") == kv.DELETE).alias("_gone"))
        publish_keyed(rows, out, batch_id, ["key", "member"], deleted_col="_gone")

    return _start(last, checkpoint, trigger, "update", publish)


def read_set_members(spark: SparkSession, out: str) -> DataFrame:
    members = read_keyed_current(spark, out, ["key", "member"]).select("key", "member")
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("set_size"))
    return lookup_join(members, sizes, ["key"], "inner", weight="set_size").select("key", "member", "set_size")


def _open_changes(rows: DataFrame) -> tuple[DataFrame, int | None]:
    """The stored changes since the last fold, that fold's included, without what came after it but was settled by then.

    Also returns the highest seq.
    """
    folded = F.col("settled_seq").isNotNull()
    start, settled, last = rows.agg(F.max(F.when(folded, F.col(BATCH))), F.max("settled_seq"), F.max("seq")).first()
    if start is not None:
        rows = rows.filter((F.col(BATCH) >= start) & (folded | (F.col("seq") > settled)))
    return rows, last


def start_counter_store(changes: DataFrame, store: str, checkpoint: str, trigger: dict, max_disorder: int | None = None,
                        fold_every: int = FOLD_EVERY) -> StreamingQuery:
    """Keep the changes that counter balances need, folding the store every ``fold_every`` micro-batches.

    By default a change may arrive however late, so every add since a counter's last reset is kept. If changes arrive at most
    ``max_disorder`` places of seq late, older adds are summed up, and the store holds three rows for each counter and
    ``max_disorder`` changes at most, besides those since the last fold. Changes that arrive later than that are ignored.
    """
    relevant = changes.select("seq", "key", "field", "op", "value")

    def append(batch: DataFrame, batch_id: int) -> None:
        numeric = is_decimal_text("value")
        rows = batch.dropDuplicates(["seq"]).select("*", numeric.cast("long").alias("adds"), (~numeric).cast("long").alias("bad_adds"),
                                                    F.lit(None).cast("long").alias("settled_seq"))

        def fold(stored: DataFrame) -> DataFrame:
            needed, last = _open_changes(stored)
            settled = NOTHING_SETTLED if max_disorder is None or last is None else last - max_disorder
            return (kv.fold_counter_changes(needed, settled)
                    .select("*", F.lit(settled).cast("long").alias("settled_seq"), F.lit(batch_id).cast("long").alias(BATCH)))

        write_folding(rows, store, batch_id, fold, fold_every)

    return _start(relevant, checkpoint, trigger, "append", append)


def read_counter_balances(spark: SparkSession, store: str) -> DataFrame:
    return kv.counter_balances(_open_changes(spark.read.parquet(store))[0])
