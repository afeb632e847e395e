"""Repeatable writers: versioned key-value tables, batch-tagged report folders, text reports.

Plain Parquet folders have no upsert, so keyed outputs are stored as versions: each write lands
its rows in the folder ``batch_id=N`` and replaces what was there, so rewriting a batch
(a replay after a crash, or the same batch job run twice) replaces that batch instead of adding to
it. The current table is the newest version of every key, with deletions recorded as tombstones.
A write costs only the size of its batch; ``compact_keyed`` folds old versions when they pile up,
and ``publish_keyed`` does so by itself for streams that write without end.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"
TOMBSTONE = "_deleted"
SLOT = "slot"
FOLD_EVERY = 100


def write_batch_partition(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write ``df`` as partition ``batch_id`` of ``path``, replacing that partition only."""
    # into the partition's own folder, so that an empty result replaces an earlier one as well
    df.write.mode("overwrite").format(fmt).save(f"{path}/{BATCH}={int(batch_id)}")


def _with_tombstones(df: DataFrame, deleted_col: str | None) -> DataFrame:
    if deleted_col is None:
        return df.withColumn(TOMBSTONE, F.lit(False))
    return df.withColumn(TOMBSTONE, F.coalesce(F.col(deleted_col), F.lit(False))).drop(deleted_col)


def write_keyed_versions(df: DataFrame, path: str, batch_id: int, deleted_col: str | None = None) -> None:
    """Record new values for the keys in ``df``; rows whose ``deleted_col`` is true become tombstones."""
    write_batch_partition(_with_tombstones(df, deleted_col), path, batch_id)


def write_folding(rows: DataFrame, path: str, batch_id: int, fold: Callable[[DataFrame], DataFrame],
                  fold_every: int = FOLD_EVERY) -> None:
    """Record a micro-batch's ``rows`` in a table that has at most ``2 * fold_every`` versions however long it runs.

    Versions take turns in two sets of ``fold_every`` folders. The first version of a set also takes over the other set:
    ``fold`` gets the rows of both and returns what is still needed. The folders of the other set are then written over one
    by one. So a replayed batch finds all that it folded the first time and writes the same folder again. Batch ids must
    follow each other, as those of a streaming query do.
    """
    rows = rows.withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
    slot = batch_id % (2 * fold_every)
    if batch_id and batch_id % fold_every == 0:
        first = (slot + fold_every) % (2 * fold_every)
        # the filter on the folders' own column keeps the one that is written from being read
        before = rows.sparkSession.read.parquet(path).filter(F.col(SLOT).between(first, first + fold_every - 1)).drop(SLOT)
        rows = fold(before.unionByName(rows))
    rows.write.mode("overwrite").parquet(f"{path}/{SLOT}={slot}")


def publish_keyed(df: DataFrame, path: str, batch_id: int, key_cols: Sequence[str], deleted_col: str | None = None,
                  fold_every: int = FOLD_EVERY) -> None:
    """Record a micro-batch's values with ``write_folding``, which keeps the newest version of every key."""
    def newest(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in key_cols]
        return rows.groupBy(*key_cols).agg(F.max_by(F.struct(*values), BATCH).alias("v")).select(*key_cols, "v.*")

    write_folding(_with_tombstones(df, deleted_col), path, batch_id, newest, fold_every)


def read_keyed_current(spark: SparkSession, path: str, key_cols: Sequence[str],
                       include_deleted: bool = False, newest_by: str = BATCH) -> DataFrame:
    """The newest version of each key; deleted keys are left out unless asked for.

    Versions are ordered by ``newest_by``: the batch id by default, or a column of the rows such
    as a change sequence number, in which case an older change written later never wins.
    """
    versions = spark.read.parquet(path).drop(SLOT)
    values = [c for c in versions.columns if c not in set(key_cols) | {BATCH}]
    order = F.col(BATCH) if newest_by == BATCH else F.struct(newest_by, BATCH)
    latest = versions.groupBy(*key_cols).agg(F.max_by(F.struct(*values), order).alias("v"))
    if include_deleted:
        return latest.select(*key_cols, *[F.col(f"v.{c}").alias(c) for c in values])
    return (latest.filter(~F.col(f"v.{TOMBSTONE}"))
            .select(*key_cols, *[F.col(f"v.{c}").alias(c) for c in values if c != TOMBSTONE]))


def compact_keyed(spark: SparkSession, path: str, key_cols: Sequence[str], into: str, newest_by: str = BATCH) -> None:
    """Write the newest version of every key in ``path`` to ``into`` as a single version (batch 0).

    ``newest_by`` is the order that readers of the table use. Deleted keys stay as tombstones, so that an older
    change that arrives later can't bring them back.
    """
    current = read_keyed_current(spark, path, key_cols, include_deleted=True, newest_by=newest_by)
    write_batch_partition(current, into, 0)


def write_text_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column DataFrame of text lines to a new text folder; an existing folder is refused, not replaced."""
    lines.select(F.col(lines.columns[0]).cast("string").alias("value")).write.mode("errorifexists").text(path)


def delete_then_append_jdbc(df: DataFrame, url: str, table: str, batch_id: int,
                            properties: dict[str, str] | None = None) -> None:
    """Replace one batch of a relational report table in one transaction, so readers see the old rows or the new ones.

    Spark's JDBC writer first writes the rows in parallel to ``{table}_staging``. The batch is then exchanged inside the
    database through a connection opened on the Spark driver. A failure before the commit leaves the old rows.
    """
    props = dict(properties or {})
    rows = df.withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
    staging = f"{table}_staging"
    rows.write.mode("overwrite").option("truncate", True).jdbc(url, staging, properties=props)
    rows.limit(0).write.mode("append").jdbc(url, table, properties=props)  # makes the table on the first run
    jvm = df.sparkSession.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    quote = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier
    columns = ", ".join(quote(c) for c in rows.columns)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.setAutoCommit(False)
        statement = conn.createStatement()
        statement.executeUpdate(f"DELETE FROM {table} WHERE {quote(BATCH)} = {int(batch_id)}")
        statement.executeUpdate(f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}")
        conn.commit()
    finally:
        conn.rollback()  # undoes what a failure left open
        conn.close()
