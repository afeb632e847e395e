"""Session helpers: building a session with sane defaults and finding the shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
# State on local disk, with a bound on the memory that all stores of an executor use together.
DISK_STATE = {
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # counting the keys would look up each one again when it is written
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
PARTITIONS = "spark.sql.shuffle.partitions"
STATE_STORES_PER_CORE = 3


def build_session(master: str | None = "local[*]", app_name: str = "sluice", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for these jobs.

    UTC clock, AQE with partition coalescing and skew-join splitting, dynamic partition overwrite
    (so rewriting a batch or a day replaces only that partition), no web UI, and the RocksDB state
    store, which keeps large streaming state (one key per record for exact de-duplication) on local
    disk with changelog checkpoints instead of in executor memory. ``shuffle_partitions`` is only
    set when given, so a cluster's own value stands; size it so one partition holds roughly
    100-200 MB of the largest shuffle, since AQE can merge small partitions but never splits a
    stage's partitions beyond this count (skewed join partitions excepted).
    """
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    builder = (
        builder
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    for key, value in DISK_STATE.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streaming queries that start inside keep their state on disk, unless the session names a state store of its own.

    Spark's default store holds all state in memory and copies it for each micro-batch.

    Their state is dealt to a few stores for each core at most. Every micro-batch opens and saves every store and reports
    on it to the driver, whether it has rows or not, so that stores beyond the cores only add to its time. A query that is
    started again keeps the number it began with.
    """
    settings = {PARTITIONS: str(min(shuffle_partitions(spark), STATE_STORES_PER_CORE * spark.sparkContext.defaultParallelism))}
    if spark.conf.get(STATE_STORE, None) is None:
        settings |= DISK_STATE
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``).

    Streaming checkpoints, stored state tables and lineage cuts all live below it, so that a
    lost executor or a restarted job finds them again. Raises when no folder is configured,
    because a machine-local temporary folder would not survive on a cluster.
    """
    root = None
    try:
        root = spark.conf.get(CHECKPOINT_CONF, None)
    except Exception:
        root = None
    if not root:
        try:
            sc = spark.sparkContext
            root = sc.getConf().get(CHECKPOINT_CONF, None)
            if not root:
                opt = sc._jsc.sc().getCheckpointDir()
                root = opt.get() if opt.isDefined() else None
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            f"no shared checkpoint folder: set {CHECKPOINT_CONF} or call sparkContext.setCheckpointDir()")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/sluice/{job}/{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, or the cluster's default parallelism when it is not a number."""
    try:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        return spark.sparkContext.defaultParallelism
