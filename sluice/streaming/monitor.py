"""The streaming top-up monitor: running totals, minute trend, per-batch rankings and rejects.

The monitor runs in two hops. A staging query parses each message once, classifies it, drops
copies of landed records and attaches the region, and appends the narrow order and reject rows to
a Parquet file sink; the sink's commit log makes the staged table exactly once, and downstream
file streams only ever see committed files. Every output is then its own checkpointed query over
the staged table, so each one resumes from its own saved position and a restart never double
counts:

* totals and region counters live in Spark's aggregation state and are published as absolute
  values, so a replayed batch rewrites the same values; old versions are folded as it runs;
* `published` is one table of the totals and the trend that is replaced as a whole, so its storage stays that of a few
  versions and its values always belong together;
* per-batch rankings are written under ``batch_id=N``, or to a relational table if one is given,
  and a replayed batch replaces its own rows;
* rejects go to a Parquet file sink, whose commit log makes them exactly once.

Copies of a landed record are dropped by a streaming de-duplication on the record key. Without a
watermark it is exact and keeps every key in state; ``dedupe_delay`` bounds the state by dropping
keys older than that delay behind the newest arrival time, which is only exact if copies arrive
within it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.timefmt import parse_compact_millis
from sluice.operators import recharge as rc
from sluice.operators import recharge_reports as rr
from sluice.session import state_on_disk
from sluice.sinks import reports as sinks
from sluice.sinks.snapshots import publish_snapshot, read_snapshot
from sluice.sinks.tables import delete_then_append_jdbc, publish_keyed, read_keyed_current, write_batch_partition

DEFAULT_INTERVAL = "5 seconds"
STAGE = "records"

# Rows of the staged table: accepted orders and rejected records, one per distinct landed record.
STAGED_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 3)),
    T.StructField("success", T.IntegerType()),
    T.StructField("latency_ms", T.LongType()),
    T.StructField("day", T.StringType()),
    T.StructField("hour", T.StringType()),
    T.StructField("minute", T.StringType()),
    T.StructField("province_code", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("value", T.StringType()),
])
FACT_OUTPUTS = ("totals", "minute_trend", "batch_reports", "hourly_failures", "province_success",
                "dedup_requests", "retry_outcomes", "windowed_orders", "rejects", "published")


@dataclass
class MonitorPaths:
    """Output folders and one checkpoint folder per query, all below ``root``."""
    root: str

    def out(self, name: str) -> str:
        return f"{self.root}/out/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


@dataclass
class StreamSettings:
    """With ``report_url``, a JDBC address, the per-batch reports go to that database's tables instead of folders."""
    trigger: dict = field(default_factory=lambda: {"processingTime": DEFAULT_INTERVAL})
    dedupe_delay: str | None = None
    report_url: str | None = None
    report_properties: dict[str, str] = field(default_factory=dict)


def stream_records(messages: DataFrame, settings: StreamSettings, keep: tuple[str, ...] = ("kafka_ts",),
                   with_reject_value: bool = False, outcomes: tuple[str, ...] | None = None) -> DataFrame:
    """Classified distinct records of a message stream (see ``recharge.classify``).

    Records are narrowed to ``outcomes`` before the de-duplication, so its state holds only the
    keys of records this query uses. Messages are dealt out by the record key before they are parsed: a micro-batch may come
    from a few large files, but all cores parse it, and the de-duplication finds its records in place.
    """
    messages = messages.repartition(*rc.RECORD_KEY)
    extra = tuple(keep) + (("value",) if with_reject_value and "value" not in keep else ())
    rows = rc.classify(rc.decode_events(messages, keep=tuple(dict.fromkeys(extra + ("kafka_ts",)))))
    if with_reject_value:
        rows = rows.withColumn("value", F.when(F.col("outcome") == rc.REJECTED, F.col("value")))
    if outcomes is not None:
        rows = rows.filter(F.col("outcome").isin(list(outcomes)))
    if settings.dedupe_delay:
        return rows.withWatermark("kafka_ts", settings.dedupe_delay).dropDuplicatesWithinWatermark(rc.RECORD_KEY)
    return rows.dropDuplicates(rc.RECORD_KEY)


def stream_facts(messages: DataFrame, dimension: DataFrame, settings: StreamSettings,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    rows = stream_records(messages, settings, keep=keep, outcomes=(rc.ACCEPTED,))
    return rc.enrich_province(rows, dimension).select(*rc.FACT_COLUMNS, *keep)


def record_rows(messages: DataFrame, dimension: DataFrame, settings: StreamSettings) -> DataFrame:
    """Accepted orders and rejected records of a message stream, with the staged table's columns."""
    rows = stream_records(messages, settings, keep=("kafka_ts",), with_reject_value=True,
                          outcomes=(rc.ACCEPTED, rc.REJECTED))
    return rc.enrich_province(rows, dimension).select(*[f.name for f in STAGED_SCHEMA.fields])


def start_stage(messages: DataFrame, dimension: DataFrame, paths: MonitorPaths,
                settings: StreamSettings) -> StreamingQuery:
    """Parse, classify, de-duplicate and enrich once; append orders and rejects to the staged table."""
    staged = record_rows(messages, dimension, settings)
    with state_on_disk(staged.sparkSession):
        return (staged.writeStream.outputMode("append").trigger(**settings.trigger).format("parquet")
                .option("checkpointLocation", paths.checkpoint(STAGE)).option("path", paths.out(STAGE)).start())


def staged_rows(spark: SparkSession, paths: MonitorPaths) -> DataFrame:
    """The staged table as a stream; only files committed by the staging query are read.

    The folder is created up front so outputs can start before the first staged batch lands.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(paths.out(STAGE))
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return spark.readStream.schema(STAGED_SCHEMA).parquet(paths.out(STAGE))


def staged_facts(staged: DataFrame) -> DataFrame:
    return staged.filter(F.col("outcome") == rc.ACCEPTED).select(*rc.FACT_COLUMNS, "kafka_ts")


def _start(df: DataFrame, name: str, paths: MonitorPaths, settings: StreamSettings, mode: str,
           batch_fn) -> StreamingQuery:
    with state_on_disk(df.sparkSession):
        return (df.writeStream.outputMode(mode).trigger(**settings.trigger)
                .option("checkpointLocation", paths.checkpoint(name))
                .foreachBatch(batch_fn).start())


def start_totals(facts: DataFrame, paths: MonitorPaths, settings: StreamSettings) -> StreamingQuery:
    target = paths.out("totals")
    totals = rr.recharge_totals(facts)
    return _start(totals, "totals", paths, settings, "complete",
                  lambda df, batch_id: publish_keyed(sinks.totals_as_keys(df), target, batch_id, ["key"]))


def start_minute_trend(facts: DataFrame, paths: MonitorPaths, settings: StreamSettings) -> StreamingQuery:
    """Changed minutes are emitted each batch (update mode) with their cumulative counts."""
    target = paths.out("minute_trend")
    return _start(rr.orders_per_minute(facts), "minute_trend", paths, settings, "update",
                  lambda df, batch_id: publish_keyed(sinks.minutes_as_keys(df), target, batch_id, ["key", "field"]))


def start_published(facts: DataFrame, paths: MonitorPaths, settings: StreamSettings) -> StreamingQuery:
    """Replace the published totals and minute trend by those of all records so far, both from the same micro-batch.

    State and table hold one or two rows for each minute that has orders, whatever the number of records and micro-batches.
    """
    return _start(rr.minute_values(facts), "published", paths, settings, "complete",
                  lambda minutes, _: publish_snapshot(sinks.published_values(minutes), paths.out("published")))


def start_keyed_aggregate(rows: DataFrame, name: str, key_cols: list[str], paths: MonitorPaths,
                          settings: StreamSettings) -> StreamingQuery:
    """Publish the changed rows of a keyed streaming aggregate as versions of a keyed table."""
    target = paths.out(name)
    return _start(rows, name, paths, settings, "update",
                  lambda df, batch_id: publish_keyed(df, target, batch_id, key_cols))


def start_batch_reports(facts: DataFrame, paths: MonitorPaths, settings: StreamSettings,
                        n: int = 10, with_hourly_failures: bool = True, as_coded: bool = False) -> StreamingQuery:
    """Rank regions within each micro-batch alone and append the ranking tagged with the batch id."""
    def publish(rows: DataFrame, table: str, batch_id: int) -> None:
        if settings.report_url:
            delete_then_append_jdbc(rows, settings.report_url, table, batch_id, settings.report_properties)
        else:
            write_batch_partition(rows, paths.out(table), batch_id)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        hours = rr.hour_counts(batch).persist()  # all that the reports count
        try:
            success = rr.province_success(hours, counted=True)
            ranking = rr.top_provinces_as_coded(success, n) if as_coded else rr.top_provinces(success, n)
            if as_coded:
                ranking = ranking.withColumn("success_rate", F.col("success_rate").cast("double"))
            publish(sinks.top_province_rows(ranking), "top10", batch_id)
            if with_hourly_failures:
                failures = rr.hourly_failures(hours, counted=True).hint("rebalance")  # kept rows lie in many small partitions
                publish(sinks.hourly_failure_rows(failures), "provinceHours", batch_id)
        finally:
            hours.unpersist()

    return _start(facts, "batch_reports", paths, settings, "append", per_batch)


def start_rejects(staged: DataFrame, paths: MonitorPaths, settings: StreamSettings) -> StreamingQuery:
    """Quarantine: rejected records with their raw value and reason."""
    rows = staged.filter(F.col("outcome") == rc.REJECTED).select(*rc.RECORD_KEY, "value", "reason")
    return (rows.writeStream.outputMode("append").trigger(**settings.trigger).format("parquet")
            .option("checkpointLocation", paths.checkpoint("rejects"))
            .option("path", paths.out("rejects")).start())


def start_read_positions(messages: DataFrame, paths: MonitorPaths, settings: StreamSettings) -> StreamingQuery:
    """Next offset to read per topic and partition, published as it advances."""
    positions = (messages.groupBy("topic", "kafka_partition")
                 .agg((F.max("kafka_offset") + 1).alias("until_offset"), F.max("kafka_ts").alias("last_ts")))
    return start_keyed_aggregate(positions, "read_positions", ["topic", "kafka_partition"], paths, settings)


def start_windowed_orders(facts: DataFrame, paths: MonitorPaths, settings: StreamSettings,
                          delay: str = "10 minutes", width: str = "1 minute") -> StreamingQuery:
    """Event-time windows of request time with a watermark; windows are final once the watermark passes.

    Records whose request time is behind the watermark are dropped, which bounds the state.
    """
    timed = facts.select(parse_compact_millis(F.substring("request_id", 1, 17)).alias("request_time"))
    counts = (timed.filter(F.col("request_time").isNotNull())
              .withWatermark("request_time", delay)
              .groupBy(F.window("request_time", width))
              .agg(F.count(F.lit(1)).alias("orders"))
              .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "orders"))
    return (counts.writeStream.outputMode("append").trigger(**settings.trigger).format("parquet")
            .option("checkpointLocation", paths.checkpoint("windowed_orders"))
            .option("path", paths.out("windowed_orders")).start())


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for finite (availableNow) queries to end; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def finish(queries: list[StreamingQuery]) -> None:
    """Let running queries read all that has landed, then stop them."""
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()


def run_monitor(spark: SparkSession, messages_fn, dimension: DataFrame, root: str,
                settings: StreamSettings | None = None, outputs: tuple[str, ...] = (
                    "totals", "minute_trend", "batch_reports", "rejects", "read_positions"),
                wait: bool = True) -> list[StreamingQuery]:
    """Start the monitor; ``messages_fn()`` builds a fresh source stream for each query that reads it.

    When two or more outputs need the parsed records they share a staging query. With a finite
    trigger (availableNow) it runs to completion before the outputs start; with a processing-time
    trigger all queries run side by side and the outputs follow the staged table one trigger
    behind. A single output reads the source directly. The region dimension is loaded once.
    """
    settings = settings or StreamSettings()
    dimension = dimension.persist()
    paths = MonitorPaths(root)
    finite = "availableNow" in settings.trigger or "once" in settings.trigger
    use_stage = sum(1 for name in outputs if name in FACT_OUTPUTS) > 1
    started: list[StreamingQuery] = []
    if use_stage:
        stage = start_stage(messages_fn(), dimension, paths, settings)
        if finite:
            await_all([stage])
        else:
            started.append(stage)
    for name in outputs:
        if name == "read_positions":
            started.append(start_read_positions(messages_fn(), paths, settings))
            continue
        staged = staged_rows(spark, paths) if use_stage else record_rows(messages_fn(), dimension, settings)
        facts = staged_facts(staged)
        if name == "rejects":
            started.append(start_rejects(staged, paths, settings))
        elif name == "totals":
            started.append(start_totals(facts, paths, settings))
        elif name == "minute_trend":
            started.append(start_minute_trend(facts, paths, settings))
        elif name == "published":
            started.append(start_published(facts, paths, settings))
        elif name == "batch_reports":
            started.append(start_batch_reports(facts, paths, settings))
        elif name == "hourly_failures":
            started.append(start_keyed_aggregate(rr.hourly_failures(facts), name, ["province", "hour"], paths, settings))
        elif name == "province_success":
            counts = facts.groupBy("province").agg(F.count(F.lit(1)).alias("orders"),
                                                   F.sum("success").cast("long").alias("successes"))
            started.append(start_keyed_aggregate(counts, name, ["province"], paths, settings))
        elif name == "dedup_requests":
            per_request = facts.groupBy("request_id").agg(F.count(F.lit(1)).alias("copies"),
                                                          F.min("kafka_ts").alias("first_ts"))
            started.append(start_keyed_aggregate(per_request, name, ["request_id"], paths, settings))
        elif name == "retry_outcomes":
            started.append(start_keyed_aggregate(rr.retry_outcomes(facts), name, ["request_id"], paths, settings))
        elif name == "windowed_orders":
            started.append(start_windowed_orders(facts, paths, settings))
        else:
            raise ValueError(f"unknown monitor output {name!r}")
    if wait:
        await_all(started)
    return started


def read_output(spark: SparkSession, root: str, name: str, key_cols: list[str]) -> DataFrame:
    return read_keyed_current(spark, MonitorPaths(root).out(name), key_cols)


def state_differences(spark: SparkSession, root: str, published: str) -> DataFrame:
    """Values of a stopped monitor's saved state that the table at ``published`` lacks or has otherwise, and the reverse.

    One row per key and field with ``state_value`` and ``published_value``; none if all is well. Both are only read.
    """
    state = spark.read.format("statestore").load(MonitorPaths(root).checkpoint("published")).select("key.*", "value.*")
    # the state of a decimal sum has a second column
    minutes = state.toDF("day", "minute", "success", "orders", "amount", "amount_empty")
    truth = sinks.published_values(minutes).withColumnRenamed("value", "state_value")
    found = read_snapshot(spark, published).toDF("_key", "_field", "published_value")
    same_place = (F.col("key") == F.col("_key")) & F.col("field").eqNullSafe(F.col("_field"))
    # a joined row has the key of one side at least, and the field of that side
    either = truth.join(found, same_place, "full_outer").filter(~F.col("state_value").eqNullSafe(F.col("published_value")))
    return either.select(F.coalesce("key", "_key").alias("key"), F.coalesce("field", "_field").alias("field"),
                         "state_value", "published_value")
