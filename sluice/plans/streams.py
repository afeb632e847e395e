"""Streaming jobs over a folder of landed tables, each run to completion with an availableNow trigger.

Every job keeps its checkpoints and outputs in a fresh folder below the shared checkpoint folder
(``spark.checkpoint.dir``) and returns the final output table read back from storage.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from sluice.functions.numbers import percent_half_up
from sluice.operators import recharge as rc
from sluice.operators import recharge_reports as rr
from sluice.plans.outputs import DEFAULT_CUTOFF
from sluice.plans.recharge import messages, region_lookup
from sluice.session import run_folder
from sluice.sinks import reports as sinks
from sluice.sinks.snapshots import publish_snapshot, read_snapshot
from sluice.sources.landed import EARLIEST
from sluice.sources.streams import DEFAULT_TOPICS, follow_records, read_change_stream
from sluice.sources.streams import read_event_stream as event_stream
from sluice.streaming import keyed as ks
from sluice.streaming.monitor import (MonitorPaths, StreamSettings, await_all, finish, read_output, run_monitor,
                                      state_differences)

FINITE = {"availableNow": True}


def _monitor(spark: SparkSession, folder: str, outputs: tuple[str, ...], job: str,
             settings: StreamSettings | None = None) -> str:
    root = run_folder(spark, job)
    run_monitor(spark, lambda: event_stream(spark, folder, topics=None), region_lookup(spark, folder), root,
                settings or StreamSettings(trigger=FINITE), outputs=outputs)
    return root


def read_event_stream(spark, folder, topics=DEFAULT_TOPICS, starting: str = EARLIEST, max_records: int | None = 1_000_000):
    """Every distinct landed record read through the stream, persisted by a file sink."""
    root = run_folder(spark, "read_event_stream")
    paths = MonitorPaths(root)
    records = (follow_records(spark, folder, topics, starting, max_records)
               .select(*rc.RECORD_KEY, "kafka_ts", "value").dropDuplicates(rc.RECORD_KEY))
    q = (records.writeStream.outputMode("append").format("parquet")
         .option("checkpointLocation", paths.checkpoint("records")).option("path", paths.out("records")).start())
    finish([q])
    return spark.read.parquet(paths.out("records"))


def stream_published_store(spark, folder, out: str | None = None, starting: str = EARLIEST,
                           max_records: int | None = 1_000_000):
    """The live monitor's totals and minute trend, published as one table that is replaced in place.

    Returns what a reader finds once all records are read. With an ``out`` of an earlier run, that run goes on.
    """
    root = out or run_folder(spark, "stream_published_store")
    finish(run_monitor(spark, lambda: follow_records(spark, folder, None, starting, max_records),
                       region_lookup(spark, folder), root, StreamSettings(trigger={"processingTime": "0 seconds"}),
                       outputs=("published",), wait=False))
    return read_snapshot(spark, MonitorPaths(root).out("published"))


def monitor_state_audit(spark, folder, cutoff: datetime = DEFAULT_CUTOFF):
    """Values in which a published table put back from a backup differs from the stopped monitor's saved state.

    The backup holds the values of the messages that had arrived by ``cutoff``.
    """
    root = run_folder(spark, "monitor_state_audit")
    stream_published_store(spark, folder, out=root)
    early = messages(spark, folder).filter(F.col("kafka_ts") <= F.lit(cutoff).cast("timestamp"))
    backup = f"{root}/restored"
    publish_snapshot(sinks.published_values(rr.minute_values(rc.accepted_orders(early))), backup)
    return state_differences(spark, root, backup)


def stream_totals(spark, folder):
    """Running totals kept in streaming state; returns the final published totals."""
    root = _monitor(spark, folder, ("totals",), "stream_totals")
    return sinks.totals_row(sinks.read_totals(spark, MonitorPaths(root).out("totals")))


def stream_minute_trend(spark, folder):
    """Per-minute orders accumulated on the stream, late records included."""
    root = _monitor(spark, folder, ("minute_trend",), "stream_minute_trend")
    trend = sinks.read_minute_trend(spark, MonitorPaths(root).out("minute_trend"))
    return trend.select(F.col("key").alias("day"), F.col("field").alias("minute"), F.col("value").alias("orders"))


def stream_hourly_failures(spark, folder):
    """Failures per region and hour accumulated on the stream."""
    root = _monitor(spark, folder, ("hourly_failures",), "stream_hourly_failures")
    return read_output(spark, root, "hourly_failures", ["province", "hour"]).select("province", "hour", "failures")


def stream_province_success(spark, folder):
    """Running orders, successes and success percentage per region on the stream."""
    root = _monitor(spark, folder, ("province_success",), "stream_province_success")
    counts = read_output(spark, root, "province_success", ["province"])
    return counts.select("province", "orders", "successes", percent_half_up("successes", "orders").alias("success_rate"))


def stream_batch_reports(spark, folder):
    """Region rankings of each micro-batch alone, tagged with the batch id."""
    root = _monitor(spark, folder, ("batch_reports",), "stream_batch_reports")
    return sinks.read_batches(spark, MonitorPaths(root).out("top10"))


def stream_batch_hourly_failures(spark, folder):
    """Failures per region and hour of each micro-batch alone, tagged with the batch id.

    These are the ``provinceHours(province, times, counts)`` rows the per-batch report appends
    next to its rankings; summed over batches they give the failures per region and hour, since
    every distinct record lands in exactly one batch.
    """
    root = _monitor(spark, folder, ("batch_reports",), "stream_batch_hourly_failures")
    return sinks.read_batches(spark, MonitorPaths(root).out("provinceHours")).select("province", "times", "counts", "batch_id")


def stream_windowed_orders(spark, folder):
    """One-minute request-time windows closed by a watermark."""
    root = _monitor(spark, folder, ("windowed_orders",), "stream_windowed_orders")
    return spark.read.parquet(MonitorPaths(root).out("windowed_orders"))


def stream_dedup_requests(spark, folder):
    """Accepted records per request id on the stream, with the first arrival time."""
    root = _monitor(spark, folder, ("dedup_requests",), "stream_dedup_requests")
    return read_output(spark, root, "dedup_requests", ["request_id"]).select("request_id", "copies", "first_ts")


def stream_retry_outcomes(spark, folder):
    """Requests that were retried: whether the first attempt had failed and whether the retry succeeded.

    However late a record arrives, it counts, so the state keeps a row for every request id.
    """
    root = _monitor(spark, folder, ("retry_outcomes",), "stream_retry_outcomes")
    return (read_output(spark, root, "retry_outcomes", ["request_id"])
            .select("request_id", "attempts", "retries", "first_success", "retry_success"))


def recharge_monitor_stream(spark, folder):
    """The whole monitor; returns its final running totals."""
    root = _monitor(spark, folder, ("totals", "minute_trend", "batch_reports", "rejects", "read_positions"),
                    "recharge_monitor_stream")
    return sinks.totals_row(sinks.read_totals(spark, MonitorPaths(root).out("totals")))


def stream_latest_attributes(spark, folder):
    """Current attributes maintained from the change-log stream."""
    root = run_folder(spark, "stream_latest_attributes")
    q = ks.start_latest_attributes(read_change_stream(spark, folder), f"{root}/out", f"{root}/checkpoint", FINITE)
    await_all([q])
    return ks.read_latest_attributes(spark, f"{root}/out")


def stream_set_members(spark, folder, key_prefix: str = "set:"):
    """Set memberships maintained from the change-log stream."""
    root = run_folder(spark, "stream_set_members")
    q = ks.start_set_members(read_change_stream(spark, folder), f"{root}/out", f"{root}/checkpoint", FINITE, key_prefix)
    await_all([q])
    return ks.read_set_members(spark, f"{root}/out")


def stream_counter_balances(spark, folder):
    """Counter balances from the change-log stream, resets honoured by seq."""
    root = run_folder(spark, "stream_counter_balances")
    q = ks.start_counter_store(read_change_stream(spark, folder), f"{root}/store", f"{root}/checkpoint", FINITE)
    await_all([q])
    return ks.read_counter_balances(spark, f"{root}/store")


