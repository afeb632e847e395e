"""Streams end equal to batch results across several files, a late record, copies and restarts."""

import os
import random

import pytest
from pyspark.sql import functions as F

from samples import DIMENSION_LINES, changes_df, lines_df, messages_df
from sluice.operators import keyed as kv
from sluice.operators import recharge as rc
from sluice.operators import recharge_reports as rr
from sluice.sinks import reports as sinks
from sluice.sources import dimension as dim
from sluice.sources.streams import read_change_stream, read_event_stream
from sluice.streaming import keyed as ks
from sluice.streaming.monitor import MonitorPaths, StreamSettings, read_output, run_monitor

ONCE = StreamSettings(trigger={"availableNow": True})


def _land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_monitor_restart_equals_batch(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/monitor"
    dimension = dim.load_dimension(lines_df(spark, DIMENSION_LINES))
    all_msgs = messages_df(spark, copies=(0,))
    # Line 2 arrives last, after a restart, together with a copy of an already counted record.
    first = all_msgs.filter(F.col("kafka_offset") != 1)
    late = all_msgs.filter(F.col("kafka_offset").isin(1, 0))

    def source():
        return read_event_stream(spark, landing, glob="*.parquet", max_files_per_trigger=1)

    outputs = ("totals", "minute_trend", "batch_reports", "rejects", "province_success")
    _land(first, landing)
    run_monitor(spark, source, dimension, root, ONCE, outputs=outputs)
    _land(late, landing)
    run_monitor(spark, source, dimension, root, ONCE, outputs=outputs)

    facts = rc.recharge_facts(all_msgs, dimension)
    paths = MonitorPaths(root)
    assert sinks.totals_row(sinks.read_totals(spark, paths.out("totals"))).collect() == rr.recharge_totals(facts).collect()
    trend = {(r.key, r.field, r.value) for r in sinks.read_minute_trend(spark, paths.out("minute_trend")).collect()}
    assert trend == {(r.day, r.minute, r.orders) for r in rr.orders_per_minute(facts).collect()}
    success = {(r.province, r.orders, r.successes) for r in read_output(spark, root, "province_success", ["province"]).collect()}
    assert success == {(r.province, r.orders, r.successes) for r in rr.province_success(facts).collect()}
    rejects = spark.read.parquet(paths.out("rejects")).collect()
    assert [r.reason for r in rejects] == ["not_json"]
    top10 = spark.read.parquet(paths.out("top10"))
    assert top10.select("batch_id").distinct().count() == 2
    hours = spark.read.parquet(paths.out("provinceHours"))
    per_hour = {(r.province, r.times, r.counts) for r in
                hours.groupBy("province", "times").agg(F.sum("counts").alias("counts")).collect()}
    assert per_hour == {(r.province, r.hour, r.failures) for r in rr.hourly_failures(facts).collect()}


def test_replayed_batch_overwrites_its_output(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/monitor"
    dimension = dim.load_dimension(lines_df(spark, DIMENSION_LINES))
    _land(messages_df(spark), landing)

    def source():
        return read_event_stream(spark, landing, glob="*.parquet")

    run_monitor(spark, source, dimension, root, ONCE, outputs=("totals", "batch_reports"))
    for name in ("totals", "batch_reports"):
        commits = os.path.join(MonitorPaths(root).checkpoint(name).replace("file:", ""), "commits")
        for name_ in ("0", ".0.crc"):
            if os.path.exists(os.path.join(commits, name_)):
                os.remove(os.path.join(commits, name_))
    run_monitor(spark, source, dimension, root, ONCE, outputs=("totals", "batch_reports"))
    totals = sinks.totals_row(sinks.read_totals(spark, MonitorPaths(root).out("totals"))).first()
    assert (totals.orders, totals.success_count) == (5, 3)
    assert spark.read.parquet(MonitorPaths(root).out("top10")).count() == 3


def test_keyed_streams_equal_batch(spark, scratch):
    changes = [(5, "a", "f", "put", "new"), (3, "a", "f", "put", "old"), (4, "a", "g", "delete", None),
               (2, "a", "g", "put", "gone"), (7, "c", "value", "add", "2"), (6, "c", "value", "put", "10"),
               (1, "c", "value", "add", "100"), (8, "set:s", "x", "put", "1"), (9, "set:s", "y", "put", "1"),
               (10, "set:s", "x", "delete", None), (6, "c", "value", "put", "10")]
    landing = f"{scratch}/changes"
    for chunk in (changes[:4], changes[4:8], changes[8:]):
        changes_df(spark, chunk).coalesce(1).write.mode("append").parquet(landing)
    trig = {"availableNow": True}
    def src():
        return read_change_stream(spark, landing, glob="*.parquet")
    qs = [ks.start_latest_attributes(src(), f"{scratch}/attrs", f"{scratch}/cp1", trig),
          ks.start_set_members(src(), f"{scratch}/sets", f"{scratch}/cp2", trig),
          ks.start_counter_store(src(), f"{scratch}/store", f"{scratch}/cp3", trig)]
    for q in qs:
        q.awaitTermination()
    full = changes_df(spark, changes)
    assert sorted(map(tuple, ks.read_latest_attributes(spark, f"{scratch}/attrs").collect())) == \
        sorted(map(tuple, kv.latest_attributes(full).collect()))
    assert sorted(map(tuple, ks.read_set_members(spark, f"{scratch}/sets").collect())) == \
        sorted(map(tuple, kv.set_members(full).collect()))
    assert sorted(map(tuple, ks.read_counter_balances(spark, f"{scratch}/store").collect())) == \
        sorted(map(tuple, kv.counter_balances(full).collect()))




def test_live_monitor_follows_the_stage(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/monitor"
    dimension = dim.load_dimension(lines_df(spark, DIMENSION_LINES))
    _land(messages_df(spark), landing)
    settings = StreamSettings(trigger={"processingTime": "1 second"})
    queries = run_monitor(spark, lambda: read_event_stream(spark, landing, glob="*.parquet"), dimension, root,
                          settings, outputs=("totals", "rejects"), wait=False)
    try:
        for q in queries:  # the staging query comes first
            q.processAllAvailable()
        for q in queries[1:]:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    totals = sinks.totals_row(sinks.read_totals(spark, MonitorPaths(root).out("totals"))).first()
    assert (totals.orders, totals.success_count) == (5, 3)


def test_streams_read_tables_stored_as_folders_and_all_topics(spark, data_root, scratch):
    from pyspark.sql import functions as F

    from sluice.plans import recharge, streams

    source = os.path.join(data_root, "sf0.001")
    messages = spark.read.parquet(f"{source}/recharge_messages.parquet")
    messages = messages.withColumn("topic", F.when(F.col("kafka_offset") % 5 == 0, "another_topic").otherwise(F.col("topic")))
    messages.repartition(3).write.parquet(f"{scratch}/recharge_messages.parquet")
    spark.read.parquet(f"{source}/region_code_lines.parquet").write.parquet(f"{scratch}/region_code_lines.parquet")
    totals = recharge.recharge_totals(spark, scratch).first()
    assert totals.orders > 0
    assert [int(x) for x in streams.stream_totals(spark, scratch).first()] == [int(x) for x in totals]


def test_retries_meet_late_first_attempts_after_a_restart(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/monitor"
    dimension = dim.load_dimension(lines_df(spark, DIMENSION_LINES))
    retries = messages_df(spark, topic="topup_retry", copies=(0,)).filter("kafka_offset in (0, 2)")
    firsts = messages_df(spark).filter("kafka_offset in (1, 2)")

    def run():
        run_monitor(spark, lambda: read_event_stream(spark, landing, glob="*.parquet"), dimension, root, ONCE, outputs=("retry_outcomes",))
        rows = read_output(spark, root, "retry_outcomes", ["request_id"]).collect()
        return {r.request_id[-1]: (r.attempts, r.retries, r.first_success, r.retry_success) for r in rows}

    _land(retries, landing)
    assert run() == {"1": (0, 1, None, True), "3": (0, 1, None, False)}
    _land(firsts.unionByName(retries), landing)
    assert run() == {"1": (0, 1, None, True), "3": (1, 1, False, False)}


@pytest.mark.parametrize("disorder", [None, 12])
def test_counter_store_is_folded_and_stays_exact(spark, scratch, disorder):
    rng = random.Random(3)
    # made-up changes: one counter is never reset, values include text that is no number
    changes = [(i, f"c{i % 4}", "v", "add" if i % 4 == 0 or rng.random() < 0.9 else rng.choice(["put", "DELETE"]), rng.choice(["1", "2.5", "-3", "x"]))
               for i in range(160)]
    arrived = sorted(changes, key=lambda c: c[0] + rng.uniform(0, 11))
    landing, store = f"{scratch}/changes", f"{scratch}/store"
    source = lambda: read_change_stream(spark, landing, glob="*.parquet", max_files_per_trigger=1)
    rows = lambda df: sorted(map(tuple, df.collect()))
    for batch in range(8):
        seen = arrived[:20 * (batch + 1)]
        _land(changes_df(spark, seen[-20:] + seen[-25:-20]), landing)  # some arrive twice
        ks.start_counter_store(source(), store, f"{scratch}/checkpoint", {"availableNow": True}, disorder, fold_every=2).awaitTermination()
        if batch % 2:
            assert rows(ks.read_counter_balances(spark, store)) == rows(kv.counter_balances(changes_df(spark, seen)))
    folded = spark.read.parquet(store).filter("batch_id = 6 and settled_seq is not null")
    unsettled = folded.filter("key = 'c0' and seq > settled_seq").count()
    assert unsettled == sum(c[1] == "c0" and (disorder is None or c[0] > max(seen[:140])[0] - disorder) for c in seen[:140])
    assert folded.filter("key = 'c0'").count() == unsettled + (disorder is not None)
