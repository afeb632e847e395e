"""Published tables under readers, restarts and many versions, and the stream of landed records behind them."""

import os
import threading
from pathlib import Path

from pyspark.sql import functions as F

from samples import DIMENSION_LINES, lines_df, messages_df
from sluice.operators import recharge as rc
from sluice.operators import recharge_reports as rr
from sluice.session import PARTITIONS, STATE_STORE, state_on_disk
from sluice.sinks import reports as sinks
from sluice.sinks.snapshots import FOLDERS, publish_snapshot, read_snapshot
from sluice.sources import dimension as dim
from sluice.sources.streams import follow_records
from sluice.streaming.monitor import MonitorPaths, StreamSettings, finish, run_monitor, state_differences, stream_records

NOW = StreamSettings(trigger={"processingTime": "0 seconds"})


def local(path):
    return Path(path.replace("file:", ""))


def test_readers_see_whole_versions_while_the_table_is_replaced(spark, scratch):
    version = lambda n: spark.range(400).repartition(4).select(F.lit(n).alias("version"))
    publish_snapshot(version(0), scratch)
    seen, done = [], threading.Event()

    def read():
        while not done.is_set():
            seen.append([(r.version, r["count"]) for r in read_snapshot(spark, scratch).groupBy("version").count().collect()])

    reader = threading.Thread(target=read)
    reader.start()
    try:
        for n in range(1, 8):  # fewer than there are folders, however slow the reader
            publish_snapshot(version(n), scratch)
    finally:
        done.set()
        reader.join()
    assert seen and all(len(s) == 1 and s[0][1] == 400 for s in seen)
    assert [s[0][0] for s in seen] == sorted(s[0][0] for s in seen)
    assert read_snapshot(spark, scratch).first().version == 7
    for n in range(8, 15):
        publish_snapshot(version(n), scratch)
    assert len(list(local(scratch).glob("turn=*"))) == FOLDERS and read_snapshot(spark, scratch).first().version == 14
    publish_snapshot(version(15).limit(0), scratch)
    assert read_snapshot(spark, scratch).count() == 0


def test_an_unfinished_version_is_not_read(spark, scratch):
    publish_snapshot(spark.range(3), scratch)
    spark.range(9).write.mode("overwrite").parquet(f"{scratch}/turn=2")  # stopped before it was marked
    assert read_snapshot(spark, scratch).count() == 3
    publish_snapshot(spark.range(5), scratch)
    assert read_snapshot(spark, scratch).count() == 5


def test_store_equals_batch_after_restarts_and_a_replay(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/monitor"
    dimension = dim.load_dimension(lines_df(spark, DIMENSION_LINES))
    everything = messages_df(spark, copies=(0,))
    table = MonitorPaths(root).out("published")

    def run():
        finish(run_monitor(spark, lambda: follow_records(spark, landing, None, "earliest", 2, "*.parquet"), dimension, root, NOW,
                           outputs=("published",), wait=False))
        return {tuple(r) for r in read_snapshot(spark, table).collect()}

    everything.filter("kafka_offset <> 1").coalesce(1).write.mode("append").parquet(landing)
    run()
    everything.filter("kafka_offset <= 1").coalesce(1).write.mode("append").parquet(landing)
    stored = run()
    expected = {tuple(r) for r in sinks.published_values(rr.minute_values(rc.accepted_orders(everything))).collect()}
    assert stored == expected

    commits = local(MonitorPaths(root).checkpoint("published")) / "commits"
    last = max(int(f.name) for f in commits.iterdir() if f.name.isdigit())
    for name in (str(last), f".{last}.crc"):  # as if stopped between publishing and saving the position
        if (commits / name).exists():
            os.remove(commits / name)
    assert run() == expected
    assert len(list(local(table).glob("turn=*"))) <= FOLDERS

    assert state_differences(spark, root, table).count() == 0
    wrong = read_snapshot(spark, table).filter("field is not null").withColumn("value", F.col("value") + 1)
    publish_snapshot(wrong, f"{scratch}/wrong")
    found = {(r.key, r.field): (r.state_value, r.published_value) for r in state_differences(spark, root, f"{scratch}/wrong").collect()}
    assert found == {(k, f): (v, v + 1 if f else None) for k, f, v in expected}


def test_starting_position_counts_on_the_first_start_only(spark, scratch):
    landing = f"{scratch}/landing"
    land = lambda first, last: (messages_df(spark, copies=()).limit(1).crossJoin(spark.range(first, last)).drop("kafka_offset")
                                .withColumnRenamed("id", "kafka_offset").coalesce(1).write.mode("append").parquet(landing))

    def offsets(name, starting, most):
        records = follow_records(spark, landing, None, starting, most, "*.parquet").select("kafka_offset")
        query = (records.writeStream.format("parquet").option("path", f"{scratch}/{name}")
                 .option("checkpointLocation", f"{scratch}/{name}-checkpoint").start())
        finish([query])
        assert max((p["numInputRows"] for p in query.recentProgress), default=0) <= most
        return sorted(r.kafka_offset for r in spark.read.schema("kafka_offset long").parquet(f"{scratch}/{name}").collect())

    land(0, 10)
    assert offsets("latest", "latest", 100) == []
    assert offsets("earliest", "earliest", 3) == list(range(10))
    land(10, 15)
    assert offsets("latest", "latest", 2) == list(range(10, 15))
    assert offsets("earliest", "latest", 4) == list(range(15))


def test_report_job_replaces_its_batch_in_a_database(spark, scratch):
    from sluice.plans.outputs import recharge_report_job

    tables = f"{scratch}/tables"
    os.makedirs(local(scratch))
    # a database that only this process sees
    where = {"report_url": f"jdbc:derby:{local(scratch)}/derby;create=true",
             "report_properties": {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}}
    lines_df(spark, DIMENSION_LINES).write.parquet(f"{tables}/region_code_lines.parquet")
    run = lambda batch: sorted(recharge_report_job(spark, tables, f"{scratch}/out", batch, **where).collect(), key=repr)
    messages_df(spark).write.parquet(f"{tables}/recharge_messages.parquet")
    first = run(0)
    assert {r.report for r in first} == {"totals", "trend", "top10", "provinceHours"}
    assert run(0) == first and run(1) == first
    messages_df(spark, lines=["[]"]).write.mode("overwrite").parquet(f"{tables}/recharge_messages.parquet")
    assert [(r.report, r.value) for r in run(0)] == [("totals", 0)] * 3
    left = spark.read.jdbc(where["report_url"], "top10", properties=where["report_properties"])
    assert {r.batch_id for r in left.collect()} == {1}


def test_region_reports_share_one_pass_over_the_stored_orders(spark, scratch, monkeypatch):
    from sluice.plans import outputs

    plans, write = {}, outputs.write_batch_partition

    def noted(rows, path, batch_id):
        plans[os.path.basename(path)] = rows._jdf.queryExecution().optimizedPlan().toString()
        write(rows, path, batch_id)

    monkeypatch.setattr(outputs, "write_batch_partition", noted)
    messages_df(spark).write.parquet(f"{scratch}/tables/recharge_messages.parquet")
    lines_df(spark, DIMENSION_LINES).write.parquet(f"{scratch}/tables/region_code_lines.parquet")
    outputs.recharge_report_job(spark, f"{scratch}/tables", f"{scratch}/out").collect()
    assert "InMemoryRelation" in plans["top10"] and "InMemoryRelation" in plans["provinceHours"]


def test_messages_of_one_large_file_are_parsed_by_many_tasks(spark):
    rows = stream_records(messages_df(spark).coalesce(1), NOW)
    plan = rows._jdf.queryExecution().executedPlan().toString()  # what comes later stands above
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.rindex("from_json") < plan.index("Exchange hashpartitioning")


def test_monitor_keeps_its_state_on_disk(spark, scratch):
    landing, before = f"{scratch}/landing", spark.conf.get(STATE_STORE, None)
    messages_df(spark).write.parquet(landing)
    finish(run_monitor(spark, lambda: follow_records(spark, landing, None, "earliest", 100, "*.parquet"),
                       dim.load_dimension(lines_df(spark, DIMENSION_LINES)), scratch, NOW, outputs=("published",), wait=False))
    assert "RocksDB" in (local(MonitorPaths(scratch).checkpoint("published")) / "offsets/0").read_text()
    assert spark.conf.get(STATE_STORE, None) == before


def test_published_values_parse_each_message_once(spark):
    values = sinks.published_values(rr.minute_values(rc.accepted_orders(messages_df(spark))))
    assert values._jdf.queryExecution().executedPlan().toString().count("from_json") == 1


def test_totals_are_published_without_orders(spark):
    values = sinks.published_values(rr.minute_values(rc.accepted_orders(messages_df(spark, lines=["[]"]))))
    assert {tuple(r) for r in values.collect()} == {("orders", None, 0), ("reChargeAmount", None, 0), ("reChargeSuccessCounts", None, 0)}


def test_state_is_dealt_to_a_few_stores_for_each_core(spark):
    before = spark.conf.get(PARTITIONS)
    try:
        spark.conf.set(PARTITIONS, "1000")
        with state_on_disk(spark):
            assert int(spark.conf.get(PARTITIONS)) == 3 * spark.sparkContext.defaultParallelism
        assert spark.conf.get(PARTITIONS) == "1000"
        spark.conf.set(PARTITIONS, "2")
        with state_on_disk(spark):
            assert spark.conf.get(PARTITIONS) == "2"
    finally:
        spark.conf.set(PARTITIONS, before)


def test_written_keys_are_not_looked_up_to_count_them(spark):
    with state_on_disk(spark):
        assert spark.conf.get("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows") == "false"
