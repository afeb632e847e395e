"""Outputs can be written again without duplicates, and read back exactly."""

import os

from pyspark.sql import functions as F

from samples import DIMENSION_LINES, lines_df, messages_df
from sluice.operators import recharge as rc
from sluice.operators import recharge_reports as rr
from sluice.sinks import reports as sinks
from sluice.sinks.tables import delete_then_append_jdbc, publish_keyed, read_keyed_current, write_keyed_versions
from sluice.sources import dimension as dim
from sluice.sources.lines import read_text_lines


def _facts(spark):
    return rc.recharge_facts(messages_df(spark), dim.load_dimension(lines_df(spark, DIMENSION_LINES)))


def test_totals_written_twice_stay_absolute(spark, scratch):
    totals = rr.recharge_totals(_facts(spark))
    sinks.write_totals(totals, scratch, 0)
    sinks.write_totals(totals, scratch, 0)
    sinks.write_totals(totals, scratch, 1)
    got = {r.key: str(r.value) for r in sinks.read_totals(spark, scratch).collect()}
    assert got == {"orders": "5.000", "reChargeAmount": "6510.500", "reChargeSuccessCounts": "3.000"}


def test_batch_tagged_reports_replace_their_batch(spark, scratch):
    ranking = rr.top_provinces(rr.province_success(_facts(spark)))
    for batch in (0, 0, 1):
        sinks.write_top_provinces(ranking, f"{scratch}/top10", batch)
    table = spark.read.parquet(f"{scratch}/top10")
    assert table.count() == 6
    assert table.groupBy("batch_id").count().collect()[0]["count"] == 3


def test_keyed_versions_apply_tombstones(spark, scratch):
    first = spark.createDataFrame([("k1", "a", False), ("k2", "b", False)], "key string, v string, gone boolean")
    second = spark.createDataFrame([("k1", None, True), ("k3", "c", False)], "key string, v string, gone boolean")
    write_keyed_versions(first, scratch, 0, deleted_col="gone")
    write_keyed_versions(second, scratch, 1, deleted_col="gone")
    write_keyed_versions(second, scratch, 1, deleted_col="gone")
    assert sorted(tuple(r) for r in read_keyed_current(spark, scratch, ["key"]).collect()) == [("k2", "b"), ("k3", "c")]


def test_published_versions_stay_bounded(spark, scratch):
    expected = {}
    for batch in range(14):
        rows = [("total", batch, False), (f"k{batch % 5}", batch, batch % 3 == 0)] + [("once", 0, False)] * (batch == 0)
        df = spark.createDataFrame(rows, "key string, v long, gone boolean")
        for _ in range(1 + (batch % 3 == 0)):  # each fold is replayed
            publish_keyed(df, scratch, batch, ["key"], deleted_col="gone", fold_every=3)
        expected |= {k: None if gone else v for k, v, gone in rows}
        got = {r.key: r.v for r in read_keyed_current(spark, scratch, ["key"]).collect()}
        assert got == {k: v for k, v in expected.items() if v is not None}
    folders = [f for f in os.listdir(scratch.replace("file:", "")) if f.startswith("slot=")]
    assert len(folders) == 6


def test_jdbc_delete_then_append(spark, scratch):
    url = f"jdbc:derby:{scratch.replace('file:', '')}/derby;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    failures = rr.hourly_failures(_facts(spark)).select("province", F.col("hour").alias("times"),
                                                       F.col("failures").alias("counts"))
    for batch in (7, 7, 8):
        delete_then_append_jdbc(failures, url, "provinceHours", batch, props)
    table = spark.read.jdbc(url, "provinceHours", properties=props)
    assert table.count() == 6
    assert {r.BATCH_ID if "BATCH_ID" in r else r.batch_id for r in table.collect()} == {7, 8}


def test_salary_report_text(spark, scratch):
    metrics = spark.createDataFrame(
        [("annual_share", None, 0.28125, 9), ("city_mean", "青岛", 1.44, 6), ("high_salary", None, 1.0, 1)],
        "metric string, city string, value double, postings long")
    sinks.write_salary_report(metrics, f"{scratch}/report")
    lines = {r.value for r in spark.read.text(f"{scratch}/report").collect()}
    assert lines == {"年薪岗位占总岗位的比例为0.28125", "青岛的平均薪资为:1.44万/月,共有6个岗位",
                     "薪资超过2万的岗位数量为:1"}


def test_published_lines_read_back_with_numbers(spark, scratch):
    lines = lines_df(spark, ["a b", "", "  ", "第三行"])
    published = sinks.publish_lines(lines, "t", f"{scratch}/topic")
    assert published.count() == 4
    lines.select("line").coalesce(1).write.text(f"{scratch}/text")
    got = sorted((r.line_no, r.line) for r in read_text_lines(spark, f"{scratch}/text").collect())
    assert got == [(1, "a b"), (2, ""), (3, "  "), (4, "第三行")]
    assert os.path.basename(scratch)


def test_compaction_keeps_the_current_table(spark, scratch):
    from sluice.sinks.tables import compact_keyed

    for batch, rows in enumerate([[("a", 1, False), ("b", 2, False)], [("a", 3, False), ("b", None, True)]]):
        df = spark.createDataFrame(rows, "key string, n int, gone boolean")
        write_keyed_versions(df, f"{scratch}/log", batch, deleted_col="gone")
    compact_keyed(spark, f"{scratch}/log", ["key"], f"{scratch}/compact")
    assert sorted(map(tuple, read_keyed_current(spark, f"{scratch}/compact", ["key"]).collect())) == [("a", 3)]
    assert spark.read.parquet(f"{scratch}/compact").select("batch_id").distinct().count() == 1


def test_an_empty_rewrite_replaces_a_batch(spark, scratch):
    rows = spark.createDataFrame([("a", "2026030210", 3)], "province string, hour string, failures long")
    sinks.write_hourly_failures(rows, f"{scratch}/hours", 1)
    sinks.write_hourly_failures(rows, f"{scratch}/hours", 2)
    sinks.write_hourly_failures(rows.limit(0), f"{scratch}/hours", 1)
    read = sinks.read_batches(spark, f"{scratch}/hours")
    assert dict(read.dtypes)["batch_id"] == "bigint" and [r.batch_id for r in read.collect()] == [2]
