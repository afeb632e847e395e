"""Queries whose result no SQL states exactly, checked against brute-force Python over the same rows."""

import datetime as dt
import os
import re
from collections import Counter, defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from sluice.plans import outputs, recharge, streams

WS = " \t\n\r\x0b\x0c"
SALARY = re.compile(r"(?:[^-/]*-)?([0-9]+(?:[.][0-9]+)?)([^0-9./])/(.*)", re.S)


def _tokens(line):
    body = line.rstrip(WS)
    return [] if body == "" else re.split(f"[{WS}]+", body)


def _yuan(salary):
    m = SALARY.fullmatch(salary)
    if not m:
        return None
    unit = {"千": 1000, "元": 1}.get(m.group(2), 10000)
    return Decimal(m.group(1)) * unit * (1 if m.group(3) == "年" else 12)


def _half_up(x: Decimal, places=2) -> str:
    return str(x.quantize(Decimal(1).scaleb(-places), rounding="ROUND_HALF_UP"))


def test_salary_report_lines(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    lines = [r.line for r in spark.read.parquet(f"{folder}/posting_lines.parquet").collect()]
    posts = [t for t in map(_tokens, lines) if len(t) == 5]
    annual = sum("年" in t[3] for t in posts)
    by_city = defaultdict(list)
    for t in posts:
        y = _yuan(t[3])
        if y is not None:
            by_city[t[2]].append(y)
    high = sum(y > 240000 for ys in by_city.values() for y in ys)
    expected = {f"年薪岗位占总岗位的比例为{repr(annual / len(posts))}", f"薪资超过2万的岗位数量为:{high}"}
    expected |= {f"{c}的平均薪资为:{_half_up(sum(ys) / len(ys) / 120000)}万/月,共有{len(ys)}个岗位"
                 for c, ys in by_city.items()}
    got = {r.line for r in outputs.write_salary_report(spark, folder, out=scratch).collect()}
    assert got == expected


def test_batch_reports_rank_each_batch(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    # The landed table is one file, so the stream sees it as one micro-batch.
    got = sorted((r.province, r["count"], r.success) for r in streams.stream_batch_reports(spark, folder).collect())
    expected = sorted((r.province, r.orders, r.success_rate) for r in recharge.top_provinces(spark, folder).collect())
    assert got == expected


def test_batch_hourly_failures_sum_to_hourly_failures(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = streams.stream_batch_hourly_failures(spark, folder)
    summed = {(r.province, r.times, r.counts) for r in
              got.groupBy("province", "times").agg(F.sum("counts").alias("counts")).collect()}
    expected = {(r.province, r.hour, r.failures) for r in recharge.hourly_failures(spark, folder).collect()}
    assert summed == expected and got.filter(F.col("batch_id").isNull()).count() == 0


def test_windowed_orders_close_behind_the_watermark(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    facts = recharge.facts(spark, folder).select("request_id").collect()
    times = []
    for r in facts:
        head = r.request_id[:17]
        try:
            times.append(dt.datetime.strptime(head, "%Y%m%d%H%M%S%f") if re.fullmatch(r"[0-9]{17}", head) else None)
        except ValueError:
            pass
    times = [t for t in times if t is not None]
    watermark = max(times) - dt.timedelta(minutes=10)
    per_minute = Counter(t.replace(second=0, microsecond=0) for t in times)
    expected = {(m, n) for m, n in per_minute.items() if m + dt.timedelta(minutes=1) <= watermark}
    got = {(r.window_start, r.orders) for r in streams.stream_windowed_orders(spark, folder).collect()}
    assert got == expected
