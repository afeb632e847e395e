"""Jobs that write the monitor's and the salary report's outputs and return what was stored.

Each job writes below a fresh run folder in the shared checkpoint folder (or below ``out`` when
given) and reads the stored result back, so the returned rows are exactly what a reader of the
output sees.
"""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import attribute_store as store
from sluice.operators import keyed as kv
from sluice.operators import offsets
from sluice.operators import postings as po
from sluice.operators import recharge as rc
from sluice.operators import recharge_reports as rr
from sluice.plans import keyed as keyed_plans
from sluice.plans import postings as posting_plans
from sluice.plans import recharge as recharge_plans
from sluice.session import run_folder
from sluice.sinks import reports as sinks
from sluice.sinks.facts import merge_into_fact_table, read_fact_table, rename_regions, store_fact_table
from sluice.sinks.snapshots import publish_snapshot, read_snapshot
from sluice.sinks.tables import delete_then_append_jdbc, write_batch_partition, write_text_lines
from sluice.sources import dimension as dim
from sluice.sources.tables import read_table

DEFAULT_CUTOFF = datetime(2026, 3, 5, tzinfo=timezone.utc)


def _target(spark: SparkSession, job: str, out: str | None) -> str:
    return out or run_folder(spark, job)


def write_totals(spark, folder, out: str | None = None, batch_id: int = 0):
    """Publish the totals under orders, reChargeAmount and reChargeSuccessCounts; returns the stored keys."""
    path = _target(spark, "write_totals", out)
    sinks.write_totals(recharge_plans.recharge_totals(spark, folder), path, batch_id)
    return sinks.read_totals(spark, path)


def restore_published_store(spark, folder, out: str | None = None, group_name: str = "topup-monitor"):
    """Publish totals and minute trend of the messages below a group's saved positions, in place of what was there.

    A monitor that goes on from these positions then neither counts an order twice nor misses one.
    """
    path = _target(spark, "restore_published_store", out)
    messages = offsets.processed_messages(read_table(spark, folder, "offset_commits"), recharge_plans.messages(spark, folder),
                                          group_name)
    publish_snapshot(sinks.published_values(rr.minute_values(rc.accepted_orders(messages))), path)
    return read_snapshot(spark, path)


def write_minute_trend(spark, folder, out: str | None = None, batch_id: int = 0):
    """Publish the minute trend as (day, minute, orders) keyed entries; returns the stored entries."""
    path = _target(spark, "write_minute_trend", out)
    sinks.write_minute_trend(recharge_plans.orders_per_minute(spark, folder), path, batch_id)
    return sinks.read_minute_trend(spark, path)


def write_top_provinces(spark, folder, out: str | None = None, batch_id: int = 0, as_coded: bool = False):
    """Write the region ranking to top10 as one batch; returns the stored table."""
    path = _target(spark, "top10", out)
    success = rr.province_success(recharge_plans.facts(spark, folder))
    ranking = rr.top_provinces_as_coded(success) if as_coded else rr.top_provinces(success)
    sinks.write_top_provinces(ranking, path, batch_id)
    return sinks.read_batches(spark, path).select("province", "count", "success", "batch_id")


def write_hourly_failures(spark, folder, out: str | None = None, batch_id: int = 0):
    """Write failures per region and hour to provinceHours as one batch; returns the stored table."""
    path = _target(spark, "provinceHours", out)
    sinks.write_hourly_failures(recharge_plans.hourly_failures(spark, folder), path, batch_id)
    return sinks.read_batches(spark, path).select("province", "times", "counts", "batch_id")


def salary_metrics(normalized_flagged: DataFrame, threshold=po.DEFAULT_THRESHOLD) -> DataFrame:
    """annual_share, city_mean and high_salary rows from one aggregation pass (rollup over city).

    The grand-total row of the rollup carries the five-token, annual and high-salary counts; the
    per-city rows carry the parsed count and the exact yuan sum, so the mean is rounded half up
    from exact decimals.
    """
    limit = F.lit(Decimal(str(threshold)) * po.WAN_PER_MONTH_YUAN_PER_YEAR).cast("decimal(38,4)")
    agg = (normalized_flagged.rollup("city")
           .agg(F.count(F.lit(1)).alias("postings"), F.count_if("is_annual").alias("annual"),
                F.count_if(F.col("yuan_per_year") > limit).alias("high"),
                F.count("yuan_per_year").alias("parsed"), F.sum("yuan_per_year").alias("yuan"),
                F.grouping("city").alias("is_total")))
    share = F.try_divide(F.col("annual").cast("double"), F.col("postings").cast("double"))
    mean = F.round(F.col("yuan") / (F.col("parsed") * F.lit(po.WAN_PER_MONTH_YUAN_PER_YEAR)), 2).cast("double")
    total = agg.filter(F.col("is_total") == 1)
    cities = agg.filter((F.col("is_total") == 0) & (F.col("parsed") > 0))
    return (total.select(F.lit("annual_share").alias("metric"), F.lit(None).cast("string").alias("city"),
                         share.alias("value"), "postings")
            .unionByName(cities.select(F.lit("city_mean").alias("metric"), "city", mean.alias("value"),
                                       F.col("parsed").alias("postings")))
            .unionByName(total.select(F.lit("high_salary").alias("metric"), F.lit(None).cast("string").alias("city"),
                                      F.col("high").cast("double").alias("value"), F.col("high").alias("postings"))))


def salary_report_job(spark, folder, out: str | None = None, threshold=po.DEFAULT_THRESHOLD):
    """The whole salary job: tokenise once, quarantine unusable lines, store metrics, write the text report."""
    root = _target(spark, "salary_report", out)
    tokenized = po.tokenized_lines(posting_plans.lines(spark, folder)).persist()
    try:
        po.posting_rejects_from_tokens(tokenized).write.mode("errorifexists").parquet(f"{root}/rejects")
        postings = po.postings_from_tokens(tokenized)
        metrics = salary_metrics(po.flag_annual(po.normalize_salaries(postings)), threshold)
        metrics.write.mode("errorifexists").parquet(f"{root}/metrics")
    finally:
        tokenized.unpersist()
    stored = spark.read.parquet(f"{root}/metrics")
    sinks.write_salary_report(stored, f"{root}/report", threshold)
    return stored


def write_salary_report(spark, folder, out: str | None = None, threshold=po.DEFAULT_THRESHOLD):
    """Render the salary statistics as text lines and write them; returns the written lines."""
    root = _target(spark, "salary_report_text", out)
    metrics = salary_metrics(po.flag_annual(posting_plans.normalized(spark, folder)), threshold)
    write_text_lines(sinks.salary_report_lines(metrics, threshold), f"{root}/report")
    return spark.read.text(f"{root}/report").select(F.col("value").alias("line"))


def publish_lines(spark, folder, topic: str = "job_postings", out: str | None = None,
                  kafka_options: dict[str, str] | None = None):
    """Publish every posting line as one message of ``topic``; returns the published messages."""
    path = None if kafka_options else f"{_target(spark, 'publish_lines', out)}/{topic}"
    sinks.publish_lines(posting_plans.lines(spark, folder), topic, path, kafka_options)
    if path is None:
        return posting_plans.lines(spark, folder).select(
            "line_no", F.lit(topic).alias("topic"), F.lit(None).cast("string").alias("msg_key"), F.col("line").alias("value"))
    return spark.read.parquet(path)


def recharge_fact_table(spark, folder, out: str | None = None):
    """Store the fact table partitioned by request day (only the written days are replaced) and its rejects."""
    root = _target(spark, "recharge_fact_table", out)
    store_fact_table(recharge_plans.messages(spark, folder), recharge_plans.region_lookup(spark, folder), root,
                     complete=True)
    return read_fact_table(spark, root)


def recharge_report_job(spark, folder, out: str | None = None, batch_id: int = 0, report_url: str | None = None,
                        report_properties: dict[str, str] | None = None):
    """Rebuild every output of the monitor from all landed messages in one run; returns the published values.

    Orders and rejected messages are stored first, so messages are parsed once. Totals and minute trend are published as one
    table. The region ranking and the hourly failures go to the tables ``top10`` and ``provinceHours`` of the database at
    ``report_url``, a JDBC address, or else to folders of these names. A rerun replaces what an earlier run with the same
    ``batch_id`` wrote.
    """
    root = _target(spark, "recharge_report_job", out)
    lines = recharge_plans.dimension_lines(spark, folder)
    store_fact_table(recharge_plans.messages(spark, folder), dim.load_dimension(lines), root, complete=True)
    write_batch_partition(dim.dimension_rejects(lines), f"{root}/region_rejects", batch_id)
    facts = read_fact_table(spark, root)
    publish_snapshot(sinks.published_values(rr.minute_values(facts)), f"{root}/published")
    hours = rr.hour_counts(facts).persist()  # both region reports count from these few rows
    reports = {"top10": sinks.top_province_rows(rr.top_provinces(rr.province_success(hours, counted=True))),
               "provinceHours": sinks.hourly_failure_rows(rr.hourly_failures(hours, counted=True).hint("rebalance"))}
    stored = {}
    try:
        for table, rows in reports.items():
            if report_url:
                delete_then_append_jdbc(rows, report_url, table, batch_id, report_properties)
                found = spark.read.jdbc(report_url, table, properties=report_properties)
            else:
                write_batch_partition(rows, f"{root}/{table}", batch_id)
                # with the rows' own schema, since a report may be empty
                found = spark.read.schema(rows.schema.add("batch_id", "long")).parquet(f"{root}/{table}")
            stored[table] = found.filter(F.col("batch_id") == batch_id)
    finally:
        hours.unpersist()
    value = lambda c: F.col(c).cast(sinks.VALUE_TYPE).alias("value")
    published = read_snapshot(spark, f"{root}/published")
    pairs = F.inline(F.array(*[F.struct(F.lit(c).alias("field"), value(c)) for c in ("count", "success")]))
    return (published.select(F.when(F.col("field").isNull(), "totals").otherwise("trend").alias("report"), "key", "field", "value")
            .unionByName(stored["top10"].select(F.lit("top10").alias("report"), F.col("province").alias("key"), pairs))
            .unionByName(stored["provinceHours"].select(F.lit("provinceHours").alias("report"), F.col("province").alias("key"),
                                                        F.col("times").alias("field"), value("counts"))))


def merge_attribute_changes(spark, folder, cutoff: datetime = DEFAULT_CUTOFF, out: str | None = None):
    """Store latest attributes up to ``cutoff``, then merge the later changes in as a second batch."""
    path = _target(spark, "attribute_store", out)
    changes = keyed_plans.changes(spark, folder)
    at = F.lit(cutoff).cast("timestamp")
    store.merge_attribute_changes(spark, path, changes.filter(F.col("changed_at") <= at), 0)
    store.merge_attribute_changes(spark, path, changes.filter(F.col("changed_at") > at), 1)
    return store.current_attributes(spark, path)


def compact_change_log(spark, folder, out: str | None = None):
    """Write a change log that gives the same current state with two changes per key and field at most."""
    path = _target(spark, "compact_change_log", out)
    kv.compact_change_log(keyed_plans.changes(spark, folder)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def merge_new_orders(spark, folder, cutoff: datetime = DEFAULT_CUTOFF, out: str | None = None):
    """Store the orders that arrived up to ``cutoff``, then add those that arrived later to their days."""
    root = _target(spark, "merge_new_orders", out)
    messages, regions = recharge_plans.messages(spark, folder), recharge_plans.region_lookup(spark, folder)
    early = F.col("kafka_ts") <= F.lit(cutoff).cast("timestamp")
    store_fact_table(messages.filter(early), regions, root)
    merge_into_fact_table(messages.filter(~early), regions, root)
    return read_fact_table(spark, root)


def apply_region_changes(spark, folder, known_lines: int = 20, out: str | None = None):
    """Store the orders under the names in the first lines of the region file, then correct them by the whole file.

    Returns the orders whose region name changed, with both names.
    """
    root = _target(spark, "apply_region_changes", out)
    lines = recharge_plans.dimension_lines(spark, folder)
    known = dim.load_dimension(lines.filter(F.col("line_no") <= known_lines))
    store_fact_table(recharge_plans.messages(spark, folder), known, root, complete=True)
    return rename_regions(dim.load_dimension(lines), root)
