"""Top-up monitor jobs over a folder of landed tables: ``recharge_messages`` and ``region_code_lines``.

Each job takes ``(spark, folder)`` and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import recharge as rc
from sluice.operators import recharge_reports as rr
from sluice.sources import dimension as dim
from sluice.sources.tables import read_table


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "recharge_messages")


def dimension_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "region_code_lines")


def region_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return dim.load_dimension(dimension_lines(spark, folder))


def facts(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return rc.recharge_facts(messages(spark, folder), region_lookup(spark, folder), keep=keep)


# -- sources and per-record steps ------------------------------------------------------------

def load_dimension(spark, folder):
    """Region lookup: one row per code with the name on its latest line."""
    return region_lookup(spark, folder)


def dimension_rejects(spark, folder):
    """Lines of the region file that give no code and name, with a reason, for its keeper to mend."""
    return dim.dimension_rejects(dimension_lines(spark, folder)).select("line_no", "line", "reason")


def dimension_conflicts(spark, folder):
    """Codes defined on several lines of the region file, with every name and the winner."""
    return dim.dimension_conflicts(dimension_lines(spark, folder))


def decode_events(spark, folder):
    """Each distinct landed record with its seven top-up fields as text and whether it is a JSON object."""
    return rc.decode_events(messages(spark, folder)).dropDuplicates(rc.RECORD_KEY)


def filter_notifications(spark, folder):
    """Distinct top-up notifications whose interface call succeeded."""
    return rc.notifications(messages(spark, folder))


def flag_success(spark, folder):
    """Success flag (1 or 0) of every notification that carries a business result."""
    rows = rc.notifications(messages(spark, folder)).filter(F.col("business_result").isNotNull())
    return rows.select(*rc.RECORD_KEY, rc.success_flag().alias("success"))


def with_latency(spark, folder):
    """Latency in milliseconds of every accepted order (0 for failures)."""
    return facts(spark, folder).select(*rc.RECORD_KEY, "latency_ms")


def with_time_buckets(spark, folder):
    """Day, hour and minute buckets of every accepted order, taken from its request id."""
    return facts(spark, folder).select(*rc.RECORD_KEY, "day", "hour", "minute")


def enrich_province(spark, folder):
    """Region name of every notification, UnknowCity when its code is not in the lookup."""
    rows = rc.notifications(messages(spark, folder))
    return rc.enrich_province(rows, region_lookup(spark, folder)).select(*rc.RECORD_KEY, "province_code", "province")


def recharge_facts(spark, folder):
    """The per-order fact table of accepted top-up notifications."""
    return facts(spark, folder)


def recharge_rejects(spark, folder):
    """Records that cannot become orders, with their raw message and first failing reason."""
    return rc.recharge_rejects(messages(spark, folder))


# -- reports -----------------------------------------------------------------------------------

def recharge_totals(spark, folder):
    """Accepted orders, exact total amount and successes."""
    return rr.recharge_totals(facts(spark, folder))


def orders_per_minute(spark, folder):
    """Accepted orders per request-time minute."""
    return rr.orders_per_minute(facts(spark, folder))


def hourly_failures(spark, folder):
    """Failed orders per region and hour, zero-failure groups included."""
    return rr.hourly_failures(facts(spark, folder))


def province_success(spark, folder):
    """Orders, successes and success percentage per region."""
    return rr.province_success(facts(spark, folder))


def top_provinces(spark, folder, n: int = 10):
    """The n regions with the most orders and their success percentage."""
    return rr.top_provinces(rr.province_success(facts(spark, folder)), n)


def top_provinces_as_coded(spark, folder, n: int = 10):
    """The n regions with the fewest orders and an all-or-nothing success rate."""
    return rr.top_provinces_as_coded(rr.province_success(facts(spark, folder)), n)


def top_provinces_by_amount(spark, folder, n: int = 10):
    """The n regions with the largest total amount."""
    return rr.top_provinces_by_amount(facts(spark, folder), n)


def province_hour_report(spark, folder):
    """Orders, successes, failures, amount and mean success latency per region and hour."""
    return rr.province_hour_report(facts(spark, folder))


def daily_recharge_summary(spark, folder):
    """Daily orders, amount, successes and the busiest minute."""
    return rr.daily_recharge_summary(facts(spark, folder))


def latency_by_province(spark, folder):
    """Minimum, maximum and mean success latency per region, with negative latencies counted."""
    return rr.latency_by_province(facts(spark, folder))


def latency_percentiles(spark, folder):
    """Approximate p50, p95 and p99 success latency per region."""
    return rr.latency_percentiles(facts(spark, folder))


def distinct_requests_per_hour(spark, folder):
    """Orders and an estimate of distinct request ids per hour."""
    return rr.distinct_requests_per_hour(facts(spark, folder))


def failure_rate_by_hour(spark, folder):
    """Orders, failures and failure percentage per hour over all regions."""
    return rr.failure_rate_by_hour(facts(spark, folder))


def province_daily_rank(spark, folder):
    """Regions ranked within each day by orders, with the day's success percentage."""
    return rr.province_daily_rank(facts(spark, folder))


def peak_minutes(spark, folder, k: int = 5):
    """The k busiest minutes of each day."""
    return rr.peak_minutes(rr.orders_per_minute(facts(spark, folder)), k)


def running_daily_orders(spark, folder):
    """Orders per minute with the running total within the day."""
    return rr.running_daily_orders(rr.orders_per_minute(facts(spark, folder)))


def orders_per_minute_dense(spark, folder):
    """Orders for every minute of the covered span, zero for empty minutes."""
    return rr.orders_per_minute_dense(facts(spark, folder))


def unknown_province_codes(spark, folder):
    """Region codes of accepted orders that the lookup does not know, with order counts."""
    rows = rc.classified_records(messages(spark, folder), keep=(), outcomes=(rc.ACCEPTED,))
    return rr.unknown_province_codes(rows.select("province_code"), region_lookup(spark, folder))


def dedup_recharge_totals(spark, folder):
    """Totals counting each request id once, and how many copies were removed."""
    return rr.dedup_recharge_totals(facts(spark, folder, keep=("kafka_ts",)))


def duplicate_requests(spark, folder):
    """Request ids carried by more than one accepted record."""
    msgs = messages(spark, folder).withColumn("value_digest", F.sha2(F.col("value"), 256))
    rows = rc.recharge_facts(msgs, region_lookup(spark, folder), keep=("kafka_ts", "value_digest"))
    return rr.duplicate_requests(rows)


def late_arrivals(spark, folder, threshold_minutes: float = 5):
    """Accepted orders that arrived more than the threshold after their request time."""
    return rr.late_arrivals(facts(spark, folder, keep=("kafka_ts",)), threshold_minutes)


def intake_audit(spark, folder):
    """Per partition: landed rows, distinct records, and accepted / filtered / rejected records."""
    msgs = messages(spark, folder)
    landed = msgs.groupBy("topic", "kafka_partition").agg(F.count(F.lit(1)).alias("landed"))
    outcomes = (rc.classified_records(msgs, keep=())
                .groupBy("topic", "kafka_partition")
                .agg(F.count(F.lit(1)).alias("records"),
                     F.count_if(F.col("outcome") == rc.ACCEPTED).alias("accepted"),
                     F.count_if(F.col("outcome") == rc.FILTERED).alias("filtered"),
                     F.count_if(F.col("outcome") == rc.REJECTED).alias("rejected")))
    return landed.join(outcomes, ["topic", "kafka_partition"]).select(
        "topic", "kafka_partition", "landed", "records", "accepted", "filtered", "rejected")


def recharge_reject_summary(spark, folder):
    """Rejected records per topic, partition and reason, to watch the data quality of each source."""
    return (rc.recharge_rejects(messages(spark, folder))
            .groupBy("topic", "kafka_partition", "reason").agg(F.count(F.lit(1)).alias("records")))


def orders_by_topic_daily(spark, folder):
    """Accepted orders, successes and amount per request day and topic, to watch the share of retries."""
    return (facts(spark, folder).groupBy("day", "topic")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("success").cast("long").alias("successes"),
                 F.sum("amount").cast("decimal(38,3)").alias("amount")))


def failure_streaks(spark, folder, min_failures: int = 5):
    """Outages: runs of failed orders of a region without a success between them."""
    return rr.failure_streaks(facts(spark, folder), min_failures)
