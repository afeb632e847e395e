"""Reports over the order fact table: totals, minute trends, hourly failures and region rankings.

All of them aggregate with partial (map-side) aggregation first, so a hot region or minute is
reduced inside each task before the shuffle. Rankings run on the aggregated rows, whose count is
bounded by regions x days or minutes, never by orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.numbers import integer_percent, percent_half_up
from sluice.functions.timefmt import parse_compact_millis, parse_compact_minute
from sluice.operators.joins import lookup_join
from sluice.operators.ranking import extreme_before, top_k_per_group

TOTAL_AMOUNT = "decimal(38,3)"


def _orders():
    return F.count(F.lit(1)).alias("orders")


def _successes():
    return F.coalesce(F.sum("success"), F.lit(0)).cast("long").alias("successes")


def _amount():
    return F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL_AMOUNT).alias("amount")


def recharge_totals(facts: DataFrame) -> DataFrame:
    """One row: accepted orders, exact total amount (failures included) and successes; zeros when empty."""
    return facts.agg(_orders(), _amount(), _successes().alias("success_count"))


def orders_per_minute(facts: DataFrame) -> DataFrame:
    """Orders per (day, minute) request-time bucket; empty minutes have no row."""
    return facts.groupBy("day", "minute").agg(_orders())


def minute_values(orders: DataFrame) -> DataFrame:
    """Orders and their amount per day, minute and success; their sums are the totals."""
    return orders.groupBy("day", "minute", "success").agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount"))


def hour_counts(facts: DataFrame) -> DataFrame:
    """Orders and successes per (province, hour), for reports that are built from these counts instead of the orders."""
    return facts.groupBy("province", "hour").agg(_orders(), F.sum("success").alias("successes"))


def hourly_failures(facts: DataFrame, counted: bool = False) -> DataFrame:
    """Failures (orders minus successes) per (province, hour), keeping groups with 0 failures.

    ``facts`` are orders or, if ``counted``, the rows of ``hour_counts``.
    """
    orders, successes = (F.sum("orders"), F.sum("successes")) if counted else (F.count(F.lit(1)), F.sum("success"))
    return facts.groupBy("province", "hour").agg((orders - successes).cast("long").alias("failures"))


def province_success(facts: DataFrame, counted: bool = False) -> DataFrame:
    """Orders, successes and the success percentage (one decimal, halves up) per province.

    ``facts`` are orders or, if ``counted``, the rows of ``hour_counts``.
    """
    counts = ((F.sum("orders").alias("orders"), F.coalesce(F.sum("successes"), F.lit(0)).alias("successes")) if counted
              else (_orders(), _successes()))
    return (facts.groupBy("province").agg(*counts)
            .withColumn("success_rate", percent_half_up("successes", "orders")))


def _ranked(rows: DataFrame, order: list, n: int) -> DataFrame:
    """The first n rows under a total order, numbered 1..n (rows are already aggregated and few)."""
    top = rows.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def retry_outcomes(facts: DataFrame, first_topic: str = "topup_notify", retry_topic: str = "topup_retry") -> DataFrame:
    """Per request id with a retry: first attempts and retries, and whether any of each kind succeeded.

    Holds no order of arrival, so it works on a stream, where a retry may come before its first attempt.
    """
    first, retry = F.col("topic") == first_topic, F.col("topic") == retry_topic
    succeeded = F.col("success") == 1
    return (facts.groupBy("request_id")
            .agg(F.count_if(first).alias("attempts"), F.count_if(retry).alias("retries"),
                 F.max(F.when(first, succeeded)).alias("first_success"), F.max(F.when(retry, succeeded)).alias("retry_success"))
            .filter(F.col("retries") > 0))


def top_provinces(success: DataFrame, n: int = 10) -> DataFrame:
    """The n provinces with the most orders (ties by province), with their success percentage."""
    ranked = _ranked(success, [F.desc("orders"), F.asc("province")], n)
    return ranked.select("rank", "province", "orders", "success_rate")


def top_provinces_as_coded(success: DataFrame, n: int = 10) -> DataFrame:
    """The ascending variant: fewest orders first, with an all-or-nothing rate from integer division."""
    ranked = _ranked(success, [F.asc("orders"), F.asc("province")], n)
    return ranked.select("rank", "province", "orders",
                         integer_percent("successes", "orders").alias("success_rate"))


def top_provinces_by_amount(facts: DataFrame, n: int = 10) -> DataFrame:
    per = facts.groupBy("province").agg(_amount(), _orders())
    return _ranked(per, [F.desc("amount"), F.asc("province")], n).select("rank", "province", "amount", "orders")


def province_hour_report(facts: DataFrame) -> DataFrame:
    """Orders, successes, failures, amount and mean success latency per (province, hour)."""
    mean_latency = F.avg(F.when(F.col("success") == 1, F.col("latency_ms"))).cast("double")
    return (facts.groupBy("province", "hour")
            .agg(_orders(), _successes(), _amount(), mean_latency.alias("mean_latency_ms"))
            .withColumn("failures", F.col("orders") - F.col("successes"))
            .select("province", "hour", "orders", "successes", "failures", "amount", "mean_latency_ms"))


def daily_recharge_summary(facts: DataFrame) -> DataFrame:
    """Per request day: orders, amount, successes, and the busiest minute (earliest on ties)."""
    per_minute = facts.groupBy("day", "minute").agg(_orders(), _amount(), _successes())
    peak = F.min_by(F.struct("minute", "orders"), F.struct(-F.col("orders"), F.col("minute"))).alias("p")
    daily = per_minute.groupBy("day").agg(F.sum("orders").alias("orders"), F.sum("amount").cast(TOTAL_AMOUNT).alias("amount"),
                                          F.sum("successes").alias("successes"), peak)
    return daily.select("day", "orders", "amount", "successes", F.col("p.minute").alias("peak_minute"),
                        F.col("p.orders").alias("peak_orders"))


def latency_by_province(facts: DataFrame) -> DataFrame:
    ok = facts.filter(F.col("success") == 1)
    return ok.groupBy("province").agg(
        F.count(F.lit(1)).alias("successes"),
        F.min("latency_ms").alias("min_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
        F.avg("latency_ms").cast("double").alias("mean_latency_ms"),
        F.count_if(F.col("latency_ms") < 0).alias("negatives_count"))


def latency_percentiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p95/p99 of success latency per province (rank error about 1/accuracy)."""
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return (facts.filter(F.col("success") == 1).groupBy("province")
            .agg(F.count(F.lit(1)).alias("successes"), q.alias("q"))
            .select("province", "successes", F.get("q", 0).cast("long").alias("p50_ms"),
                    F.get("q", 1).cast("long").alias("p95_ms"), F.get("q", 2).cast("long").alias("p99_ms")))


def distinct_requests_per_hour(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact orders and a HyperLogLog++ estimate of distinct request ids per hour."""
    return facts.groupBy("hour").agg(_orders(), F.approx_count_distinct("request_id", rsd).alias("distinct_requests"))


def failure_rate_by_hour(facts: DataFrame) -> DataFrame:
    return (facts.groupBy("hour").agg(_orders(), _successes())
            .withColumn("failures", F.col("orders") - F.col("successes"))
            .select("hour", "orders", "failures", percent_half_up("failures", "orders").alias("failure_rate")))


def province_daily_rank(facts: DataFrame) -> DataFrame:
    """Provinces ranked within each day by orders (ties by province), with the day's success rate."""
    per = facts.groupBy("day", "province").agg(_orders(), _successes())
    w = Window.partitionBy("day").orderBy(F.desc("orders"), F.asc("province"))
    return per.select("day", "province", "orders", "successes",
                      percent_half_up("successes", "orders").alias("success_rate"),
                      F.row_number().over(w).cast("int").alias("rank"))


def peak_minutes(per_minute: DataFrame, k: int = 5) -> DataFrame:
    top = top_k_per_group(per_minute, ["day"], [F.desc("orders"), F.asc("minute")], k)
    return top.select("day", "position", "minute", "orders")


def running_daily_orders(per_minute: DataFrame) -> DataFrame:
    w = Window.partitionBy("day").orderBy("minute").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_minute.select("day", "minute", "orders", F.sum("orders").over(w).cast("long").alias("cumulative_orders"))


def orders_per_minute_dense(facts: DataFrame) -> DataFrame:
    """A row for every minute between the first and last valid bucket, with 0 for empty minutes.

    The minute grid comes from ``spark.range`` so it is generated in parallel; only the two span
    ends pass through the Spark driver.
    """
    spark = facts.sparkSession
    counts = (facts.select(parse_compact_minute("minute").alias("minute_start"))
              .filter(F.col("minute_start").isNotNull())
              .groupBy("minute_start").agg(_orders()))
    span = counts.agg(F.min("minute_start").alias("lo"), F.max("minute_start").alias("hi")).first()
    if span is None or span["lo"] is None:
        return counts.select("minute_start", F.date_format("minute_start", "yyyyMMdd").alias("day"),
                             F.date_format("minute_start", "yyyyMMddHHmm").alias("minute"), "orders").limit(0)
    lo, hi = span["lo"], span["hi"]
    minutes = int((hi - lo).total_seconds() // 60) + 1
    grid = spark.range(0, minutes).select(
        F.timestamp_seconds(F.lit(int(lo.timestamp())) + F.col("id") * 60).alias("minute_start"))
    as_utc = F.to_utc_timestamp(F.col("minute_start"), F.current_timezone())
    return (grid.join(counts, "minute_start", "left")
            .select("minute_start",
                    F.date_format(as_utc, "yyyyMMdd").alias("day"),
                    F.date_format(as_utc, "yyyyMMddHHmm").alias("minute"),
                    F.coalesce("orders", F.lit(0)).cast("long").alias("orders")))


def unknown_province_codes(accepted_codes: DataFrame, dimension: DataFrame) -> DataFrame:
    """Province codes of accepted orders that match no dimension code, with order counts (NULL included)."""
    known = dimension.select(F.col("code").alias("province_code"))
    unmatched = lookup_join(accepted_codes, known, ["province_code"], "left_anti")
    return unmatched.groupBy("province_code").agg(_orders())


def dedup_recharge_totals(facts: DataFrame) -> DataFrame:
    """Totals counting each request id once (earliest kafka_ts, then smallest record key)."""
    first = F.min_by(F.struct("amount", "success"),
                     F.struct("kafka_ts", "topic", "kafka_partition", "kafka_offset"))
    per_request = facts.groupBy("request_id").agg(first.alias("k"), F.count(F.lit(1)).alias("copies"))
    return per_request.agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("k.amount"), F.lit(0)).cast(TOTAL_AMOUNT).alias("amount"),
        F.coalesce(F.sum("k.success"), F.lit(0)).cast("long").alias("success_count"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("long").alias("removed"))


def duplicate_requests(facts: DataFrame) -> DataFrame:
    """Request ids on two or more accepted records (needs ``kafka_ts`` and ``value_digest`` columns)."""
    return (facts.groupBy("request_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("value_digest").alias("distinct_values"),
                 F.min("kafka_ts").alias("first_ts"), F.max("kafka_ts").alias("last_ts"))
            .filter(F.col("copies") >= 2))


def late_arrivals(facts: DataFrame, threshold_minutes: float = 5) -> DataFrame:
    """Accepted orders whose message arrived more than ``threshold_minutes`` after the request time."""
    request_time = parse_compact_millis(F.substring("request_id", 1, 17))
    rows = facts.select("topic", "kafka_partition", "kafka_offset", request_time.alias("request_time"),
                        "kafka_ts", "province")
    delay = F.unix_millis("kafka_ts") - F.unix_millis("request_time")
    return (rows.filter(F.col("request_time").isNotNull())
            .withColumn("delay_ms", delay)
            .filter(F.col("delay_ms") > F.lit(threshold_minutes * 60000))
            .select("topic", "kafka_partition", "kafka_offset", "request_time", "kafka_ts", "delay_ms", "province"))


def failure_streaks(facts: DataFrame, min_failures: int = 5) -> DataFrame:
    """The longest runs of at least ``min_failures`` failed orders of a province, in the order of their request ids.

    Records with one request id are one order, which failed if none of them succeeded. The failed orders of a run have
    the same last success before them, which identifies the run.
    """
    orders = facts.groupBy("province", "request_id").agg(F.max("success").alias("success"))
    succeeded = F.when(F.col("success") == 1, F.col("request_id"))
    runs = extreme_before(orders, ["province"], [F.asc("request_id")], succeeded, "last_success", largest=True)
    return (runs.filter(F.col("success") == 0).groupBy("province", "last_success")
            .agg(F.min("request_id").alias("first_request_id"), F.max("request_id").alias("last_request_id"),
                 F.count(F.lit(1)).alias("failures"))
            .filter(F.col("failures") >= min_failures)
            .select("province", "first_request_id", "last_request_id", "failures"))
