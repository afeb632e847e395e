"""Report outputs of the top-up monitor and the salary job, each safe to write again."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sinks.tables import (read_keyed_current, write_batch_partition, write_keyed_versions,
                                 write_text_lines)

TOTAL_KEYS = [("orders", "orders"), ("reChargeAmount", "amount"), ("reChargeSuccessCounts", "success_count")]
VALUE_TYPE = "decimal(38,3)"


def totals_as_keys(totals: DataFrame) -> DataFrame:
    """(key, value) rows for orders, reChargeAmount and reChargeSuccessCounts, exact decimals."""
    pairs = [F.struct(F.lit(k).alias("key"), F.col(c).cast(VALUE_TYPE).alias("value")) for k, c in TOTAL_KEYS]
    return totals.select(F.inline(F.array(*pairs)))


def write_totals(totals: DataFrame, path: str, batch_id: int = 0) -> None:
    """Publish absolute totals under the three keys; writing again replaces, never adds."""
    write_keyed_versions(totals_as_keys(totals), path, batch_id)


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    return read_keyed_current(spark, path, ["key"]).select("key", "value")


def totals_row(keyed: DataFrame) -> DataFrame:
    """Fold the three published keys back into one row (orders, amount, success_count)."""
    v = {k: F.max(F.when(F.col("key") == k, F.col("value"))) for k, _ in TOTAL_KEYS}
    return keyed.agg(F.coalesce(v["orders"], F.lit(0)).cast("long").alias("orders"),
                     F.coalesce(v["reChargeAmount"], F.lit(0)).cast(VALUE_TYPE).alias("amount"),
                     F.coalesce(v["reChargeSuccessCounts"], F.lit(0)).cast("long").alias("success_count"))


def minutes_as_keys(per_minute: DataFrame) -> DataFrame:
    """Minute counts as (key = day, field = minute, value = orders)."""
    return per_minute.select(F.col("day").alias("key"), F.col("minute").alias("field"),
                             F.col("orders").cast("long").alias("value"))


def write_minute_trend(per_minute: DataFrame, path: str, batch_id: int = 0) -> None:
    """Publish minute counts under day and minute, replacing existing fields."""
    write_keyed_versions(minutes_as_keys(per_minute), path, batch_id)


def read_minute_trend(spark: SparkSession, path: str) -> DataFrame:
    return read_keyed_current(spark, path, ["key", "field"]).select("key", "field", "value")


def published_values(minutes: DataFrame) -> DataFrame:
    """Totals and minute trend as (key, field, value), from orders and their amount per day, minute and success.

    The totals have no field. ``minutes`` is read once: each of its rows adds to the totals and to its minute.
    """
    def entry(key, value, field=F.lit(None)):
        return F.struct(key.alias("key"), field.cast("string").alias("field"), value.cast(VALUE_TYPE).alias("value"))

    successes = F.when(F.col("success") == 1, F.col("orders")).otherwise(0)
    totals = [entry(F.lit(key), value) for (key, _), value in zip(TOTAL_KEYS, (F.col("orders"), F.col("amount"), successes))]
    shares = minutes.select(F.inline(F.array(*totals, entry(F.col("day"), F.col("orders"), F.col("minute")))))
    # the totals are there without orders, too
    zeros = minutes.sparkSession.range(1).select(F.inline(F.array(*[entry(F.lit(key), F.lit(0)) for key, _ in TOTAL_KEYS])))
    return shares.unionByName(zeros).groupBy("key", "field").agg(F.sum("value").cast(VALUE_TYPE).alias("value"))


def top_province_rows(ranking: DataFrame) -> DataFrame:
    return ranking.select("province", F.col("orders").cast("long").alias("count"),
                          F.col("success_rate").cast("double").alias("success"))


def hourly_failure_rows(failures: DataFrame) -> DataFrame:
    return failures.select("province", F.col("hour").alias("times"), F.col("failures").cast("long").alias("counts"))


def write_top_provinces(ranking: DataFrame, path: str, batch_id: int = 0) -> None:
    """Append a ranking to the ``top10(province, count, success)`` folder, replacing the same batch."""
    write_batch_partition(top_province_rows(ranking), path, batch_id)


def write_hourly_failures(failures: DataFrame, path: str, batch_id: int = 0) -> None:
    """Append ``provinceHours(province, times, counts)`` rows, replacing the same batch."""
    write_batch_partition(hourly_failure_rows(failures), path, batch_id)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).withColumn("batch_id", F.col("batch_id").cast("long"))


def threshold_text(threshold) -> str:
    text = format(Decimal(str(threshold)).normalize(), "f")
    return text


def salary_report_lines(metrics: DataFrame, threshold=Decimal(2)) -> DataFrame:
    """Text lines of the salary report from its metric rows (annual_share, city_mean, high_salary).

    The share is written as the shortest decimal text that reads back as the same double, the
    city means with exactly two decimals.
    """
    share = F.coalesce(F.col("value").cast("string"), F.lit("null"))
    mean = F.col("value").cast("decimal(38,2)").cast("string")
    line = (F.when(F.col("metric") == "annual_share", F.concat(F.lit("年薪岗位占总岗位的比例为"), share))
            .when(F.col("metric") == "city_mean",
                  F.concat(F.col("city"), F.lit("的平均薪资为:"), mean, F.lit("万/月,共有"),
                           F.col("postings").cast("string"), F.lit("个岗位")))
            .otherwise(F.concat(F.lit(f"薪资超过{threshold_text(threshold)}万的岗位数量为:"),
                                F.col("postings").cast("string"))))
    return metrics.select(line.alias("line"))


def write_salary_report(metrics: DataFrame, path: str, threshold=Decimal(2)) -> None:
    write_text_lines(salary_report_lines(metrics, threshold), path)


def publish_lines(lines: DataFrame, topic: str, path: str | None = None,
                  kafka_options: dict[str, str] | None = None) -> DataFrame:
    """One message per line: (line_no, topic, msg_key = NULL, value = the line verbatim).

    With ``kafka_options`` (for example ``kafka.bootstrap.servers``) the messages go to the Kafka
    topic; with ``path`` they are written as Parquet into the folder a file stream reads.
    """
    messages = lines.select("line_no", F.lit(topic).alias("topic"), F.lit(None).cast("string").alias("msg_key"),
                            F.col("line").alias("value"))
    if kafka_options:
        (messages.select(F.col("msg_key").alias("key"), "value", "topic")
         .write.format("kafka").options(**kafka_options).save())
    if path:
        messages.write.mode("append").parquet(path)
    return messages
