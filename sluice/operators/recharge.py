"""Top-up notifications: from landed message records to the per-order fact table.

Every step is a narrow column expression except two: one de-duplication shuffle on the record
key (topic, kafka_partition, kafka_offset), done on narrow decoded rows rather than raw messages,
and one join to the region dimension, broadcast only after its size is checked. The same
functions serve batch DataFrames and streaming DataFrames.

Each distinct record ends in exactly one outcome: ``accepted`` (an order), ``filtered`` (another
service, or an interface result other than 0000) or ``rejected`` (with one reason, checked in the
order of ``REJECT_REASONS``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.numbers import is_decimal_text
from sluice.functions.timefmt import parse_compact_millis
from sluice.operators.joins import lookup_join
from sluice.sources.dimension import UNKNOWN_PROVINCE

RECORD_KEY = ["topic", "kafka_partition", "kafka_offset"]

# Output column and the JSON key it is read from; keys match case-sensitively.
MESSAGE_FIELDS = [
    ("service_name", "serviceName"),
    ("interface_result", "interFacRst"),
    ("business_result", "bussinessRst"),
    ("charge_fee", "chargefee"),
    ("request_id", "requestId"),
    ("notify_time", "receiveNotifyTime"),
    ("province_code", "provinceCode"),
]
FIELD_NAMES = [name for name, _ in MESSAGE_FIELDS]

NOTIFY_SERVICE = "rechargenotifyreq"
OK_RESULT = "0000"
AMOUNT_TYPE = "decimal(18,3)"

ACCEPTED, FILTERED, REJECTED = "accepted", "filtered", "rejected"
REJECT_REASONS = ["not_json", "missing_service", "missing_interface", "missing_business",
                  "bad_amount", "bad_request_id", "bad_time"]

FACT_COLUMNS = RECORD_KEY + ["request_id", "amount", "success", "latency_ms", "day", "hour", "minute", "province"]

_END = "end of message"
_JSON_SCHEMA = T.ArrayType(T.StructType([T.StructField(key, T.StringType()) for key in [*(k for _, k in MESSAGE_FIELDS), _END]]))
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Numbers that the parser would write in another way: 10.50 as 10.5, 1e3 as 1000.0, -0 as 0.
_REWRITTEN = r":\s*-?(?:0\s*[,}]|[0-9]+[.eE])"
# Such a number as the value of a key, and the tokens that may stand before it. \G keeps the matches aligned with the
# message's own strings. What isn't a JSON number stays as it is, for the parser to reject.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:[.][0-9]++)?(?:[eE][+-]?[0-9]++)?(?=\s*+[,}])"
_KEYED_NUMBER = rf"(?s)\G((?:[^\"]|{_STRING}(?!\s*+:\s*+{_NUMBER}))*+{_STRING}\s*+:\s*+)({_NUMBER})"


def decode_events(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse ``value`` once per row into the seven top-up fields and ``is_object``.

    A JSON string gives its content, a JSON number its literal text, a missing key or null gives
    NULL. Messages that are not exactly one JSON object (null, empty, truncated, arrays, further text
    behind the object) give NULL fields and ``is_object = false``. Numbers that the parser would rewrite are quoted
    first, if there are any. The parse is wrapped in ``inline(array(...))`` so that filters on the fields do not make
    Catalyst repeat the parse.
    """
    value = F.col("value")
    quoted = F.when(value.rlike(_REWRITTEN), F.regexp_replace(value, _KEYED_NUMBER, '$1"$2"')).otherwise(value)
    # The parser ignores what follows the value that it reads. So the message is put before an object that must come second.
    parsed = F.from_json(F.concat(F.lit("["), quoted, F.lit(f',{{"{_END}":""}}]')), _JSON_SCHEMA, _JSON_OPTIONS)
    one = messages.select(*RECORD_KEY, *keep, F.inline(F.array(F.struct(parsed.alias("all")))))
    whole = (F.size("all") == 2) & F.get("all", F.lit(1))[_END].isNotNull()
    one = one.select(*RECORD_KEY, *keep, F.when(whole, F.get("all", F.lit(0))).alias("j"))
    fields = [F.col(f"j.{key}").alias(name) for name, key in MESSAGE_FIELDS]
    return one.select(*RECORD_KEY, *keep, *fields, F.col("j").isNotNull().alias("is_object"))


def is_notification(service_name: Column | None = None, interface_result: Column | None = None) -> Column:
    """serviceName equals rechargenotifyreq ignoring case only, and interFacRst is exactly 0000."""
    svc = F.col("service_name") if service_name is None else service_name
    itf = F.col("interface_result") if interface_result is None else interface_result
    return F.coalesce((F.lower(svc) == NOTIFY_SERVICE) & (itf == OK_RESULT), F.lit(False))


def success_flag() -> Column:
    """1 when bussinessRst equals 0000 ignoring case (no trimming), else 0."""
    return F.when(F.lower(F.col("business_result")) == OK_RESULT, 1).otherwise(0).cast("int")


def latency_expr() -> Column:
    """Notify time minus the first 17 characters of requestId, in ms; 0 for failures; NULL if unparseable."""
    start = parse_compact_millis(F.substring(F.col("request_id"), 1, 17))
    end = parse_compact_millis(F.col("notify_time"))
    return F.when(success_flag() == 0, F.lit(0).cast("long")).otherwise(F.unix_millis(end) - F.unix_millis(start))


def time_bucket_columns() -> list[Column]:
    rid = F.col("request_id")
    return [F.substring(rid, 1, 8).alias("day"), F.substring(rid, 1, 10).alias("hour"),
            F.substring(rid, 1, 12).alias("minute")]


def classify(decoded: DataFrame) -> DataFrame:
    """Add outcome, reason and the order columns (amount, success, latency_ms, day, hour, minute).

    Amount and times are parsed inside ``inline(array(...))``, so that a filter on the outcome doesn't parse them again.
    """
    svc_matches = F.lower(F.col("service_name")) == NOTIFY_SERVICE
    amount = F.when(is_decimal_text("charge_fee"), F.col("charge_fee").try_cast(AMOUNT_TYPE))
    rid_ok = F.col("request_id").isNotNull() & (F.length("request_id") >= 12)
    parsed = F.struct(amount.alias("amount"), success_flag().alias("success"), latency_expr().alias("latency_ms"))
    staged = decoded.select("*", F.inline(F.array(parsed)))
    reason = (F.when(~F.col("is_object"), "not_json")
              .when(F.col("service_name").isNull(), "missing_service")
              .when(~svc_matches, None)
              .when(F.col("interface_result").isNull(), "missing_interface")
              .when(F.col("interface_result") != OK_RESULT, None)
              .when(F.col("business_result").isNull(), "missing_business")
              .when(F.col("amount").isNull(), "bad_amount")
              .when(~rid_ok, "bad_request_id")
              .when(F.col("latency_ms").isNull(), "bad_time"))
    outcome = (F.when(reason.isNotNull(), REJECTED)
               .when(svc_matches & (F.col("interface_result") == OK_RESULT), ACCEPTED)
               .otherwise(FILTERED))
    return staged.select("*", reason.alias("reason"), outcome.alias("outcome"), *time_bucket_columns())


def classified_records(messages: DataFrame, keep: tuple[str, ...] = ("kafka_ts",),
                       with_reject_value: bool = False, outcomes: tuple[str, ...] | None = None) -> DataFrame:
    """One row per distinct record with its outcome, reason and order columns.

    Copies of a record are identical rows, so classification (and the choice of ``outcomes``)
    happens before the de-duplication shuffle, which then carries only the wanted records and only
    narrow columns; the raw value is kept for rejects only. Copies are found by sorting, with the offset first: it tells
    nearly all records apart, where topics begin with the same letters.
    """
    extra = tuple(keep) + (("value",) if with_reject_value and "value" not in keep else ())
    rows = classify(decode_events(messages, keep=extra))
    if with_reject_value and "value" not in keep:
        rows = rows.withColumn("value", F.when(F.col("outcome") == REJECTED, F.col("value")))
    if outcomes is not None:
        rows = rows.filter(F.col("outcome").isin(list(outcomes)))
    return rows.dropDuplicates(RECORD_KEY[::-1])


def enrich_province(rows: DataFrame, dimension: DataFrame) -> DataFrame:
    """Attach ``province``: the dimension name for ``province_code`` (exact match) or UnknowCity."""
    lookup = dimension.select(F.col("code").alias("province_code"), F.col("name").alias("_province_name"))
    return (lookup_join(rows, lookup, ["province_code"], "left")
            .withColumn("province", F.coalesce(F.col("_province_name"), F.lit(UNKNOWN_PROVINCE)))
            .drop("_province_name"))


def recharge_facts(messages: DataFrame, dimension: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The per-order fact table: one row per accepted distinct record (``FACT_COLUMNS`` plus ``keep``)."""
    rows = classified_records(messages, keep=keep, outcomes=(ACCEPTED,))
    return enrich_province(rows, dimension).select(*FACT_COLUMNS, *keep)


def accepted_orders(messages: DataFrame) -> DataFrame:
    """The orders without their regions: one row per accepted distinct record."""
    return classified_records(messages, keep=(), outcomes=(ACCEPTED,))


def recharge_rejects(messages: DataFrame) -> DataFrame:
    """Distinct records that cannot become orders, with the raw value and the first failing reason."""
    rows = classified_records(messages, keep=("value",), outcomes=(REJECTED,))
    return rows.select(*RECORD_KEY, "value", "reason")


def notifications(messages: DataFrame) -> DataFrame:
    """Distinct decoded records kept by the notification filter (service and interface result)."""
    decoded = decode_events(messages).filter(is_notification())
    return decoded.drop("is_object").dropDuplicates(RECORD_KEY)
