"""DuckDB reference SQL for the top-up jobs, over views named after the landed tables.

Each constant states what one job returns, written independently of the Spark code so tests can
compare the two. ``ORDERS`` is the shared prefix: distinct records, decoded and classified, with
the accepted orders joined to the region dimension.
"""

ORDERS = r"""
WITH dim_tokens AS (
  SELECT line_no,
         regexp_replace(line, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g') AS body
  FROM region_code_lines
),
dim_lines AS (
  SELECT line_no, string_split_regex(body, '[ \t\n\r\v\f]+') AS tokens
  FROM dim_tokens WHERE body <> ''
),
dim AS (
  SELECT tokens[1] AS code, arg_max(tokens[2], line_no) AS name, max(line_no) AS line_no
  FROM dim_lines WHERE len(tokens) >= 2 GROUP BY tokens[1]
),
records AS (
  SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) topic, kafka_partition, kafka_offset, kafka_ts, value
  FROM recharge_messages
),
decoded AS (
  SELECT *, COALESCE(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS is_object
  FROM records
),
fields AS (
  SELECT *,
    CASE WHEN is_object THEN json_extract_string(value, '$.serviceName') END AS service_name,
    CASE WHEN is_object THEN json_extract_string(value, '$.interFacRst') END AS interface_result,
    CASE WHEN is_object THEN json_extract_string(value, '$.bussinessRst') END AS business_result,
    CASE WHEN is_object THEN json_extract_string(value, '$.chargefee') END AS charge_fee,
    CASE WHEN is_object THEN json_extract_string(value, '$.requestId') END AS request_id,
    CASE WHEN is_object THEN json_extract_string(value, '$.receiveNotifyTime') END AS notify_time,
    CASE WHEN is_object THEN json_extract_string(value, '$.provinceCode') END AS province_code
  FROM decoded
),
timed AS (
  SELECT *,
    CASE WHEN lower(business_result) = '0000' THEN 1 ELSE 0 END AS success,
    CASE WHEN regexp_full_match(charge_fee, '[+-]?[0-9]+([.][0-9]+)?')
         THEN TRY_CAST(charge_fee AS DECIMAL(18,3)) END AS amount,
    CASE WHEN regexp_full_match(substr(request_id, 1, 17), '[0-9]{17}')
         THEN try_strptime(substr(request_id, 1, 17), '%Y%m%d%H%M%S%g') END AS start_ts,
    CASE WHEN regexp_full_match(notify_time, '[0-9]{17}')
         THEN try_strptime(notify_time, '%Y%m%d%H%M%S%g') END AS end_ts
  FROM fields
),
classified AS (
  SELECT *,
    CASE WHEN success = 1 THEN epoch_ms(end_ts) - epoch_ms(start_ts) ELSE 0 END AS latency_ms,
    CASE WHEN NOT is_object THEN 'not_json'
         WHEN service_name IS NULL THEN 'missing_service'
         WHEN lower(service_name) <> 'rechargenotifyreq' THEN NULL
         WHEN interface_result IS NULL THEN 'missing_interface'
         WHEN interface_result <> '0000' THEN NULL
         WHEN business_result IS NULL THEN 'missing_business'
         WHEN amount IS NULL THEN 'bad_amount'
         WHEN request_id IS NULL OR length(request_id) < 12 THEN 'bad_request_id'
         WHEN success = 1 AND (start_ts IS NULL OR end_ts IS NULL) THEN 'bad_time'
    END AS reason
  FROM timed
),
outcomes AS (
  SELECT *,
    CASE WHEN reason IS NOT NULL THEN 'rejected'
         WHEN lower(service_name) = 'rechargenotifyreq' AND interface_result = '0000' THEN 'accepted'
         ELSE 'filtered' END AS outcome
  FROM classified
),
facts AS (
  SELECT o.topic, o.kafka_partition, o.kafka_offset, o.kafka_ts, o.value, o.request_id, o.amount, o.success,
         o.latency_ms, substr(o.request_id, 1, 8) AS day, substr(o.request_id, 1, 10) AS hour,
         substr(o.request_id, 1, 12) AS minute, o.province_code, COALESCE(d.name, 'UnknowCity') AS province
  FROM outcomes o LEFT JOIN dim d ON d.code = o.province_code
  WHERE o.outcome = 'accepted'
)
"""


def _rate(part: str, whole: str) -> str:
    """One-decimal percentage, halves up, from two integers."""
    return f"CAST(((2000 * {part} + {whole}) // (2 * {whole})) AS DOUBLE) / 10"


LOAD_DIMENSION = ORDERS + "SELECT code, name, line_no FROM dim"

DIMENSION_CONFLICTS = ORDERS + """
SELECT tokens[1] AS code, CAST(count(*) AS BIGINT) AS lines, list(tokens[2] ORDER BY line_no) AS names,
       arg_max(tokens[2], line_no) AS current_name
FROM dim_lines WHERE len(tokens) >= 2 GROUP BY tokens[1] HAVING count(*) >= 2
"""

DECODE_EVENTS = ORDERS + """
SELECT topic, kafka_partition, kafka_offset, service_name, interface_result, business_result, charge_fee,
       request_id, notify_time, province_code, is_object
FROM fields
"""

NOTIFICATIONS = """
SELECT topic, kafka_partition, kafka_offset, service_name, interface_result, business_result, charge_fee,
       request_id, notify_time, province_code
FROM fields WHERE lower(service_name) = 'rechargenotifyreq' AND interface_result = '0000'
"""

FILTER_NOTIFICATIONS = ORDERS + NOTIFICATIONS

FLAG_SUCCESS = ORDERS + """
SELECT topic, kafka_partition, kafka_offset, CAST(CASE WHEN lower(business_result) = '0000' THEN 1 ELSE 0 END AS INTEGER) AS success
FROM (""" + NOTIFICATIONS + """) n WHERE business_result IS NOT NULL
"""

ENRICH_PROVINCE = ORDERS + """
SELECT n.topic, n.kafka_partition, n.kafka_offset, n.province_code, COALESCE(d.name, 'UnknowCity') AS province
FROM (""" + NOTIFICATIONS + """) n LEFT JOIN dim d ON d.code = n.province_code
"""

WITH_LATENCY = ORDERS + "SELECT topic, kafka_partition, kafka_offset, latency_ms FROM facts"

WITH_TIME_BUCKETS = ORDERS + "SELECT topic, kafka_partition, kafka_offset, day, hour, minute FROM facts"

RECHARGE_FACTS = ORDERS + """
SELECT topic, kafka_partition, kafka_offset, request_id, amount, CAST(success AS INTEGER) AS success, latency_ms,
       day, hour, minute, province
FROM facts
"""

RECHARGE_REJECTS = ORDERS + """
SELECT topic, kafka_partition, kafka_offset, value, reason FROM outcomes WHERE outcome = 'rejected'
"""

RECHARGE_TOTALS = ORDERS + """
SELECT CAST(count(*) AS BIGINT) AS orders, CAST(COALESCE(sum(amount), 0) AS DECIMAL(38,3)) AS amount,
       CAST(COALESCE(sum(success), 0) AS BIGINT) AS success_count
FROM facts
"""

ORDERS_PER_MINUTE = ORDERS + """
SELECT day, minute, CAST(count(*) AS BIGINT) AS orders FROM facts GROUP BY day, minute
"""

HOURLY_FAILURES = ORDERS + """
SELECT province, hour, CAST(count(*) - sum(success) AS BIGINT) AS failures FROM facts GROUP BY province, hour
"""

PROVINCE_SUCCESS = ORDERS + f"""
SELECT province, CAST(count(*) AS BIGINT) AS orders, CAST(sum(success) AS BIGINT) AS successes,
       {_rate('sum(success)', 'count(*)')} AS success_rate
FROM facts GROUP BY province
"""

TOP_PROVINCES = ORDERS + f"""
SELECT CAST(row_number() OVER (ORDER BY orders DESC, province) AS INTEGER) AS rank, province, orders, success_rate
FROM (SELECT province, CAST(count(*) AS BIGINT) AS orders, {_rate('sum(success)', 'count(*)')} AS success_rate
      FROM facts GROUP BY province)
ORDER BY orders DESC, province LIMIT 10
"""

TOP_PROVINCES_AS_CODED = ORDERS + """
SELECT CAST(row_number() OVER (ORDER BY orders, province) AS INTEGER) AS rank, province, orders,
       CAST((successes // orders) * 100 AS INTEGER) AS success_rate
FROM (SELECT province, CAST(count(*) AS BIGINT) AS orders, CAST(sum(success) AS BIGINT) AS successes
      FROM facts GROUP BY province)
ORDER BY orders, province LIMIT 10
"""

TOP_PROVINCES_BY_AMOUNT = ORDERS + """
SELECT CAST(row_number() OVER (ORDER BY amount DESC, province) AS INTEGER) AS rank, province, amount, orders
FROM (SELECT province, CAST(sum(amount) AS DECIMAL(38,3)) AS amount, CAST(count(*) AS BIGINT) AS orders
      FROM facts GROUP BY province)
ORDER BY amount DESC, province LIMIT 10
"""

PROVINCE_HOUR_REPORT = ORDERS + """
SELECT province, hour, CAST(count(*) AS BIGINT) AS orders, CAST(sum(success) AS BIGINT) AS successes,
       CAST(count(*) - sum(success) AS BIGINT) AS failures, CAST(sum(amount) AS DECIMAL(38,3)) AS amount,
       avg(CASE WHEN success = 1 THEN latency_ms END) AS mean_latency_ms
FROM facts GROUP BY province, hour
"""

DAILY_RECHARGE_SUMMARY = ORDERS + """
, per_minute AS (SELECT day, minute, count(*) AS n FROM facts GROUP BY day, minute)
SELECT f.day, CAST(count(*) AS BIGINT) AS orders, CAST(sum(amount) AS DECIMAL(38,3)) AS amount,
       CAST(sum(success) AS BIGINT) AS successes, any_value(p.peak_minute) AS peak_minute,
       CAST(any_value(p.peak_orders) AS BIGINT) AS peak_orders
FROM facts f JOIN (
  SELECT day, arg_min(minute, (-n, minute)) AS peak_minute, max(n) AS peak_orders FROM per_minute GROUP BY day
) p ON p.day = f.day
GROUP BY f.day
"""

LATENCY_BY_PROVINCE = ORDERS + """
SELECT province, CAST(count(*) AS BIGINT) AS successes, min(latency_ms) AS min_latency_ms,
       max(latency_ms) AS max_latency_ms, avg(latency_ms) AS mean_latency_ms,
       CAST(count(*) FILTER (WHERE latency_ms < 0) AS BIGINT) AS negatives_count
FROM facts WHERE success = 1 GROUP BY province
"""

FAILURE_RATE_BY_HOUR = ORDERS + f"""
SELECT hour, CAST(count(*) AS BIGINT) AS orders, CAST(count(*) - sum(success) AS BIGINT) AS failures,
       {_rate('(count(*) - sum(success))', 'count(*)')} AS failure_rate
FROM facts GROUP BY hour
"""

PROVINCE_DAILY_RANK = ORDERS + f"""
SELECT day, province, orders, successes, {_rate('successes', 'orders')} AS success_rate,
       CAST(row_number() OVER (PARTITION BY day ORDER BY orders DESC, province) AS INTEGER) AS rank
FROM (SELECT day, province, CAST(count(*) AS BIGINT) AS orders, CAST(sum(success) AS BIGINT) AS successes
      FROM facts GROUP BY day, province)
"""

PEAK_MINUTES = ORDERS + """
SELECT day, position, minute, orders FROM (
  SELECT day, minute, orders,
         CAST(row_number() OVER (PARTITION BY day ORDER BY orders DESC, minute) AS INTEGER) AS position
  FROM (SELECT day, minute, CAST(count(*) AS BIGINT) AS orders FROM facts GROUP BY day, minute))
WHERE position <= 5
"""

RUNNING_DAILY_ORDERS = ORDERS + """
SELECT day, minute, orders,
       CAST(sum(orders) OVER (PARTITION BY day ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS cumulative_orders
FROM (SELECT day, minute, CAST(count(*) AS BIGINT) AS orders FROM facts GROUP BY day, minute)
"""

ORDERS_PER_MINUTE_DENSE = ORDERS + """
, valid AS (
  SELECT try_strptime(minute, '%Y%m%d%H%M') AS minute_start FROM facts
  WHERE regexp_full_match(minute, '[0-9]{12}')
), counts AS (
  SELECT minute_start, count(*) AS orders FROM valid WHERE minute_start IS NOT NULL GROUP BY minute_start
), grid AS (
  SELECT unnest(generate_series(min(minute_start), max(minute_start), INTERVAL 1 MINUTE)) AS minute_start FROM counts
)
SELECT g.minute_start, strftime(g.minute_start, '%Y%m%d') AS day, strftime(g.minute_start, '%Y%m%d%H%M') AS minute,
       CAST(COALESCE(c.orders, 0) AS BIGINT) AS orders
FROM grid g LEFT JOIN counts c ON c.minute_start = g.minute_start
"""

UNKNOWN_PROVINCE_CODES = ORDERS + """
SELECT province_code, CAST(count(*) AS BIGINT) AS orders
FROM facts WHERE province_code IS NULL OR province_code NOT IN (SELECT code FROM dim)
GROUP BY province_code
"""

DEDUP_RECHARGE_TOTALS = ORDERS + """
, kept AS (
  SELECT request_id, arg_min(amount, (kafka_ts, topic, kafka_partition, kafka_offset)) AS amount,
         arg_min(success, (kafka_ts, topic, kafka_partition, kafka_offset)) AS success, count(*) AS copies
  FROM facts GROUP BY request_id
)
SELECT CAST(count(*) AS BIGINT) AS orders, CAST(COALESCE(sum(amount), 0) AS DECIMAL(38,3)) AS amount,
       CAST(COALESCE(sum(success), 0) AS BIGINT) AS success_count, CAST(COALESCE(sum(copies - 1), 0) AS BIGINT) AS removed
FROM kept
"""

DUPLICATE_REQUESTS = ORDERS + """
SELECT request_id, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT value) AS BIGINT) AS distinct_values,
       min(kafka_ts) AS first_ts, max(kafka_ts) AS last_ts
FROM facts GROUP BY request_id HAVING count(*) >= 2
"""

LATE_ARRIVALS = ORDERS + """
SELECT topic, kafka_partition, kafka_offset, request_time, kafka_ts,
       epoch_us(kafka_ts) // 1000 - epoch_ms(request_time) AS delay_ms, province
FROM (SELECT *, CASE WHEN regexp_full_match(substr(request_id, 1, 17), '[0-9]{17}')
                     THEN try_strptime(substr(request_id, 1, 17), '%Y%m%d%H%M%S%g') END AS request_time
      FROM facts)
WHERE request_time IS NOT NULL AND epoch_us(kafka_ts) // 1000 - epoch_ms(request_time) > 300000
"""

INTAKE_AUDIT = ORDERS + """
SELECT l.topic, l.kafka_partition, l.landed, o.records, o.accepted, o.filtered, o.rejected
FROM (SELECT topic, kafka_partition, CAST(count(*) AS BIGINT) AS landed FROM recharge_messages GROUP BY ALL) l
JOIN (SELECT topic, kafka_partition, CAST(count(*) AS BIGINT) AS records,
             CAST(count(*) FILTER (WHERE outcome = 'accepted') AS BIGINT) AS accepted,
             CAST(count(*) FILTER (WHERE outcome = 'filtered') AS BIGINT) AS filtered,
             CAST(count(*) FILTER (WHERE outcome = 'rejected') AS BIGINT) AS rejected
      FROM outcomes GROUP BY ALL) o
ON o.topic = l.topic AND o.kafka_partition = l.kafka_partition
"""

WRITE_TOTALS = ORDERS + """
, t AS (SELECT CAST(count(*) AS DECIMAL(38,3)) AS orders, CAST(COALESCE(sum(amount), 0) AS DECIMAL(38,3)) AS amount,
               CAST(COALESCE(sum(success), 0) AS DECIMAL(38,3)) AS success_count FROM facts)
SELECT 'orders' AS key, orders AS value FROM t
UNION ALL SELECT 'reChargeAmount', amount FROM t
UNION ALL SELECT 'reChargeSuccessCounts', success_count FROM t
"""

WRITE_MINUTE_TREND = ORDERS + """
SELECT day AS key, minute AS field, CAST(count(*) AS BIGINT) AS value FROM facts GROUP BY day, minute
"""

# Totals and minute trend in one table, from the orders of a table or subquery.
PUBLISHED_VALUES = """
SELECT unnest(['orders', 'reChargeAmount', 'reChargeSuccessCounts']) AS key, CAST(NULL AS VARCHAR) AS field,
       unnest([CAST(count(*) AS DECIMAL(38,3)), COALESCE(sum(amount), 0), COALESCE(sum(success), 0)]) AS value FROM {orders}
UNION ALL SELECT day, minute, CAST(count(*) AS DECIMAL(38,3)) FROM {orders} GROUP BY day, minute
"""

STREAM_PUBLISHED_STORE = ORDERS + PUBLISHED_VALUES.format(orders="facts")

RESTORE_PUBLISHED_STORE = ORDERS + """
, positions AS (SELECT topic, kafka_partition, max_by(until_offset, (committed_at, until_offset)) AS position
                FROM offset_commits WHERE group_name = 'topup-monitor' GROUP BY ALL)
, processed AS (SELECT facts.* FROM facts JOIN positions USING (topic, kafka_partition) WHERE kafka_offset < position)
""" + PUBLISHED_VALUES.format(orders="processed")

MONITOR_STATE_AUDIT = ORDERS + f"""
, early AS (SELECT facts.* FROM facts SEMI JOIN (FROM recharge_messages WHERE kafka_ts <= TIMESTAMPTZ '2026-03-05 00:00:00+00')
            USING (topic, kafka_partition, kafka_offset))
, state AS ({PUBLISHED_VALUES.format(orders="facts")})
, published AS ({PUBLISHED_VALUES.format(orders="early")})
SELECT COALESCE(s.key, p.key) AS key, COALESCE(s.field, p.field) AS field, s.value AS state_value, p.value AS published_value
FROM state s FULL JOIN published p ON s.key = p.key AND s.field IS NOT DISTINCT FROM p.field
WHERE s.value IS DISTINCT FROM p.value
"""

WRITE_TOP_PROVINCES = ORDERS + f"""
SELECT province, count, success, CAST(0 AS BIGINT) AS batch_id FROM (
  SELECT province, CAST(count(*) AS BIGINT) AS count, {_rate('sum(success)', 'count(*)')} AS success
  FROM facts GROUP BY province ORDER BY count DESC, province LIMIT 10)
"""

WRITE_HOURLY_FAILURES = ORDERS + """
SELECT province, hour AS times, CAST(count(*) - sum(success) AS BIGINT) AS counts, CAST(0 AS BIGINT) AS batch_id
FROM facts GROUP BY province, hour
"""

RECHARGE_FACT_TABLE = RECHARGE_FACTS

# Streaming jobs end with the same rows as their batch counterparts.
STREAM_TOTALS = RECHARGE_TOTALS
RECHARGE_MONITOR_STREAM = RECHARGE_TOTALS
STREAM_MINUTE_TREND = ORDERS_PER_MINUTE
STREAM_HOURLY_FAILURES = HOURLY_FAILURES
STREAM_PROVINCE_SUCCESS = PROVINCE_SUCCESS

STREAM_DEDUP_REQUESTS = ORDERS + """
SELECT request_id, CAST(count(*) AS BIGINT) AS copies, min(kafka_ts) AS first_ts FROM facts GROUP BY request_id
"""

APPLY_REGION_CHANGES = ORDERS + """
, known AS (
  SELECT tokens[1] AS code, arg_max(tokens[2], line_no) AS name
  FROM dim_lines WHERE len(tokens) >= 2 AND line_no <= 20 GROUP BY tokens[1])
SELECT f.topic, f.kafka_partition, f.kafka_offset, f.day, COALESCE(k.name, 'UnknowCity') AS old_province, f.province AS new_province
FROM facts f LEFT JOIN known k ON k.code = f.province_code WHERE COALESCE(k.name, 'UnknowCity') <> f.province
"""

STREAM_RETRY_OUTCOMES = ORDERS + """
SELECT request_id, count(*) FILTER (WHERE topic = 'topup_notify') AS attempts, count(*) FILTER (WHERE topic = 'topup_retry') AS retries,
       bool_or(success = 1) FILTER (WHERE topic = 'topup_notify') AS first_success,
       bool_or(success = 1) FILTER (WHERE topic = 'topup_retry') AS retry_success
FROM facts GROUP BY request_id HAVING count(*) FILTER (WHERE topic = 'topup_retry') > 0
"""

RECHARGE_REJECT_SUMMARY = ORDERS + """
SELECT topic, kafka_partition, reason, CAST(count(*) AS BIGINT) AS records
FROM outcomes WHERE outcome = 'rejected' GROUP BY ALL
"""

ORDERS_BY_TOPIC_DAILY = ORDERS + """
SELECT day, topic, CAST(count(*) AS BIGINT) AS orders, CAST(sum(success) AS BIGINT) AS successes,
       CAST(sum(amount) AS DECIMAL(38,3)) AS amount
FROM facts GROUP BY day, topic
"""

MERGE_NEW_ORDERS = RECHARGE_FACTS

DIMENSION_REJECTS = ORDERS + r"""
SELECT t.line_no, r.line, CASE WHEN t.body = '' THEN 'blank' ELSE 'too_few_tokens' END AS reason
FROM dim_tokens t JOIN region_code_lines r USING (line_no)
WHERE len(string_split_regex(t.body, '[ \t\n\r\v\f]+')) < 2
"""

FAILURE_STREAKS = ORDERS + """
, requests AS (SELECT province, request_id, max(success) AS success FROM facts GROUP BY ALL),
runs AS (SELECT *, sum(success) OVER (PARTITION BY province ORDER BY request_id) AS run FROM requests)
SELECT province, min(request_id) AS first_request_id, max(request_id) AS last_request_id, CAST(count(*) AS BIGINT) AS failures
FROM runs WHERE success = 0 GROUP BY province, run HAVING count(*) >= 5
"""

RESTART_DOUBLE_COUNTS = ORDERS + """
, positions AS (
  SELECT group_name, topic, kafka_partition, arg_max(until_offset, (committed_at, until_offset)) AS position,
         max(until_offset) AS highest_position
  FROM offset_commits GROUP BY ALL)
SELECT p.*, CAST(count(o.topic) AS BIGINT) AS records,
       CAST(count(o.topic) FILTER (WHERE outcome = 'accepted') AS BIGINT) AS orders,
       CAST(COALESCE(sum(o.amount) FILTER (WHERE outcome = 'accepted'), 0) AS DECIMAL(38,3)) AS amount,
       CAST(COALESCE(sum(o.success) FILTER (WHERE outcome = 'accepted'), 0) AS BIGINT) AS successes
FROM positions p LEFT JOIN outcomes o ON o.topic = p.topic AND o.kafka_partition = p.kafka_partition
     AND o.kafka_offset >= p.position AND o.kafka_offset < p.highest_position
WHERE p.position < p.highest_position GROUP BY ALL
"""

RECHARGE_REPORT_JOB = ORDERS + f"""
, ranked AS (SELECT province, count(*) AS orders, {_rate('sum(success)', 'count(*)')} AS success
             FROM facts GROUP BY province ORDER BY orders DESC, province LIMIT 10)
, published AS ({PUBLISHED_VALUES.format(orders="facts")})
SELECT CASE WHEN field IS NULL THEN 'totals' ELSE 'trend' END AS report, key, field, value FROM published
UNION ALL SELECT 'top10', province, 'count', CAST(orders AS DECIMAL(38,3)) FROM ranked
UNION ALL SELECT 'top10', province, 'success', CAST(success AS DECIMAL(38,3)) FROM ranked
UNION ALL SELECT 'provinceHours', province, hour, CAST(count(*) - sum(success) AS DECIMAL(38,3)) FROM facts GROUP BY province, hour
"""
