"""DuckDB reference SQL for the read-position jobs over ``offset_commits`` and ``recharge_messages``."""

POSITIONS = """
WITH positions AS (
  SELECT group_name, topic, kafka_partition, arg_max(until_offset, (committed_at, until_offset)) AS position
  FROM offset_commits GROUP BY ALL
),
records AS (
  SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) topic, kafka_partition, kafka_offset, kafka_ts, value
  FROM recharge_messages
)
"""

OFFSET_PROGRESS = POSITIONS + """
SELECT 'topup-monitor' AS group_name, topic, kafka_partition, max(kafka_offset) + 1 AS until_offset,
       CAST(count(DISTINCT kafka_offset) AS BIGINT) AS records, max(kafka_ts) AS last_ts
FROM recharge_messages GROUP BY ALL
"""

CONSUMER_LAG = POSITIONS + """
SELECT p.group_name, p.topic, p.kafka_partition, p.position,
       (SELECT max(kafka_offset) + 1 FROM records r WHERE r.topic = p.topic AND r.kafka_partition = p.kafka_partition) AS end_offset,
       CAST((SELECT count(*) FROM records r WHERE r.topic = p.topic AND r.kafka_partition = p.kafka_partition
                                           AND r.kafka_offset >= p.position) AS BIGINT) AS lag
FROM positions p
"""

REPLAY_FROM_COMMITS = POSITIONS + """
SELECT r.topic, r.kafka_partition, r.kafka_offset, r.kafka_ts, r.value
FROM records r JOIN positions p
  ON p.group_name = 'topup-monitor' AND p.topic = r.topic AND p.kafka_partition = r.kafka_partition
WHERE r.kafka_offset >= p.position
"""

READ_EVENT_STREAM = POSITIONS + "SELECT topic, kafka_partition, kafka_offset, kafka_ts, value FROM records"

LANDING_GAPS = POSITIONS + """
, islands AS (
  SELECT *, kafka_offset - row_number() OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) AS island FROM records),
stretches AS (
  SELECT topic, kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
         arg_min(kafka_ts, kafka_offset) AS first_ts, arg_max(kafka_ts, kafka_offset) AS last_ts
  FROM islands GROUP BY topic, kafka_partition, island)
SELECT topic, kafka_partition, first_offset, last_offset, first_ts, last_ts,
       COALESCE(first_offset - 1 - lag(last_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY first_offset), 0) AS missing_before
FROM stretches
"""

PROCESSING_DELAY = POSITIONS + """
, firsts AS (
  SELECT g.group_name, r.topic, r.kafka_partition, r.kafka_offset, r.kafka_ts,
         min(g.committed_at) FILTER (WHERE g.until_offset > r.kafka_offset) AS done
  FROM records r JOIN (SELECT DISTINCT * FROM offset_commits) g USING (topic, kafka_partition) GROUP BY ALL)
SELECT group_name, date_trunc('hour', kafka_ts) AS hour, count(*) AS records, count(*) FILTER (WHERE done IS NULL) AS pending,
       max(epoch_us(done) // 1000 - epoch_us(kafka_ts) // 1000) AS max_delay_ms, avg(epoch_us(done) // 1000 - epoch_us(kafka_ts) // 1000) AS mean_delay_ms
FROM firsts GROUP BY ALL
"""
