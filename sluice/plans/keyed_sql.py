"""DuckDB reference SQL for the change-log jobs over the ``kv_changes`` and ``kv_requests`` views."""

CHANGES = r"""
WITH c AS (SELECT DISTINCT seq, key, field, lower(op) AS op, value, changed_at FROM kv_changes),
decided AS (
  SELECT key, field, arg_max({'op': op, 'value': value}, seq) AS w, max(seq) AS seq
  FROM c WHERE op IN ('put', 'delete') GROUP BY key, field
),
latest AS (SELECT key, field, w.value AS value, seq FROM decided WHERE w.op = 'put'),
base AS (
  SELECT key, field, seq AS base_seq, w.op AS base_op,
         CASE WHEN w.op = 'delete' THEN CAST(0 AS DECIMAL(38,6))
              WHEN regexp_full_match(w.value, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(w.value AS DECIMAL(38,6)) END AS base
  FROM decided
),
add_rows AS (
  SELECT c.key, c.field, c.value, COALESCE(regexp_full_match(c.value, '[+-]?[0-9]+([.][0-9]+)?'), false) AS numeric
  FROM c LEFT JOIN base b ON b.key = c.key AND b.field = c.field
  WHERE c.op = 'add' AND (b.base_seq IS NULL OR c.seq > b.base_seq)
),
add_sums AS (
  SELECT key, field, sum(CASE WHEN numeric THEN CAST(value AS DECIMAL(38,6)) END) AS add_sum,
         count(*) FILTER (WHERE numeric) AS adds, count(*) FILTER (WHERE NOT numeric) AS bad_adds
  FROM add_rows GROUP BY key, field
),
balances AS (
  SELECT s.key, s.field, s.has_add,
         CAST(CASE WHEN b.base_seq IS NULL THEN 0 ELSE b.base END + COALESCE(a.add_sum, 0) AS DECIMAL(38,6)) AS balance,
         CAST(COALESCE(a.adds, 0) AS BIGINT) AS adds, CAST(COALESCE(a.bad_adds, 0) AS BIGINT) AS bad_adds
  FROM (SELECT key, field, bool_or(op = 'add') AS has_add FROM c GROUP BY key, field) s
  LEFT JOIN base b ON b.key = s.key AND b.field = s.field
  LEFT JOIN add_sums a ON a.key = s.key AND a.field = s.field
  WHERE s.has_add OR b.base_op = 'put'
),
sets AS (
  SELECT key, field AS member FROM decided WHERE starts_with(key, 'set:') AND w.op = 'put'
)
"""

LATEST_ATTRIBUTES = CHANGES + "SELECT key, field, value, seq FROM latest"

ATTRIBUTES_AS_OF = CHANGES.replace(
    "FROM c WHERE op IN ('put', 'delete') GROUP BY key, field",
    "FROM c WHERE op IN ('put', 'delete') AND changed_at <= TIMESTAMPTZ '2026-03-05 00:00:00+00' GROUP BY key, field",
) + "SELECT key, field, value, seq FROM latest"

MERGE_ATTRIBUTE_CHANGES = LATEST_ATTRIBUTES

STREAM_LATEST_ATTRIBUTES = LATEST_ATTRIBUTES

ENTITY_PROFILES = CHANGES + """
SELECT key, map_from_entries(list((field, value) ORDER BY field)) AS attributes, list(field ORDER BY field) AS fields,
       list(value ORDER BY field) AS values, CAST(count(*) AS INTEGER) AS field_count
FROM latest GROUP BY key
"""

LOOKUP_ATTRIBUTES = CHANGES + """
, profiles AS (SELECT key, map_from_entries(list((field, value) ORDER BY field)) AS attributes FROM latest GROUP BY key)
SELECT r.request_id, r.key, r.field, l.value, NULL::MAP(VARCHAR, VARCHAR) AS attributes, l.key IS NOT NULL AS found
FROM kv_requests r LEFT JOIN latest l ON l.key = r.key AND l.field = r.field WHERE r.field IS NOT NULL
UNION ALL
SELECT r.request_id, r.key, r.field, NULL::VARCHAR, p.attributes, p.key IS NOT NULL
FROM kv_requests r LEFT JOIN profiles p ON p.key = r.key WHERE r.field IS NULL
"""

COUNTER_BALANCES = CHANGES + "SELECT key, field, balance, adds, bad_adds FROM balances WHERE has_add"

STREAM_COUNTER_BALANCES = COUNTER_BALANCES

LEADERBOARD = CHANGES + """
SELECT key, field AS member, balance AS score,
       CAST(row_number() OVER (PARTITION BY key ORDER BY balance, field) AS INTEGER) AS rank
FROM balances WHERE starts_with(key, 'board:') AND balance IS NOT NULL
"""

MEMBER_STANDINGS = CHANGES + """
, board AS (
  SELECT key, field AS member, balance AS score, CAST(row_number() OVER (PARTITION BY key ORDER BY balance, field) AS INTEGER) AS rank
  FROM balances WHERE balance IS NOT NULL)
SELECT r.request_id, r.key, r.field AS member, b.score, b.rank,
       (SELECT count(*) FROM board o WHERE o.key = r.key) AS members,
       CASE WHEN b.rank IS NOT NULL THEN
         (SELECT list(o.member ORDER BY o.rank) FROM board o WHERE o.key = r.key AND abs(o.rank - b.rank) <= 2) END AS around
FROM kv_requests r LEFT JOIN board b ON b.key = r.key AND b.member = r.field WHERE starts_with(r.key, 'board:')
"""

LEADERBOARD_TOP = CHANGES + """
SELECT key, position, member, score FROM (
  SELECT key, field AS member, balance AS score,
         CAST(row_number() OVER (PARTITION BY key ORDER BY balance DESC, field) AS INTEGER) AS position
  FROM balances WHERE starts_with(key, 'board:') AND balance IS NOT NULL)
WHERE position <= 10
"""

SET_MEMBERS = CHANGES + """
SELECT key, member, CAST(count(*) OVER (PARTITION BY key) AS BIGINT) AS set_size FROM sets
"""

STREAM_SET_MEMBERS = SET_MEMBERS

SET_UNION = CHANGES + """
SELECT DISTINCT 'set:union' AS key, member FROM sets WHERE key IN ('set:active_regions', 'set:000000', 'set:000001')
"""

ATTRIBUTE_HISTORY = CHANGES + """
, ended AS (
  SELECT *, min(changed_at) OVER (PARTITION BY key, field ORDER BY seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS valid_to
  FROM c WHERE op IN ('put', 'delete'))
SELECT key, field, value, seq, changed_at AS valid_from, valid_to
FROM ended WHERE op = 'put' AND (valid_to IS NULL OR valid_to > changed_at)
"""

COMPACT_CHANGE_LOG = CHANGES + """
, last_adds AS (SELECT key, field, max(seq) AS seq, arg_max(changed_at, seq) AS changed_at FROM c WHERE op = 'add' GROUP BY key, field)
SELECT seq, key, field, op, value, changed_at FROM c WHERE seq IN (SELECT seq FROM decided)
UNION ALL
SELECT l.seq, l.key, l.field, 'add', rtrim(rtrim(CAST(COALESCE(a.add_sum, 0)::DECIMAL(38,6) AS VARCHAR), '0'), '.'), l.changed_at
FROM last_adds l LEFT JOIN add_sums a ON a.key = l.key AND a.field = l.field
"""
