"""DuckDB reference SQL for the salary-report jobs over the ``posting_lines`` view.

``POSTINGS`` tokenises every line (trailing whitespace removed, split on runs of ASCII
whitespace), keeps five-token lines and normalises the salary to exact yuan per year.
"""

POSTINGS = r"""
WITH stripped AS (
  SELECT line_no, line, regexp_replace(line, '[ \t\n\r\v\f]+$', '') AS body FROM posting_lines
),
tokenized AS (
  SELECT line_no, line,
         CASE WHEN body = '' THEN []::VARCHAR[] ELSE string_split_regex(body, '[ \t\n\r\v\f]+') END AS tokens
  FROM stripped
),
postings AS (
  SELECT line_no, tokens[1] AS title, tokens[2] AS company, tokens[3] AS city, tokens[4] AS salary, tokens[5] AS posted
  FROM tokenized WHERE len(tokens) = 5
),
parts AS (
  SELECT *, regexp_full_match(salary, '(?s)(?:[^-/]*-)?([0-9]+(?:[.][0-9]+)?)([^0-9./])/(.*)') AS parses FROM postings
),
normalized AS (
  SELECT line_no, title, company, city, salary, posted,
         CASE WHEN parses THEN regexp_extract(salary, '(?s)^(?:[^-/]*-)?([0-9]+(?:[.][0-9]+)?)([^0-9./])/(.*)$', 2) END AS unit,
         CASE WHEN parses THEN regexp_extract(salary, '(?s)^(?:[^-/]*-)?([0-9]+(?:[.][0-9]+)?)([^0-9./])/(.*)$', 3) END AS period,
         CASE WHEN parses THEN CAST(
           CAST(regexp_extract(salary, '(?s)^(?:[^-/]*-)?([0-9]+(?:[.][0-9]+)?)([^0-9./])/(.*)$', 1) AS DECIMAL(38,10))
           * CASE regexp_extract(salary, '(?s)^(?:[^-/]*-)?([0-9]+(?:[.][0-9]+)?)([^0-9./])/(.*)$', 2)
               WHEN '千' THEN 1000 WHEN '元' THEN 1 ELSE 10000 END
           * CASE WHEN regexp_extract(salary, '(?s)^(?:[^-/]*-)?([0-9]+(?:[.][0-9]+)?)([^0-9./])/(.*)$', 3) = '年' THEN 1 ELSE 12 END
           AS DECIMAL(24,4)) END AS yuan_per_year
  FROM parts
),
salaries AS (
  SELECT *, CAST(yuan_per_year AS DOUBLE) / 120000 AS wan_per_month, contains(salary, '年') AS is_annual FROM normalized
)
"""

READ_LINES = POSTINGS + "SELECT line_no, line FROM posting_lines"

PARSE_POSTINGS = POSTINGS + "SELECT line_no, title, company, city, salary, posted FROM postings"

NORMALIZE_SALARIES = POSTINGS + """
SELECT line_no, city, salary, unit, period, yuan_per_year, wan_per_month FROM salaries
"""

FLAG_ANNUAL = POSTINGS + "SELECT line_no, is_annual FROM salaries"

FILTER_HIGH_SALARY = POSTINGS + """
SELECT line_no, city, salary, unit, period, yuan_per_year, wan_per_month FROM salaries WHERE yuan_per_year > 240000
"""

ANNUAL_SALARY_SHARE = POSTINGS + """
SELECT CAST(count(*) AS BIGINT) AS postings, CAST(count(*) FILTER (WHERE is_annual) AS BIGINT) AS annual,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE is_annual))::DOUBLE / count(*) END AS share
FROM salaries
"""

CITY_SALARY_STATS = POSTINGS + """
SELECT city, CAST(count(*) AS BIGINT) AS postings, CAST(sum(yuan_per_year) AS DOUBLE) / (count(*) * 120000) AS mean_wan_per_month
FROM salaries WHERE yuan_per_year IS NOT NULL GROUP BY city
"""

HIGH_SALARY_COUNT = POSTINGS + """
SELECT CAST(count(*) AS BIGINT) AS postings FROM salaries WHERE yuan_per_year > 240000
"""

POSTING_REJECTS = POSTINGS + r"""
SELECT t.line_no, t.line, CAST(len(t.tokens) AS INTEGER) AS token_count,
       CASE WHEN NOT regexp_matches(t.line, '[^ \t\n\r\v\f]') THEN 'blank'
            WHEN len(t.tokens) <> 5 THEN 'token_count'
            ELSE 'bad_salary' END AS reason
FROM tokenized t LEFT JOIN salaries s ON s.line_no = t.line_no
WHERE len(t.tokens) <> 5 OR s.yuan_per_year IS NULL
"""

SALARY_PERIOD_MIX = POSTINGS + """
SELECT unit, period, CAST(count(*) AS BIGINT) AS postings FROM salaries GROUP BY unit, period
"""

CITY_SALARY_BANDS = POSTINGS + """
SELECT city, CAST(floor(yuan_per_year / 60000) * 0.5 AS DECIMAL(20,4)) AS band_low, CAST(count(*) AS BIGINT) AS postings
FROM salaries WHERE yuan_per_year IS NOT NULL GROUP BY ALL
"""

ANNUAL_SHARE_BY_CITY = POSTINGS + """
SELECT city, CAST(count(*) AS BIGINT) AS postings, CAST(count(*) FILTER (WHERE is_annual) AS BIGINT) AS annual,
       (count(*) FILTER (WHERE is_annual))::DOUBLE / count(*) AS share
FROM salaries GROUP BY city
"""

CITY_HIGH_SALARY_SHARE = POSTINGS + """
SELECT city, CAST(count(*) AS BIGINT) AS postings, CAST(count(*) FILTER (WHERE yuan_per_year > 240000) AS BIGINT) AS high,
       (count(*) FILTER (WHERE yuan_per_year > 240000))::DOUBLE / count(*) AS share
FROM salaries WHERE yuan_per_year IS NOT NULL GROUP BY city
"""

TOP_CITIES_BY_POSTINGS = POSTINGS + """
SELECT CAST(row_number() OVER (ORDER BY postings DESC, city) AS INTEGER) AS rank, city, postings, mean_wan_per_month
FROM (SELECT city, CAST(count(*) AS BIGINT) AS postings,
             CAST(sum(yuan_per_year) AS DOUBLE) / (count(*) * 120000) AS mean_wan_per_month
      FROM salaries WHERE yuan_per_year IS NOT NULL GROUP BY city)
ORDER BY postings DESC, city LIMIT 10
"""

POSTINGS_BY_DATE = POSTINGS + """
SELECT posted, CAST(count(*) AS BIGINT) AS postings, CAST(count(yuan_per_year) AS BIGINT) AS parsed,
       CAST(sum(yuan_per_year) AS DOUBLE) / (count(yuan_per_year) * 120000) AS mean_wan_per_month
FROM salaries GROUP BY posted
"""

COMPANY_POSTING_COUNTS = POSTINGS + """
SELECT company, CAST(count(*) AS BIGINT) AS postings, list_sort(list_distinct(list(city))) AS cities,
       CAST(max(yuan_per_year) AS DOUBLE) / 120000 AS max_wan_per_month
FROM salaries GROUP BY company
"""

TITLE_SALARY_STATS = POSTINGS + """
SELECT title, CAST(count(*) AS BIGINT) AS postings,
       CAST(sum(yuan_per_year) AS DOUBLE) / (count(*) * 120000) AS mean_wan_per_month,
       CAST(max(yuan_per_year) AS DOUBLE) / 120000 AS max_wan_per_month
FROM salaries WHERE yuan_per_year IS NOT NULL GROUP BY title
"""

SALARY_REPORT_JOB = POSTINGS + """
SELECT 'annual_share' AS metric, NULL::VARCHAR AS city,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE is_annual))::DOUBLE / count(*) END AS value,
       CAST(count(*) AS BIGINT) AS postings
FROM salaries
UNION ALL
SELECT 'city_mean', city, CAST(round(sum(yuan_per_year) / (count(*) * 120000), 2) AS DOUBLE), CAST(count(*) AS BIGINT)
FROM salaries WHERE yuan_per_year IS NOT NULL GROUP BY city
UNION ALL
SELECT 'high_salary', NULL, CAST(count(*) FILTER (WHERE yuan_per_year > 240000) AS DOUBLE),
       CAST(count(*) FILTER (WHERE yuan_per_year > 240000) AS BIGINT)
FROM salaries
"""

PUBLISH_LINES = POSTINGS + """
SELECT line_no, 'job_postings' AS topic, NULL::VARCHAR AS msg_key, line AS value FROM posting_lines
"""

CITY_GROUP_SALARY_STATS = POSTINGS + """
SELECT split_part(city, '-', 1) AS city_group, CAST(count(*) AS BIGINT) AS postings,
       CAST(sum(yuan_per_year) AS DOUBLE) / (count(*) * 120000) AS mean_wan_per_month,
       list_sort(list_distinct(list(city))) AS districts
FROM salaries WHERE yuan_per_year IS NOT NULL GROUP BY 1
"""

RECOVER_POSTINGS = POSTINGS + r"""
, words AS (
  SELECT line_no, regexp_extract_all(line, '[^\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') AS t
  FROM posting_lines WHERE line_no NOT IN (SELECT line_no FROM salaries WHERE yuan_per_year IS NOT NULL)
),
stated AS (
  SELECT line_no, t, 1 AS used, t[-2] AS salary FROM words WHERE len(t) >= 2
  UNION ALL SELECT line_no, t, 2, t[-3] || t[-2] FROM words WHERE len(t) >= 3
),
amounts AS (
  SELECT *, regexp_extract(salary, '(?s)^(?:[^-/]*-)?([0-9]+(?:[.][0-9]+)?)([^0-9./])/(.*)$', ['number', 'unit', 'period']) AS p
  FROM stated WHERE regexp_full_match(salary, '(?s)(?:[^-/]*-)?([0-9]+(?:[.][0-9]+)?)([^0-9./])/(.*)')
),
first_stated AS (
  SELECT DISTINCT ON (line_no) *, len(t) - used - 1 AS city_at FROM amounts ORDER BY line_no, used
)
SELECT line_no, array_to_string(t[1:city_at - 2], ' ') AS title, t[city_at - 1] AS company, t[city_at] AS city, salary, t[-1] AS posted,
       CAST(CAST(p.number AS DECIMAL(20,4)) * CASE p.unit WHEN '千' THEN 1000 WHEN '元' THEN 1 ELSE 10000 END
            * CASE WHEN p.period = '年' THEN 1 ELSE 12 END AS DECIMAL(24,4)) AS yuan_per_year
FROM first_stated WHERE city_at >= 3
"""
