"""SQL twins of the error-log jobs (DuckDB dialect, tables as views).

They restate each job's result independently of the DataFrame code, for
the default report date (2027-01-02 00:00, week after 2026-12-26 00:00).
"""

from __future__ import annotations

from fleetscope.functions import rules
from fleetscope.operators.sqltext import sql_first_match, sql_like_any, sql_list, sql_str

_WEEK = ("log_date > TIMESTAMP '2026-12-26 00:00:00' "
         "AND log_date <= TIMESTAMP '2027-01-02 00:00:00'")
_HDR = sql_str(rules.ERROR_HEADER_REGEX)

_NOT_NOISE = f"""
      text IS NOT NULL
  AND process_info IS DISTINCT FROM {sql_str(rules.NOISE_PROCESS)}
  AND rtrim(text) NOT IN ({sql_list(sorted({t.rstrip(' ') for t in rules.NOISE_EXACT_TEXTS}))})
  AND NOT {sql_like_any('lower(rtrim(text))', rules.NOISE_LIKE_PATTERNS)}"""

ERRORLOG_DENOISE_SQL = f"""
SELECT server, archive_no, line_no, log_date, process_info, text
FROM error_log
WHERE {_WEEK} AND {_NOT_NOISE}
"""


def _attach(source: str) -> str:
    return f"""
heads AS (
  SELECT server, log_date, process_info,
         arg_min(regexp_extract(text, {_HDR}, 1), (line_no, archive_no)) AS error,
         arg_min(regexp_extract(text, {_HDR}, 2), (line_no, archive_no)) AS severity,
         arg_min(regexp_extract(text, {_HDR}, 3), (line_no, archive_no)) AS state
  FROM {source} WHERE regexp_matches(text, {_HDR})
  GROUP BY server, log_date, process_info),
coded AS (
  SELECT m.*, coalesce(h.error, '') AS error, coalesce(h.severity, '') AS severity,
         coalesce(h.state, '') AS state
  FROM {source} m LEFT JOIN heads h
    ON m.server = h.server AND m.log_date IS NOT DISTINCT FROM h.log_date
   AND m.process_info IS NOT DISTINCT FROM h.process_info
  WHERE NOT regexp_matches(m.text, {_HDR}))"""


ERRORLOG_ATTACH_CODES_SQL = f"""
WITH src AS (SELECT * FROM error_log WHERE text IS NOT NULL),
{_attach('src')}
SELECT server, archive_no, line_no, log_date, process_info, text, error, severity, state FROM coded
"""

_USER = sql_first_match(
    [(f"regexp_matches(text, {sql_str(p)})", f"regexp_extract(text, {sql_str(p)}, {g})")
             for p, g in rules.USER_NAME_RULES], "''")
_DB = sql_first_match(
    [(f"regexp_matches(text, {sql_str(t)})", f"regexp_extract(text, {sql_str(e)}, {g})")
             for t, e, g in rules.DATABASE_RULES], "''")
_MSG = sql_first_match(
    [(f"regexp_matches(text, {sql_str(p)})", sql_str(m))
             for p, m in rules.MESSAGE_TEMPLATE_RULES], "text")

ERRORLOG_SUMMARY_SQL = f"""
WITH dedup AS (
  SELECT * FROM error_log WHERE {_WEEK} AND text IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY server, archive_no, line_no ORDER BY log_date) = 1),
clean AS (SELECT * FROM dedup WHERE {_NOT_NOISE}),
{_attach('clean')},
enriched AS (
  SELECT *, {_USER} AS user_name, {_DB} AS database_name, {_MSG} AS message FROM coded)
SELECT server, message, error, severity, state,
       coalesce(string_agg(DISTINCT nullif(user_name, ''), ', ' ORDER BY nullif(user_name, '')), '') AS user_names,
       coalesce(string_agg(DISTINCT nullif(database_name, ''), ', ' ORDER BY nullif(database_name, '')), '') AS databases,
       max(process_info) AS process_info,
       count(*) AS count,
       max(text) AS original_message
FROM enriched
GROUP BY server, message, error, severity, state
"""

MEMORY_PRESSURE_SQL = f"""
WITH lines AS (
  SELECT * FROM error_log
  WHERE {_WEEK} AND {sql_like_any('lower(text)', rules.MEMORY_LIKE_PATTERNS)}
  QUALIFY row_number() OVER (PARTITION BY server, archive_no, line_no ORDER BY log_date) = 1),
groups AS (SELECT server, left(text, 40) AS prefix, count(*) AS n FROM lines GROUP BY 1, 2),
top AS (SELECT server, max(n) AS max_count, arg_max(prefix, (n, prefix)) AS prefix
        FROM groups GROUP BY 1)
SELECT s.server, t.max_count,
       CASE WHEN t.max_count IS NOT NULL THEN printf(
         'There are %d memory pressure alerts in the error log starting ''%s''.',
         t.max_count, t.prefix) END AS memory_issue
FROM (SELECT DISTINCT server FROM server_properties) s LEFT JOIN top t USING (server)
"""

LOGIN_FAILURE_SUMMARY_SQL = f"""
WITH week AS (SELECT * FROM error_log WHERE {_WEEK} AND text IS NOT NULL),
heads AS (
  SELECT server, log_date, process_info,
         arg_min(regexp_extract(text, {_HDR}, 3), (line_no, archive_no)) AS state
  FROM week
  WHERE regexp_matches(text, {_HDR}) AND regexp_extract(text, {_HDR}, 1) = '18456'
    AND regexp_extract(text, {_HDR}, 2) = '14'
  GROUP BY 1, 2, 3),
fails AS (
  SELECT * FROM week WHERE starts_with(text, 'Login failed for user ')
  QUALIFY row_number() OVER (PARTITION BY server, archive_no, line_no ORDER BY log_date) = 1),
rows AS (
  SELECT f.server,
         CASE WHEN regexp_matches(f.text, '^Login failed for user ''([\\s\\S]*?)''\\. Reason')
              THEN regexp_extract(f.text, '^Login failed for user ''([\\s\\S]*?)''\\. Reason', 1) END AS user_name,
         coalesce(h.state, '') AS state,
         CASE WHEN regexp_matches(f.text, '\\[CLIENT: ([\\s\\S]*?)\\]')
              THEN regexp_extract(f.text, '\\[CLIENT: ([\\s\\S]*?)\\]', 1) END AS client,
         f.log_date
  FROM fails f LEFT JOIN heads h
    ON f.server = h.server AND f.log_date IS NOT DISTINCT FROM h.log_date
   AND f.process_info IS NOT DISTINCT FROM h.process_info)
SELECT server, user_name, state, count(*) AS failures, count(DISTINCT client) AS clients,
       min(log_date) AS first_seen, max(log_date) AS last_seen
FROM rows GROUP BY 1, 2, 3
"""
