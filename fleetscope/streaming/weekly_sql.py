"""SQL twins of the streams: the batch result over the whole table that
each stream must reach once every file has been processed (DuckDB)."""

_WEEK = "CAST(log_date AS DATE) - CAST((dayofweek(log_date) + 1) % 7 AS INTEGER)"
_HDR = r"'^Error:\s+(\d+),\s+Severity:\s+(\d+),\s+State:\s+(\d+)\.'"

ERRORLOG_WEEKLY_STREAM_SQL = f"""
WITH lines AS (
  SELECT * FROM error_log WHERE log_date IS NOT NULL AND text IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY server, archive_no, line_no ORDER BY log_date) = 1),
heads AS (
  SELECT server, log_date, process_info,
         arg_min(regexp_extract(text, {_HDR}, 1), (line_no, archive_no)) AS error,
         arg_min(regexp_extract(text, {_HDR}, 2), (line_no, archive_no)) AS severity,
         arg_min(regexp_extract(text, {_HDR}, 3), (line_no, archive_no)) AS state
  FROM lines WHERE regexp_matches(text, {_HDR}) GROUP BY 1, 2, 3)
SELECT m.server, CAST({_WEEK.replace('log_date', 'm.log_date')} AS TIMESTAMP) AS week_start,
       m.text AS message, coalesce(h.error, '') AS error, coalesce(h.severity, '') AS severity,
       coalesce(h.state, '') AS state, count(*) AS count
FROM lines m LEFT JOIN heads h
  ON m.server = h.server AND m.log_date = h.log_date AND m.process_info IS NOT DISTINCT FROM h.process_info
WHERE NOT regexp_matches(m.text, {_HDR})
GROUP BY 1, 2, 3, 4, 5, 6
"""

OS_EVENT_WEEKLY_STREAM_SQL = f"""
WITH rows AS (
  SELECT * FROM os_events
  WHERE log_name IN ('Application', 'System') AND level IN (1, 2)
    AND (lower(source) LIKE '%sql%' OR lower(source) LIKE '%failovercluster%')
  QUALIFY row_number() OVER (PARTITION BY host, log_name, record_id ORDER BY time_generated) = 1)
SELECT host, CAST({_WEEK.replace('log_date', 'time_generated')} AS TIMESTAMP) AS week_start,
       log_name AS log_type, source || ' - ' || coalesce(message, '') AS event_msg, count(*) AS event_count
FROM rows GROUP BY 1, 2, 3, 4
"""

BACKUP_LATEST_STREAM_SQL = """
SELECT server, database_name, CASE WHEN type = 'L' THEN 'L' ELSE 'D' END AS backup_class, type,
       backup_finish_date AS last_backup_time, is_copy_only, physical_device_name, media_set_id
FROM backup_sets WHERE type IN ('D', 'I', 'L')
QUALIFY row_number() OVER (PARTITION BY server, database_name, CASE WHEN type = 'L' THEN 'L' ELSE 'D' END
                           ORDER BY backup_finish_date DESC, media_set_id DESC, type DESC,
                                    is_copy_only DESC, physical_device_name DESC) = 1
"""
