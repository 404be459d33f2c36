"""SQL twins of the event, trace and configuration jobs (DuckDB dialect),
for the default report date 2027-01-02 00:00."""

OS_EVENT_SUMMARY_SQL = """
WITH rows AS (
  SELECT * FROM os_events
  WHERE log_name IN ('Application', 'System') AND level IN (1, 2)
    AND (lower(source) LIKE '%sql%' OR lower(source) LIKE '%failovercluster%')
    AND time_generated >= TIMESTAMP '2026-12-26 00:00:00'
    AND time_generated <= TIMESTAMP '2027-01-02 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY host, log_name, record_id ORDER BY time_generated) = 1)
SELECT host, log_name AS log_type, source || ' - ' || coalesce(message, '') AS event_msg,
       count(*) AS event_count
FROM rows GROUP BY 1, 2, 3
"""

OS_EVENT_SEARCH_SQL = """
SELECT host, log_name, record_id, entry_type, time_generated, source, message
FROM os_events
WHERE time_generated BETWEEN TIMESTAMP '2026-12-26 00:00:00' AND TIMESTAMP '2027-01-02 00:00:00'
  AND level IN (1, 2, 3) AND log_name IN ('System', 'Application')
  AND (lower(source) LIKE '%sql%' OR lower(source) LIKE '%failoverclustering%'
       OR lower(source) LIKE '%report server%')
QUALIFY row_number() OVER (PARTITION BY host, log_name, record_id ORDER BY time_generated) = 1
"""

TRACE_GROWTH_EVENTS_SQL = """
WITH enabled AS (
  SELECT DISTINCT server FROM configurations
  WHERE name = 'default trace enabled' AND value_in_use = 1),
week AS (
  SELECT * FROM trace_events
  WHERE start_time > TIMESTAMP '2026-12-26 00:00:00' AND start_time <= TIMESTAMP '2027-01-02 00:00:00'
    AND server IN (SELECT server FROM enabled))
SELECT server, start_time, end_time, database_name, event_class FROM week
WHERE event_class IN (18, 92, 93, 94, 95)
UNION ALL
SELECT e.server, (SELECT min(start_time) FROM week w WHERE w.server = e.server),
       TIMESTAMP '2027-01-02 00:00:00', NULL, 1
FROM enabled e
"""

SERVER_CONFIGURATION_SQL = """
SELECT server, name, value AS config_value, value_in_use AS run_value FROM configurations
"""
