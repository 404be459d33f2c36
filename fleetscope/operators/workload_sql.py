"""SQL twins of the workload jobs (DuckDB dialect)."""

from fleetscope.functions import rules
from fleetscope.operators.sqltext import sql_list

WAIT_STATS_SQL = f"""
SELECT server, wait_type, wait_time_ms // 1000 AS wait_time
FROM waits
WHERE wait_type NOT IN ({sql_list(rules.BENIGN_WAIT_TYPES)}) AND wait_time_ms > 1000
QUALIFY row_number() OVER (PARTITION BY server ORDER BY wait_time_ms DESC, wait_type) <= 100
"""

TOP_QUERIES_SQL = """
WITH stats AS (
  SELECT * FROM query_stats
  QUALIFY row_number() OVER (PARTITION BY server, plan_handle, statement_start_offset,
                                          statement_end_offset ORDER BY sql_handle) = 1),
metrics AS (
  SELECT s.*, m.check_type, m.avg_metric FROM stats s,
  LATERAL (VALUES
    ('I/O', CASE WHEN execution_count <> 0 THEN (total_physical_reads + total_logical_writes) // execution_count END),
    ('Mem', CASE WHEN execution_count <> 0 THEN total_logical_reads // execution_count END),
    ('CPU', CASE WHEN execution_count <> 0 THEN total_worker_time // execution_count END)
  ) AS m(check_type, avg_metric)),
top AS (
  SELECT * FROM metrics
  QUALIFY row_number() OVER (PARTITION BY server, check_type
                             ORDER BY avg_metric DESC NULLS LAST, plan_handle, statement_start_offset) <= 10),
cut AS (
  SELECT t.*, x.text, d.name AS database_name,
         CASE WHEN t.statement_end_offset = -1
              THEN substring(x.text, t.statement_start_offset // 2 + 1)
              WHEN (t.statement_end_offset - t.statement_start_offset) // 2 + 1 <= 0 THEN ''
              ELSE substring(x.text, t.statement_start_offset // 2 + 1,
                             (t.statement_end_offset - t.statement_start_offset) // 2 + 1) END AS piece
  FROM top t
  LEFT JOIN sql_texts x ON x.server = t.server AND x.sql_handle = t.sql_handle
  LEFT JOIN databases d ON d.server = t.server AND d.database_id = x.database_id)
SELECT server, check_type, plan_handle, statement_start_offset, execution_count, avg_metric,
       last_execution_time,
       CASE WHEN execution_count <> 0 THEN (total_elapsed_time // 1000000) // execution_count END AS avg_duration,
       CASE WHEN text IS NULL THEN NULL WHEN piece = '' THEN text ELSE piece END AS query_text,
       database_name
FROM cut
"""
