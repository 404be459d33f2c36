"""SQL twins of the landing jobs (DuckDB)."""

ERRORLOG_LOAD_SQL = """
SELECT DISTINCT server, archive_no, line_no, log_date, process_info, text, CAST(log_date AS DATE) AS log_day
FROM error_log WHERE log_date IS NOT NULL
"""


def fleet_table_load_sql(keys: dict[str, list[str]]) -> str:
    """Counts per table: read, quarantined (a NULL key), copies beyond the
    first among the rest, and distinct rows written."""
    parts = []
    for name, key in keys.items():
        bad = " OR ".join(f"{k} IS NULL" for k in key)
        parts.append(f"""
SELECT '{name}' AS table_name,
       (SELECT count(*) FROM {name}) AS rows_read,
       (SELECT count(*) FROM {name} WHERE {bad}) AS rows_quarantined,
       (SELECT count(*) FROM {name} WHERE NOT ({bad}))
         - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name} WHERE NOT ({bad}))) AS duplicates_dropped,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {name} WHERE NOT ({bad}))) AS rows_written""")
    return "\nUNION ALL".join(parts)
