"""SQL twins of the backup and account jobs (DuckDB dialect)."""

LAST_BACKUP_SQL = """
WITH dbs AS (
  SELECT server, name, recovery_model, lower(rtrim(name)) AS k FROM databases
  WHERE database_id <> 2 AND source_database_id IS NULL AND state <> 6),
b AS (
  SELECT server, lower(rtrim(database_name)) AS k,
         CASE WHEN type IN ('D', 'I') THEN 'D' WHEN type = 'L' THEN 'L' END AS cls,
         backup_finish_date, media_set_id, type, is_copy_only, physical_device_name
  FROM backup_sets),
latest AS (
  SELECT * FROM b WHERE cls IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY server, k, cls
                             ORDER BY backup_finish_date DESC, media_set_id DESC,
                                      type DESC, is_copy_only DESC, physical_device_name DESC) = 1)
SELECT d.server, d.name AS database_name, 'D' AS backup_class, l.type,
       coalesce(l.backup_finish_date, TIMESTAMP '1900-01-01 00:00:00') AS last_backup_time,
       CASE WHEN NOT l.is_copy_only THEN l.physical_device_name END AS physical_device_name
FROM dbs d LEFT JOIN latest l ON l.server = d.server AND l.k = d.k AND l.cls = 'D'
UNION ALL
SELECT d.server, d.name, 'L', l.type, l.backup_finish_date,
       CASE WHEN NOT l.is_copy_only THEN l.physical_device_name END
FROM dbs d JOIN latest l ON l.server = d.server AND l.k = d.k AND l.cls = 'L'
WHERE d.recovery_model <> 3
"""

MISSING_DEFAULT_DATABASE_SQL = """
SELECT p.server, p.name AS login_name, p.type_desc AS login_type,
       p.default_database_name AS default_database
FROM server_principals p
WHERE p.default_database_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM databases d
                  WHERE d.server = p.server AND lower(rtrim(d.name)) = lower(rtrim(p.default_database_name)))
"""
