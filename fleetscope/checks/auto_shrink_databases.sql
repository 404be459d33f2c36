-- Databases with automatic shrinking or closing switched on.
SELECT server, name AS database_name, is_auto_shrink_on, is_auto_close_on
FROM databases
WHERE is_auto_shrink_on OR is_auto_close_on
