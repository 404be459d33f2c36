-- Databases that are not online.
SELECT server, name AS database_name, state_desc
FROM databases
WHERE state <> 0
