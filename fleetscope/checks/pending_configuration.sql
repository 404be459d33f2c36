-- Settings changed but not yet in effect (waiting for RECONFIGURE or a restart).
SELECT server, name, value AS configured, value_in_use AS running
FROM configurations
WHERE value <> value_in_use
