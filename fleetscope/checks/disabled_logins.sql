-- Logins that exist but are disabled.
SELECT server, name AS login_name, type_desc
FROM server_principals
WHERE is_disabled AND type IN ('S', 'U', 'G')
