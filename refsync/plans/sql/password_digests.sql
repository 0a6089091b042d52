SELECT username, sha256(password) AS digest FROM login_users
WHERE password IS NOT NULL AND NOT regexp_full_match(password, '[0-9a-f]{64}')
