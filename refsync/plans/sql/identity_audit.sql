WITH snapshot AS (
    SELECT href, fetched_at, p.version AS version, p.userId AS user_id, p.userName AS user_name, p.email AS email,
           p.requiresProgress AS requires_progress, p.organisation AS organisation, p.role AS role
    FROM (SELECT href, fetched_at, properties AS p FROM app_accounts
          QUALIFY row_number() OVER (PARTITION BY href ORDER BY fetched_at DESC) = 1) x
    WHERE p IS NOT NULL
),
n AS (
    SELECT username AS user_name, 1 AS s FROM login_users
    UNION ALL SELECT usename, 2 FROM db_users WHERE NOT starts_with(usename, 'addr')
    UNION ALL SELECT user_name, 3 FROM snapshot
)
SELECT user_name, bool_or(s = 1) AS in_login, bool_or(s = 2) AS in_db, bool_or(s = 3) AS in_app,
       CAST(bool_or(s = 1)::INT + bool_or(s = 2)::INT + bool_or(s = 3)::INT AS INT) AS stores
FROM n WHERE user_name IS NOT NULL AND user_name <> '' GROUP BY user_name
