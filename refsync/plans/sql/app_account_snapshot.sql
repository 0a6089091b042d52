WITH snapshot AS (
    SELECT href, fetched_at, p.version AS version, p.userId AS user_id, p.userName AS user_name, p.email AS email,
           p.requiresProgress AS requires_progress, p.organisation AS organisation, p.role AS role
    FROM (SELECT href, fetched_at, properties AS p FROM app_accounts
          QUALIFY row_number() OVER (PARTITION BY href ORDER BY fetched_at DESC) = 1) x
    WHERE p IS NOT NULL
)
SELECT * FROM snapshot
