WITH snapshot AS (
    SELECT href, fetched_at, p.version AS version, p.userId AS user_id, p.userName AS user_name, p.email AS email,
           p.requiresProgress AS requires_progress, p.organisation AS organisation, p.role AS role
    FROM (SELECT href, fetched_at, properties AS p FROM app_accounts
          QUALIFY row_number() OVER (PARTITION BY href ORDER BY fetched_at DESC) = 1) x
    WHERE p IS NOT NULL
),
before_snap AS (
    SELECT p.userId AS user_id, p.userName AS user_name, p.email AS email, p.organisation AS organisation, p.role AS role
    FROM (SELECT href, properties AS p FROM app_accounts WHERE fetched_at < TIMESTAMPTZ '2026-11-03 00:00:00+00'
          QUALIFY row_number() OVER (PARTITION BY href ORDER BY fetched_at DESC) = 1) x
    WHERE p IS NOT NULL AND p.userId IS NOT NULL
),
after_snap AS (SELECT user_id, user_name, email, organisation, role FROM snapshot WHERE user_id IS NOT NULL)
SELECT coalesce(a.user_id, b.user_id) AS user_id,
       CASE WHEN b.user_id IS NULL THEN 'added' WHEN a.user_id IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM before_snap b FULL OUTER JOIN after_snap a ON a.user_id = b.user_id
WHERE a.user_id IS NULL OR b.user_id IS NULL OR a.user_name IS DISTINCT FROM b.user_name OR a.email IS DISTINCT FROM b.email
   OR a.organisation IS DISTINCT FROM b.organisation OR a.role IS DISTINCT FROM b.role
