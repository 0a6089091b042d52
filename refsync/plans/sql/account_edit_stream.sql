WITH snapshot AS (
    SELECT href, fetched_at, p.version AS version, p.userId AS user_id, p.userName AS user_name, p.email AS email,
           p.requiresProgress AS requires_progress, p.organisation AS organisation, p.role AS role
    FROM (SELECT href, fetched_at, properties AS p FROM app_accounts
          QUALIFY row_number() OVER (PARTITION BY href ORDER BY fetched_at DESC) = 1) x
    WHERE p IS NOT NULL
),
starts AS (SELECT DISTINCT 'login' AS store, username AS user_name FROM login_users UNION SELECT 'db', usename FROM db_users UNION SELECT 'app', user_name FROM snapshot),
ev AS (
    SELECT e.*,
           (e.action = 'save' AND e.user_name IS NOT NULL AND e.user_name <> ''
            AND CASE WHEN e.store = 'app' THEN e.role IS NOT NULL ELSE e.roles IS NOT NULL END) AS valid_save,
           (e.store = 'login' AND e.password IS NULL) AS no_pw
    FROM account_edits e WHERE TRUE
),
ev2 AS (
    SELECT *, CASE WHEN valid_save AND NOT no_pw THEN TRUE WHEN action = 'delete' THEN FALSE END AS effect FROM ev
),
ev3 AS (
    SELECT ev2.*,
           coalesce(last_value(effect IGNORE NULLS) OVER (PARTITION BY ev2.store, ev2.user_name ORDER BY requested_at, edit_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                    EXISTS (SELECT 1 FROM starts s WHERE s.store = ev2.store AND s.user_name = ev2.user_name)) AS ex
    FROM ev2
),
classified AS (
    SELECT *, CASE WHEN valid_save AND ex THEN 'edit' WHEN valid_save AND NOT no_pw THEN 'add'
                   WHEN action = 'delete' AND ex THEN 'delete' ELSE 'ignored' END AS outcome
    FROM ev3
),
last_ev AS (SELECT store, user_name, arg_max(outcome, (requested_at, edit_id)) AS outcome FROM classified WHERE outcome <> 'ignored' GROUP BY ALL),
st AS (SELECT DISTINCT store, user_name FROM starts WHERE user_name IS NOT NULL)
SELECT coalesce(s.store, l.store) AS store, coalesce(s.user_name, l.user_name) AS user_name
FROM st s FULL OUTER JOIN last_ev l ON s.store = l.store AND s.user_name = l.user_name
WHERE CASE WHEN l.outcome IS NULL THEN s.user_name IS NOT NULL ELSE l.outcome IN ('add', 'edit') END
