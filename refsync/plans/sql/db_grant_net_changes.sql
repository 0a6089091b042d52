WITH db_sets AS (
    SELECT u.usename AS user_name, u.passwd AS password, list_sort(list(DISTINCT r.rolname)) AS roles
    FROM db_members m JOIN db_users u ON m.member = u.usesysid JOIN db_roles r ON m.roleid = r.oid
    WHERE starts_with(r.rolname, 'addr') AND NOT starts_with(u.usename, 'addr')
    GROUP BY u.usesysid, u.usename, u.passwd
),
starts AS (SELECT 'db' AS store, usename AS user_name FROM db_users),
ev AS (
    SELECT e.*,
           (e.action = 'save' AND e.user_name IS NOT NULL AND e.user_name <> ''
            AND CASE WHEN e.store = 'app' THEN e.role IS NOT NULL ELSE e.roles IS NOT NULL END) AS valid_save,
           (e.store = 'login' AND e.password IS NULL) AS no_pw
    FROM account_edits e WHERE e.store = 'db'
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
last_ev AS (SELECT user_name, arg_max(outcome, (requested_at, edit_id)) AS outcome, arg_max(roles, (requested_at, edit_id)) AS roles
            FROM classified WHERE outcome <> 'ignored' GROUP BY user_name),
start AS (SELECT u.usename AS user_name, coalesce(s.roles, []) AS roles FROM db_users u LEFT JOIN db_sets s ON s.user_name = u.usename),
fin AS (
    SELECT coalesce(s.user_name, l.user_name) AS user_name,
           CASE WHEN l.outcome IS NULL THEN s.roles WHEN l.outcome IN ('add', 'edit')
                THEN list_sort(list_distinct(list_filter(string_split(l.roles, ','), lambda p: p IN ('addr_admin', 'addr_user', 'addr_reader')))) END AS roles,
           CASE WHEN l.outcome IS NULL THEN s.user_name IS NOT NULL ELSE l.outcome IN ('add', 'edit') END AS ex
    FROM start s FULL OUTER JOIN last_ev l ON s.user_name = l.user_name
),
after AS (SELECT user_name, roles FROM fin WHERE ex AND NOT starts_with(user_name, 'addr') AND len(roles) > 0),
bef AS (SELECT user_name, roles FROM db_sets),
j AS (SELECT coalesce(a.user_name, b.user_name) AS user_name, coalesce(b.roles, []) AS br, coalesce(a.roles, []) AS ar
      FROM bef b FULL OUTER JOIN after a ON a.user_name = b.user_name)
SELECT user_name, unnest(list_filter(ar, lambda r: NOT list_contains(br, r))) AS role, 'grant' AS action FROM j
UNION ALL
SELECT user_name, unnest(list_filter(br, lambda r: NOT list_contains(ar, r))), 'revoke' FROM j
