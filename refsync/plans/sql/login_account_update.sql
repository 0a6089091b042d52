WITH login_parsed AS (
    SELECT username, password, roles AS raw,
           CASE WHEN roles IS NULL THEN NULL ELSE
             list_filter(['ADDR', 'BDYS', 'manager-gui', 'manager-script', 'manager-jmx', 'manager-status', 'admin-gui', 'admin-script'],
                         lambda r: list_contains(list_transform(string_split(roles, ','), lambda p: replace(p, '-', '_')), replace(r, '-', '_'))) END AS known,
           CASE WHEN roles IS NULL THEN NULL ELSE
             list_sort(list_distinct(list_filter(string_split(roles, ','), lambda p: p <> '' AND NOT list_contains(
               ['ADDR', 'BDYS', 'manager_gui', 'manager_script', 'manager_jmx', 'manager_status', 'admin_gui', 'admin_script'], replace(p, '-', '_'))))) END AS unknown
    FROM login_users
),
start AS (SELECT username AS user_name, max(password) AS password,
                 list_filter(['ADDR', 'BDYS', 'manager-gui', 'manager-script', 'manager-jmx', 'manager-status', 'admin-gui', 'admin-script'],
                             lambda r: list_contains(flatten(list(coalesce(known, []))), r)) AS roles
          FROM login_parsed GROUP BY username),
starts AS (SELECT 'login' AS store, user_name FROM start),
ev AS (
    SELECT e.*,
           (e.action = 'save' AND e.user_name IS NOT NULL AND e.user_name <> ''
            AND CASE WHEN e.store = 'app' THEN e.role IS NOT NULL ELSE e.roles IS NOT NULL END) AS valid_save,
           (e.store = 'login' AND e.password IS NULL) AS no_pw
    FROM account_edits e WHERE e.store = 'login'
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
pw AS (SELECT user_name, arg_max(password, (requested_at, edit_id)) AS new_pw FROM classified
       WHERE outcome IN ('add', 'edit') AND password IS NOT NULL GROUP BY user_name),
fin AS (
    SELECT coalesce(s.user_name, l.user_name) AS username,
           CASE WHEN pw.new_pw IS NOT NULL THEN sha256(pw.new_pw) ELSE s.password END AS password,
           CASE WHEN l.outcome IN ('add', 'edit') THEN
                list_filter(['ADDR', 'BDYS', 'manager-gui', 'manager-script', 'manager-jmx', 'manager-status', 'admin-gui', 'admin-script'],
                            lambda r: list_contains(list_transform(string_split(l.roles, ','), lambda p: replace(p, '-', '_')), replace(r, '-', '_')))
                ELSE s.roles END AS roles,
           CASE WHEN l.outcome IS NULL THEN s.user_name IS NOT NULL ELSE l.outcome IN ('add', 'edit') END AS ex
    FROM start s FULL OUTER JOIN last_ev l ON s.user_name = l.user_name LEFT JOIN pw ON pw.user_name = coalesce(s.user_name, l.user_name)
)
SELECT username, password, array_to_string(coalesce(roles, []), ',') AS roles FROM fin WHERE ex
