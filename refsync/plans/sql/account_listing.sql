WITH login_parsed AS (
    SELECT username, password, roles AS raw,
           CASE WHEN roles IS NULL THEN NULL ELSE
             list_filter(['ADDR', 'BDYS', 'manager-gui', 'manager-script', 'manager-jmx', 'manager-status', 'admin-gui', 'admin-script'],
                         lambda r: list_contains(list_transform(string_split(roles, ','), lambda p: replace(p, '-', '_')), replace(r, '-', '_'))) END AS known,
           CASE WHEN roles IS NULL THEN NULL ELSE
             list_sort(list_distinct(list_filter(string_split(roles, ','), lambda p: p <> '' AND NOT list_contains(
               ['ADDR', 'BDYS', 'manager_gui', 'manager_script', 'manager_jmx', 'manager_status', 'admin_gui', 'admin_script'], replace(p, '-', '_'))))) END AS unknown
    FROM login_users
)
SELECT row_number() OVER (ORDER BY username COLLATE "C", array_to_string(known, ', ') COLLATE "C" NULLS FIRST) AS list_position,
       username, array_to_string(known, ', ') AS roles_text
FROM login_parsed
