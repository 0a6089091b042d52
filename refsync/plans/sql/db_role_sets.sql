WITH db_sets AS (
    SELECT u.usename AS user_name, u.passwd AS password, list_sort(list(DISTINCT r.rolname)) AS roles
    FROM db_members m JOIN db_users u ON m.member = u.usesysid JOIN db_roles r ON m.roleid = r.oid
    WHERE starts_with(r.rolname, 'addr') AND NOT starts_with(u.usename, 'addr')
    GROUP BY u.usesysid, u.usename, u.passwd
)
SELECT * FROM db_sets
