SELECT DISTINCT member, roleid,
       CASE WHEN u.usesysid IS NULL AND r.oid IS NULL THEN 'both' WHEN u.usesysid IS NULL THEN 'user' ELSE 'role' END AS missing
FROM db_members m LEFT JOIN (SELECT DISTINCT usesysid FROM db_users) u ON m.member = u.usesysid
LEFT JOIN (SELECT DISTINCT oid FROM db_roles) r ON m.roleid = r.oid
WHERE u.usesysid IS NULL OR r.oid IS NULL
