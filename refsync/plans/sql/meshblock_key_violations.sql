SELECT mb_code AS code, count(*) AS n, CASE WHEN mb_code IS NULL THEN 'null' ELSE 'repeated' END AS reason
FROM mb_drop GROUP BY mb_code HAVING mb_code IS NULL OR count(*) > 1
