WITH h AS (SELECT *, coalesce(rev_expired, 9223372036854775807) AS e FROM concordance_history),
empties AS (SELECT meshblock, 'empty_interval' AS violation, count(*) AS row_count FROM h WHERE e <= rev_created GROUP BY meshblock),
nulls AS (SELECT meshblock, 'null_key' AS violation, count(*) AS row_count FROM h WHERE meshblock IS NULL GROUP BY meshblock),
live AS (SELECT *, row_number() OVER () AS rid FROM h WHERE e > rev_created),
ov AS (SELECT a.meshblock, count(DISTINCT a.rid) AS row_count FROM live a JOIN live b ON a.meshblock = b.meshblock AND a.rid <> b.rid
        AND a.rev_created < b.e AND b.rev_created < a.e GROUP BY a.meshblock)
SELECT * FROM empties UNION ALL SELECT * FROM nulls UNION ALL SELECT meshblock, 'overlap', row_count FROM ov
