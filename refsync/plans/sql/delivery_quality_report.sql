WITH dl AS (SELECT DISTINCT * FROM concordance_drops),
lines AS (SELECT delivery_file, count(*) AS lines FROM concordance_drops GROUP BY 1),
pf AS (
    SELECT delivery_file, count(*) AS distinct_lines,
           count(*) FILTER (WHERE meshblock IS NULL) AS null_meshblock,
           count(*) FILTER (WHERE length(meshblock) > 7) AS long_meshblock,
           count(*) FILTER (WHERE meshblock <> trim(meshblock, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS padded_meshblock,
           count(*) FILTER (WHERE length(meshblock) <= 6) AS short_meshblock,
           count(*) FILTER (WHERE ta_code IS NULL) AS null_ta_code
    FROM dl GROUP BY 1
),
cf AS (
    SELECT delivery_file, count(*) AS conflicting_meshblocks FROM (
        SELECT delivery_file, meshblock FROM dl WHERE meshblock IS NOT NULL GROUP BY ALL HAVING count(*) > 1) x GROUP BY 1
)
SELECT l.delivery_file, l.lines, pf.distinct_lines, l.lines - pf.distinct_lines AS repeated_lines, null_meshblock, long_meshblock,
       padded_meshblock, short_meshblock, null_ta_code, coalesce(conflicting_meshblocks, 0) AS conflicting_meshblocks
FROM lines l JOIN pf USING (delivery_file) LEFT JOIN cf USING (delivery_file)
