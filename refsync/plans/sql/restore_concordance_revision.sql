WITH r AS (SELECT greatest(max(rev_created), max(coalesce(rev_expired, 0))) + 1 AS r FROM concordance_history),
wanted AS (
    SELECT * FROM concordance_history WHERE rev_created <= 1004 AND (rev_expired IS NULL OR rev_expired > 1004)
    QUALIFY row_number() OVER (PARTITION BY meshblock ORDER BY rev_created DESC) = 1
),
settled AS (
    SELECT h.meshblock FROM concordance_history h JOIN wanted w USING (meshblock)
    WHERE h.rev_expired IS NULL
    GROUP BY h.meshblock
    HAVING count(*) = 1 AND bool_and(h.ta_code IS NOT DISTINCT FROM w.ta_code AND h.region_code IS NOT DISTINCT FROM w.region_code
                                     AND h.ward_code IS NOT DISTINCT FROM w.ward_code AND h.urban_code IS NOT DISTINCT FROM w.urban_code)
)
SELECT meshblock, ta_code, region_code, ward_code, urban_code, rev_created,
       CASE WHEN rev_expired IS NULL AND meshblock NOT IN (SELECT meshblock FROM settled) THEN (SELECT r FROM r) ELSE rev_expired END AS rev_expired
FROM concordance_history
UNION ALL
SELECT meshblock, ta_code, region_code, ward_code, urban_code, (SELECT r FROM r), NULL
FROM wanted WHERE meshblock NOT IN (SELECT meshblock FROM settled)
