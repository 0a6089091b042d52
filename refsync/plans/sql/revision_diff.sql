WITH steps AS (SELECT 1003 AS p, 1006 AS r),
sides AS (
    SELECT meshblock,
           list_sort(list(DISTINCT (ta_code, region_code, ward_code, urban_code)) FILTER (rev_created <= p AND coalesce(rev_expired > p, true))) AS old,
           list_sort(list(DISTINCT (ta_code, region_code, ward_code, urban_code)) FILTER (rev_created <= r AND coalesce(rev_expired > r, true))) AS new
    FROM concordance_history, steps GROUP BY meshblock
)
SELECT meshblock, CASE WHEN old IS NULL THEN 'a' WHEN new IS NULL THEN 'd' ELSE 'u' END AS change
FROM sides WHERE old IS DISTINCT FROM new
