WITH revisions AS (SELECT DISTINCT rev_created AS r FROM concordance_history),
steps AS (SELECT r, p FROM (SELECT r, lag(r) OVER (ORDER BY r) AS p FROM revisions) WHERE p IS NOT NULL),
sides AS (
    SELECT r, p, meshblock,
           list_sort(list(DISTINCT (ta_code, region_code, ward_code, urban_code)) FILTER (rev_created <= p AND coalesce(rev_expired > p, true))) AS old,
           list_sort(list(DISTINCT (ta_code, region_code, ward_code, urban_code)) FILTER (rev_created <= r AND coalesce(rev_expired > r, true))) AS new
    FROM concordance_history, steps GROUP BY r, p, meshblock
),
changes AS (
    SELECT r, p, meshblock, CASE WHEN old IS NULL THEN 'a' WHEN new IS NULL THEN 'd' ELSE 'u' END AS change
    FROM sides WHERE old IS DISTINCT FROM new
)
SELECT c.r AS revision, h.ta_code, c.change, count(DISTINCT c.meshblock) AS n
FROM changes c JOIN concordance_history h ON h.meshblock = c.meshblock
 AND h.rev_created <= CASE change WHEN 'd' THEN c.p ELSE c.r END
 AND coalesce(h.rev_expired > CASE change WHEN 'd' THEN c.p ELSE c.r END, true)
GROUP BY c.r, h.ta_code, c.change
