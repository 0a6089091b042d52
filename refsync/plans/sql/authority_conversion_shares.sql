WITH then_in AS (SELECT DISTINCT meshblock, ta_code AS old_ta_code FROM concordance_history WHERE rev_created <= 1001 AND (rev_expired IS NULL OR rev_expired > 1001)),
now_in AS (SELECT DISTINCT meshblock, ta_code AS new_ta_code FROM concordance_history WHERE rev_created <= 1006 AND (rev_expired IS NULL OR rev_expired > 1006)),
pairs AS (
    SELECT old_ta_code, new_ta_code, count(*) AS meshblocks,
           sum(CASE WHEN isfinite(land_area_sqkm) AND land_area_sqkm >= 0 THEN land_area_sqkm ELSE 0 END) AS area
    FROM then_in JOIN now_in USING (meshblock) LEFT JOIN mb_prod ON code = meshblock
    GROUP BY old_ta_code, new_ta_code
)
SELECT *, area / nullif(sum(area) OVER (PARTITION BY old_ta_code), 0) AS share FROM pairs
