WITH mb_classified AS (
    SELECT d.ogc_fid, d.mb_code AS code, d.ta_code,
           CASE WHEN regexp_matches(trim(d.land_area_sqkm, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                THEN CAST(trim(d.land_area_sqkm, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS land_area_sqkm,
           d.geom AS shape,
           CASE WHEN d.mb_code IS NULL THEN 'null_key'
                WHEN length(d.mb_code) > 7 THEN 'long_code'
                WHEN d.land_area_sqkm IS NOT NULL AND NOT regexp_matches(trim(d.land_area_sqkm, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN 'failed_cast'
                WHEN count(*) OVER (PARTITION BY d.mb_code) > 1 THEN 'repeated_key' END AS reason
    FROM mb_drop d
),
staged_mb AS (
    SELECT code, ta_code, land_area_sqkm, shape FROM mb_classified WHERE reason IS NULL
),
p AS (SELECT ta_code, count(*) AS prod_meshblocks, sum(land_area_sqkm) AS prod_area FROM mb_prod GROUP BY ta_code),
s AS (SELECT ta_code, count(*) AS staged_meshblocks, sum(land_area_sqkm) AS staged_area FROM staged_mb GROUP BY ta_code)
SELECT coalesce(p.ta_code, s.ta_code) AS ta_code, coalesce(prod_meshblocks, 0) AS prod_meshblocks, coalesce(staged_meshblocks, 0) AS staged_meshblocks,
       prod_area, staged_area
FROM p FULL OUTER JOIN s ON p.ta_code IS NOT DISTINCT FROM s.ta_code
