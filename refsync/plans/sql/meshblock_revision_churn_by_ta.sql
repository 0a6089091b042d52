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
)
SELECT s.ta_code, count(*) AS changed,
       count(*) FILTER (s.shape IS DISTINCT FROM d.shape) AS shape_changed,
       count(*) FILTER (s.land_area_sqkm IS DISTINCT FROM d.land_area_sqkm) AS area_changed
FROM mb_prod d JOIN staged_mb s ON d.code = s.code
WHERE s.shape IS DISTINCT FROM d.shape OR s.land_area_sqkm IS DISTINCT FROM d.land_area_sqkm
GROUP BY s.ta_code
