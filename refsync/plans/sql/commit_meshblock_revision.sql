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
mb_changes AS (
    SELECT coalesce(s.code, d.code) AS code,
           CASE WHEN d.code IS NULL THEN 'a' WHEN s.code IS NULL THEN 'd' ELSE 'u' END AS change
    FROM mb_prod d FULL OUTER JOIN staged_mb s ON d.code = s.code
    WHERE d.code IS NULL OR s.code IS NULL
       OR d.ta_code IS DISTINCT FROM s.ta_code OR d.land_area_sqkm IS DISTINCT FROM s.land_area_sqkm
       OR d.shape IS DISTINCT FROM s.shape
)
SELECT code, ta_code, land_area_sqkm, shape, 1::BIGINT AS rev_created,
       CASE WHEN code IN (SELECT code FROM mb_changes WHERE change IN ('u', 'd')) THEN 2::BIGINT END AS rev_expired
FROM mb_prod
UNION ALL
SELECT code, ta_code, land_area_sqkm, shape, 2::BIGINT, NULL::BIGINT FROM staged_mb WHERE code IN (SELECT code FROM mb_changes WHERE change IN ('a', 'u'))
