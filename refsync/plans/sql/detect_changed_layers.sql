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
deliveries AS (
    SELECT path, file_name, CAST(try_strptime(digits, '%Y%m%d') AS DATE) AS drop_date
    FROM (
        SELECT DISTINCT path, regexp_extract(path, '([^/]*)$', 1) AS file_name,
               regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^Stats_Meshblock_concordance_([0-9]{8})\.zip$', 1) AS digits
        FROM drop_files
    ) n
    WHERE regexp_matches(file_name, '^Stats_Meshblock_concordance_([0-9]{8})\.zip$')
      AND try_strptime(digits, '%Y%m%d') IS NOT NULL
      AND strftime(CAST(try_strptime(digits, '%Y%m%d') AS DATE), '%Y%m%d') = digits
),
complete AS (
    SELECT d.* FROM deliveries d
    WHERE EXISTS (SELECT 1 FROM drop_files f WHERE f.path = regexp_replace(d.path, '\.zip$', '.done'))
),
newest AS (
    SELECT * FROM complete ORDER BY drop_date DESC, path DESC LIMIT 1
),
newest_lines AS (
    SELECT DISTINCT c.delivery_file, n.drop_date, c.meshblock, c.ta_code, c.ta_name, c.region_code, c.ward_code, c.urban_code
    FROM concordance_drops c JOIN newest n ON c.delivery_file = n.file_name
),
staged_conc AS (
    SELECT meshblock, ta_code, ta_name, region_code, ward_code, urban_code, drop_date AS delivery_date
    FROM (SELECT *, count(*) OVER (PARTITION BY meshblock) AS n FROM newest_lines) x
    WHERE meshblock IS NOT NULL AND length(meshblock) <= 7 AND n = 1
),
published AS (
    SELECT meshblock, ta_code, region_code, ward_code, urban_code FROM concordance_history WHERE rev_expired IS NULL
),
s AS (SELECT meshblock, ta_code, region_code, ward_code, urban_code FROM staged_conc),
p AS (SELECT code, ta_code, land_area_sqkm, shape FROM mb_prod)
SELECT 'meshblock' AS layer, (EXISTS (SELECT * FROM p EXCEPT SELECT * FROM staged_mb) OR EXISTS (SELECT * FROM staged_mb EXCEPT SELECT * FROM p)) AS changed
UNION ALL
SELECT 'concordance', (EXISTS (SELECT * FROM published EXCEPT SELECT * FROM s) OR EXISTS (SELECT * FROM s EXCEPT SELECT * FROM published))
