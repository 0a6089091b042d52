WITH deliveries AS (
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
g AS (SELECT DISTINCT mb_code AS meshblock FROM mb_drop WHERE mb_code IS NOT NULL),
c AS (SELECT DISTINCT meshblock FROM newest_lines WHERE meshblock IS NOT NULL)
SELECT meshblock, 'concordance' AS missing_from FROM (SELECT * FROM g EXCEPT SELECT * FROM c)
UNION ALL
SELECT meshblock, 'geometry' FROM (SELECT * FROM c EXCEPT SELECT * FROM g)
