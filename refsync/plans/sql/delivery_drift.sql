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
seqd AS (SELECT file_name, drop_date, row_number() OVER (ORDER BY drop_date, path) AS seq FROM complete),
all_lines AS (
    SELECT DISTINCT s.seq, s.drop_date, c.meshblock, c.ta_code, c.ta_name, c.region_code, c.ward_code, c.urban_code
    FROM concordance_drops c JOIN seqd s ON c.delivery_file = s.file_name
),
staged_all AS (
    SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY seq, meshblock) AS n FROM all_lines) x
    WHERE meshblock IS NOT NULL AND length(meshblock) <= 7 AND n = 1
),
pairs AS (SELECT seq FROM seqd WHERE seq > 1),
ch AS (
    SELECT coalesce(b.seq, a.seq + 1) AS seq,
           CASE WHEN a.meshblock IS NULL THEN 'a' WHEN b.meshblock IS NULL THEN 'd' ELSE 'u' END AS change
    FROM (SELECT * FROM staged_all WHERE seq < (SELECT max(seq) FROM seqd)) a
    FULL OUTER JOIN (SELECT * FROM staged_all WHERE seq > 1) b ON b.seq = a.seq + 1 AND a.meshblock = b.meshblock
    WHERE a.meshblock IS NULL OR b.meshblock IS NULL OR a.ta_code IS DISTINCT FROM b.ta_code
       OR a.region_code IS DISTINCT FROM b.region_code OR a.ward_code IS DISTINCT FROM b.ward_code
       OR a.urban_code IS DISTINCT FROM b.urban_code
)
SELECT s.drop_date, ch.change, count(*) AS n FROM ch JOIN seqd s ON s.seq = ch.seq GROUP BY ALL
