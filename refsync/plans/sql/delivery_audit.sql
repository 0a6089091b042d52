WITH per_path AS (
    SELECT path, regexp_extract(path, '([^/]*)$', 1) AS file_name, min(arrived_at) AS first_arrived, count(DISTINCT arrived_at) AS times_listed
    FROM drop_files GROUP BY path
),
dated AS (
    SELECT *, regexp_extract(file_name, '^Stats_Meshblock_concordance_([0-9]{8})\.zip$', 1) AS digits FROM per_path
),
typed AS (
    SELECT *,
        CASE WHEN regexp_matches(file_name, '^Stats_Meshblock_concordance_([0-9]{8})\.zip$')
              AND try_strptime(digits, '%Y%m%d') IS NOT NULL
              AND strftime(CAST(try_strptime(digits, '%Y%m%d') AS DATE), '%Y%m%d') = digits
             THEN CAST(try_strptime(digits, '%Y%m%d') AS DATE) END AS d
    FROM dated
),
kinds AS (
    SELECT *, CASE WHEN ends_with(file_name, '.done') THEN 'marker' WHEN d IS NOT NULL THEN 'delivery' ELSE 'rejected' END AS kind FROM typed
)
SELECT k.path, k.file_name, k.kind, CASE WHEN k.kind = 'delivery' THEN k.d END AS drop_date, k.first_arrived, k.times_listed,
       CASE WHEN k.kind = 'delivery' THEN EXISTS (SELECT 1 FROM drop_files f WHERE f.path = regexp_replace(k.path, '\.zip$', '.done')) END AS complete,
       CASE WHEN k.kind = 'delivery' THEN EXISTS (SELECT 1 FROM kinds o WHERE o.kind = 'delivery' AND o.d > k.d AND o.first_arrived < k.first_arrived) END AS late,
       k.times_listed > 1 AS replayed
FROM kinds k
