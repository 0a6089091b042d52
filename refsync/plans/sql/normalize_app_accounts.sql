WITH snapshot AS (
    SELECT href, fetched_at, p.version AS version, p.userId AS user_id, p.userName AS user_name, p.email AS email,
           p.requiresProgress AS requires_progress, p.organisation AS organisation, p.role AS role
    FROM (SELECT href, fetched_at, properties AS p FROM app_accounts
          QUALIFY row_number() OVER (PARTITION BY href ORDER BY fetched_at DESC) = 1) x
    WHERE p IS NOT NULL
),
orgs(org_key, display_name, domain) AS (
    VALUES ('landrecords', 'Land Records', 'landrecords.example'), ('geopartners', 'Geo Partners', 'geopartners.example'),
           ('firecrew', 'Fire Crew', 'firecrew.example'), ('censusoffice', 'Census Office', 'census.example')
),
k AS (SELECT s.*, o.display_name, o.domain FROM snapshot s LEFT JOIN orgs o ON o.org_key = regexp_replace(lower(s.organisation), '[-_ ]', '', 'g')),
good AS (SELECT * FROM k WHERE NOT (organisation IS NOT NULL AND display_name IS NULL)
           AND NOT (role IS NOT NULL AND role NOT IN ('Administrator', 'Publisher', 'Reviewer', 'Follower')))
SELECT coalesce(user_id, 0) AS user_id, coalesce(version, 0) AS version, user_name,
       CASE WHEN email IS NOT NULL AND email <> '' THEN email
            WHEN user_name IS NULL OR user_name = '' THEN ''
            ELSE user_name || '+CONS@' || coalesce(domain, 'landrecords.example') END AS email,
       coalesce(requires_progress, FALSE) AS requires_progress, coalesce(display_name, 'Land Records') AS organisation,
       coalesce(role, 'Follower') AS role
FROM good
