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
k AS (SELECT s.*, o.domain AS expected_domain FROM snapshot s JOIN orgs o ON o.org_key = regexp_replace(lower(s.organisation), '[-_ ]', '', 'g'))
SELECT user_id, user_name, email, expected_domain FROM k
WHERE email IS NOT NULL AND email <> '' AND len(string_split(email, '@')) = 2 AND lower(string_split(email, '@')[2]) <> expected_domain
