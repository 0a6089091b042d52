WITH orgs(org_key, display_name, domain) AS (
    VALUES ('landrecords', 'Land Records', 'landrecords.example'), ('geopartners', 'Geo Partners', 'geopartners.example'),
           ('firecrew', 'Fire Crew', 'firecrew.example'), ('censusoffice', 'Census Office', 'census.example')
),
v AS (SELECT DISTINCT properties.organisation AS organisation FROM app_accounts WHERE properties.organisation IS NOT NULL)
SELECT v.organisation, regexp_replace(lower(v.organisation), '[-_ ]', '', 'g') AS org_key, o.display_name, o.domain
FROM v LEFT JOIN orgs o ON o.org_key = regexp_replace(lower(v.organisation), '[-_ ]', '', 'g')
