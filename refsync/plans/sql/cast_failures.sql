SELECT ogc_fid, mb_code, land_area_sqkm AS value FROM mb_drop
WHERE land_area_sqkm IS NOT NULL AND NOT regexp_matches(trim(land_area_sqkm, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
