SELECT mb_code AS code, ta_code,
       CASE WHEN regexp_matches(trim(land_area_sqkm, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(land_area_sqkm, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS land_area_sqkm,
       NULL::DATE AS valid_from, NULL::VARCHAR AS note
FROM mb_drop
