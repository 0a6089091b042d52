SELECT meshblock, ta_code, region_code, ward_code, urban_code FROM concordance_history
WHERE rev_created <= 1004 AND (rev_expired IS NULL OR rev_expired > 1004)
