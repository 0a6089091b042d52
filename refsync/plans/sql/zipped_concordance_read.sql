SELECT delivery_file, meshblock, ta_code, ta_name, region_code, ward_code, urban_code FROM concordance_drops
