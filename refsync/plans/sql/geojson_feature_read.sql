SELECT ogc_fid, ta_code, ta_name, geom FROM ta_drop
