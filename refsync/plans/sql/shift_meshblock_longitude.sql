SELECT ogc_fid, list_transform(geom, lambda p: list_transform(p, lambda r: list_transform(r, lambda q: {'x': CASE WHEN q.x < 0 THEN q.x + 360 ELSE q.x END, 'y': q.y}))) AS geom
FROM mb_drop
