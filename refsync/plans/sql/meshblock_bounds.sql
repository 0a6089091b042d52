WITH s AS (
    SELECT ogc_fid, list_transform(geom, lambda p: list_transform(p, lambda r: list_transform(r, lambda q: {'x': CASE WHEN q.x < 0 THEN q.x + 360 ELSE q.x END, 'y': q.y}))) AS g
    FROM mb_drop
), v AS (SELECT ogc_fid, g, flatten(flatten(g)) AS pts FROM s)
SELECT ogc_fid, list_min(list_transform(pts, lambda q: q.x)) AS min_x, list_min(list_transform(pts, lambda q: q.y)) AS min_y,
       list_max(list_transform(pts, lambda q: q.x)) AS max_x, list_max(list_transform(pts, lambda q: q.y)) AS max_y,
       CAST(len(g) AS INT) AS n_polygons, CAST(len(flatten(g)) AS INT) AS n_rings, CAST(len(pts) AS INT) AS n_vertices
FROM v
