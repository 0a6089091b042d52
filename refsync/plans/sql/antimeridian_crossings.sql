WITH v AS (
    SELECT ogc_fid, mb_code, geom,
           list_max(flatten(flatten(list_transform(geom, lambda p: list_transform(p, lambda r: list_transform(r, lambda q: q.x)))))) AS max_x,
           list_min(flatten(flatten(list_transform(geom, lambda p: list_transform(p, lambda r: list_transform(r, lambda q: q.x)))))) AS min_x
    FROM mb_drop WHERE geom IS NOT NULL
)
SELECT ogc_fid, mb_code, min_x, max_x FROM v
WHERE list_bool_or(list_transform(flatten(geom), lambda r: coalesce(list_bool_or(list_transform(range(1, len(r)), lambda i: abs(r[i + 1].x - r[i].x) > 180)), FALSE)))
