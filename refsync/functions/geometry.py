"""Geometry column expressions over ``array<array<array<struct<x,y>>>>`` (features of
polygons of rings of vertices). All run as native higher-order functions, row by row,
without leaving the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_vertices(geom: Column, fn) -> Column:
    """Apply ``fn(vertex) -> vertex`` to every vertex, keeping nesting and order."""
    return F.transform(geom, lambda poly: F.transform(poly, lambda ring: F.transform(ring, fn)))


def shift_longitude(geom: Column) -> Column:
    """Add 360 to every negative longitude so features that cross the antimeridian stay whole."""
    return map_vertices(
        geom,
        lambda v: F.struct(F.when(v["x"] < 0, v["x"] + F.lit(360.0)).otherwise(v["x"]).alias("x"), v["y"].alias("y")),
    )


def vertices(geom: Column) -> Column:
    """All vertices of a feature as one array."""
    return F.flatten(F.flatten(geom))


def bounds(geom: Column) -> dict[str, Column]:
    """Smallest and largest x and y over all vertices; null when there are none."""
    pts = vertices(geom)
    xs = F.transform(pts, lambda v: v["x"])
    ys = F.transform(pts, lambda v: v["y"])
    return {"min_x": F.array_min(xs), "min_y": F.array_min(ys), "max_x": F.array_max(xs), "max_y": F.array_max(ys)}


def counts(geom: Column) -> dict[str, Column]:
    """Polygon, ring and vertex counts as stored (a closing vertex counts)."""
    return {
        "n_polygons": F.size(geom),
        "n_rings": F.size(F.flatten(geom)),
        "n_vertices": F.size(vertices(geom)),
    }


def rings(geom: Column) -> Column:
    return F.flatten(geom)


def crosses_antimeridian(geom: Column, jump: float = 180.0) -> Column:
    """True when some ring has two neighbouring vertices whose x values differ by more than
    ``jump``; null geometries never cross."""
    return F.coalesce(
        F.exists(
            rings(geom),
            lambda ring: F.when(
                F.size(ring) > 1,
                F.exists(
                    F.sequence(F.lit(1), F.size(ring) - 1),
                    lambda i: F.abs(ring[i]["x"] - ring[i - 1]["x"]) > jump,
                ),
            ).otherwise(F.lit(False)),
        ),
        F.lit(False),
    )


def ring_signed_area2(ring: Column) -> Column:
    """Twice the signed shoelace area of a ring over its listed vertices (wrapping last to first)."""
    n = F.size(ring)
    return F.when(n == 0, F.lit(0.0)).otherwise(F.aggregate(
        F.sequence(F.lit(0), n - 1),
        F.lit(0.0),
        lambda acc, i: acc
        + ring[i]["x"] * ring[F.pmod(i + 1, n)]["y"]
        - ring[F.pmod(i + 1, n)]["x"] * ring[i]["y"],
    ))


def ring_is_open(ring: Column) -> Column:
    first, last = ring[0], ring[F.size(ring) - 1]
    return (first["x"] != last["x"]) | (first["y"] != last["y"])


def defect_flags(geom: Column) -> dict[str, Column]:
    """One boolean per validity rule; all false for a null geometry except ``null``."""
    rs = rings(geom)
    pts = vertices(geom)
    is_empty = (
        (F.size(geom) == 0)
        | F.exists(geom, lambda poly: F.size(poly) == 0)
        | F.exists(rs, lambda ring: F.size(ring) == 0)
    )
    bad_coord = F.exists(
        pts,
        lambda v: F.isnan(v["x"]) | F.isnan(v["y"]) | (v["x"] < -180) | (v["x"] > 180) | (v["y"] < -90) | (v["y"] > 90),
    )
    flags = {
        "null": geom.isNull(),
        "empty": is_empty,
        "open_ring": F.exists(rs, lambda ring: F.when(F.size(ring) > 0, ring_is_open(ring)).otherwise(F.lit(False))),
        "few_vertices": F.exists(rs, lambda ring: F.size(ring) < 4),
        "zero_area": F.exists(rs, lambda ring: F.when(F.size(ring) >= 3, ring_signed_area2(ring) == 0).otherwise(F.lit(False))),
        "out_of_bounds": bad_coord,
    }
    return {k: (F.coalesce(v, F.lit(False)) if k != "null" else v) for k, v in flags.items()}
