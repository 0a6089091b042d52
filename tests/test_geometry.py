"""Geometry operators: longitude shift, defects, reprojection and gridding."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from refsync.functions.geometry import defect_flags, shift_longitude
from refsync.operators.geometry import NZTM, grid_layer, reproject

GEOM = "array<array<array<struct<x:double,y:double>>>>"


def square(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


def test_shift_is_idempotent_and_non_negative(spark):
    ring = [(179.9, -40.0), (-179.9, -40.0), (-179.9, -40.1), (179.9, -40.0)]
    df = spark.createDataFrame([(1, [[ring]]), (2, None)], f"id long, g {GEOM}")
    once = df.select("id", shift_longitude(F.col("g")).alias("g"))
    twice = once.select("id", shift_longitude(F.col("g")).alias("g"))
    assert once.collect() == twice.collect()
    xs = [v["x"] for r in once.collect() if r["g"] for p in r["g"] for ring in p for v in ring]
    assert min(xs) >= 0 and any(abs(x - 180.1) < 1e-9 for x in xs)


def test_defects(spark):
    open_ring = [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0)]
    flat = [(0.0, 0.0), (1.0, 1.0), (0.0, 0.0)]
    far = square(200.0, 0.0, 201.0, 1.0)
    rows = [(1, [[open_ring]]), (2, [[flat]]), (3, [[far]]), (4, None), (5, []), (6, [[square(0.0, 0.0, 1.0, 1.0)]])]
    df = spark.createDataFrame(rows, f"id long, g {GEOM}")
    flags = defect_flags(F.col("g"))
    got = {
        r["id"]: {k for k in flags if r[k]}
        for r in df.select("id", *[v.alias(k) for k, v in flags.items()]).collect()
    }
    assert got[1] == {"open_ring", "few_vertices"}
    assert got[2] == {"few_vertices", "zero_area"}
    assert got[3] == {"out_of_bounds"}
    assert got[4] == {"null"}
    assert got[5] == {"empty"}
    assert got[6] == set()


def test_reprojection_inverts_the_forward_projection(spark):
    lon = np.array([166.5, 173.0, 178.5, 179.99, 172.6])
    lat = np.array([-46.9, -41.3, -37.7, -35.0, -43.5])
    east, north = NZTM.forward(lon, lat)
    back_lon, back_lat = NZTM.inverse(east, north)
    assert np.allclose(back_lon, lon, atol=1e-9) and np.allclose(back_lat, lat, atol=1e-9)
    # The false origin lies on the central meridian at the equator.
    o_lon, o_lat = NZTM.inverse(np.array([1600000.0]), np.array([10000000.0]))
    assert abs(o_lon[0] - 173.0) < 1e-12 and abs(o_lat[0]) < 1e-12
    ring = [(float(e), float(n)) for e, n in zip(east, north)]
    df = spark.createDataFrame([(1, [[ring]]), (2, None)], f"id long, g {GEOM}")
    out = {r["id"]: r["g"] for r in reproject(df, "g", NZTM).collect()}
    assert out[2] is None
    got = [(v["x"], v["y"]) for v in out[1][0][0]]
    assert np.allclose(got, list(zip(lon, lat)), atol=1e-9)


def polygon_area(rings):
    def a(r):
        x = np.array([p[0] for p in r])
        y = np.array([p[1] for p in r])
        return abs(np.dot(x, np.roll(y, -1)) - np.dot(np.roll(x, -1), y)) / 2
    return a(rings[0]) - sum(a(h) for h in rings[1:])


@pytest.mark.parametrize("res", [0.05, 0.3])
def test_grid_pieces_conserve_area(spark, res):
    concave = [(0.01, 0.01), (0.52, 0.03), (0.27, 0.2), (0.5, 0.47), (0.02, 0.44), (0.01, 0.01)]
    hole = square(0.1, 0.1, 0.2, 0.2)
    rect = square(-0.12, 0.0, 0.13, 0.1)
    open_rect = square(1.0, 1.0, 1.1, 1.05)[:-1]
    rows = [(1, [[concave, hole]]), (2, [[rect]]), (3, [[open_rect]]), (4, None)]
    df = spark.createDataFrame(rows, f"id long, g {GEOM}")
    pieces = grid_layer(df, "id", "g", res).collect()
    totals = {}
    for p in pieces:
        totals[p["id"]] = totals.get(p["id"], 0.0) + p["area"]
        xs = [v["x"] for poly in p["shape"] for ring in poly for v in ring]
        ys = [v["y"] for poly in p["shape"] for ring in poly for v in ring]
        assert min(xs) >= p["cell_x"] * res - 1e-9 and max(xs) <= (p["cell_x"] + 1) * res + 1e-9
        assert min(ys) >= p["cell_y"] * res - 1e-9 and max(ys) <= (p["cell_y"] + 1) * res + 1e-9
    assert math.isclose(totals[1], polygon_area([concave, hole]), rel_tol=1e-9)
    assert math.isclose(totals[2], 0.25 * 0.1, rel_tol=1e-9)
    assert math.isclose(totals[3], 0.1 * 0.05, rel_tol=1e-9)
    assert 4 not in totals


def test_native_and_vectorised_inverse_projection_agree(spark):
    from tests.projection import tm_inverse

    from tests.conftest import data_dir

    ta = spark.read.parquet(f"{data_dir('sf0.001')}/ta_drop.parquet").select("ogc_fid", "geom")
    native = {r["ogc_fid"]: r["g"] for r in ta.select("ogc_fid", tm_inverse(F.col("geom"), NZTM).alias("g")).collect()}
    arrow = {r["ogc_fid"]: r["geom"] for r in reproject(ta, "geom", NZTM).collect()}
    assert set(native) == set(arrow)
    for fid, shape in native.items():
        if shape is None:
            assert arrow[fid] is None
            continue
        a = np.array([(v["x"], v["y"]) for p in shape for r in p for v in r])
        b = np.array([(v["x"], v["y"]) for p in arrow[fid] for r in p for v in r])
        assert np.abs(a - b).max() < 1e-11
