"""Small deliveries with results written by hand: quarantine reasons, odd polygons on the
grid, user files with other elements, and deleted shapefile records."""

import math
import os
import struct
import tempfile

import numpy as np
from pyspark.sql import functions as F

from refsync.operators.geometry import column_strips, grid_layer
from refsync.plans.layers import stage_meshblock
from refsync.sources.shapefiles import read_shapefiles

GEOM = "array<array<array<struct<x:double,y:double>>>>"


def box(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1)]


def test_meshblock_rows_are_staged_or_set_aside_with_the_first_reason(spark):
    rows = [(1, "0000001", "001", "1.5"), (2, None, "001", "x"), (3, None, "001", "1"), (4, "00000004", "001", "1"),
            (5, "0000005", "001", "0.5 "), (6, "0000006", "001", "1"), (7, "0000006", "002", "x"), (8, "0000008", None, None)]
    drop = spark.createDataFrame([(*r, None) for r in rows], f"ogc_fid long, mb_code string, ta_code string, land_area_sqkm string, geom {GEOM}")
    staged = stage_meshblock(drop)
    assert sorted((r["code"], r["ta_code"], r["land_area_sqkm"] and float(r["land_area_sqkm"])) for r in staged.rows.collect()) == [
        ("0000001", "001", 1.5), ("0000008", None, None)]
    assert sorted((r["row_id"], r["reason"]) for r in staged.quarantine.collect()) == [
        (2, "null_key"), (3, "null_key"), (4, "long_code"), (5, "failed_cast"), (6, "repeated_key"), (7, "failed_cast")]


def test_grid_areas_of_overlapping_protruding_and_crossing_rings(spark):
    outer = box(0.0, 0.0, 4.0, 4.0)
    shapes = {
        1: ([[outer, box(1.0, 1.0, 3.0, 2.0), box(2.0, 1.0, 3.0, 3.0)]], 16 - 3),  # holes that overlap
        2: ([[outer, box(3.0, 3.0, 6.0, 6.0)]], 16 - 1),  # a hole that reaches out
        3: ([[outer, box(8.0, 8.0, 9.0, 9.0)]], 16),  # a hole outside
        4: ([[[(0.0, 0.0), (4.0, 4.0), (4.0, 0.0), (0.0, 4.0)]]], 8),  # a ring that crosses itself
        5: ([[outer, outer]], 0),  # a hole as large as its polygon
    }
    df = spark.createDataFrame([(k, g) for k, (g, _) in shapes.items()], f"id long, g {GEOM}")
    for res in (10.0, 1.5):
        got = {r["id"]: r["a"] for r in grid_layer(df, "id", "g", res).groupBy("id").agg(F.sum("area").alias("a")).collect()}
        assert all(math.isclose(got.get(k, 0.0), area, abs_tol=1e-9) for k, (_, area) in shapes.items()), (res, got)


def test_wide_feature_is_cut_into_every_column():
    x = np.linspace(0.0, 100.0, 20001)
    ring = np.vstack([np.column_stack([x, np.sin(x)]), np.column_stack([x[::-1], np.sin(x[::-1]) + 3])])
    strips = list(column_strips([[ring]], 0, 1999, 0.05))
    assert [i for i, _ in strips] == list(range(2000))
    assert sum(len(r) for _, strip in strips for rings in strip for r in rings) < 3 * len(ring)


def test_deleted_shapefile_records_go_with_their_shapes(spark):
    folder = tempfile.mkdtemp(prefix="refsync-test-")
    ring = np.array([(0, 0), (0, 1), (1, 1), (0, 0)], "<f8")
    shapes = [struct.pack("<i4d3i", 5, 0, 0, 1, 1, 1, 4, 0) + (ring + k).tobytes() for k in range(3)]
    body = b"".join(struct.pack(">2i", k + 1, len(s) // 2) + s for k, s in enumerate(shapes))
    with open(os.path.join(folder, "ta.shp"), "wb") as fh:
        fh.write(struct.pack(">7i", 9994, 0, 0, 0, 0, 0, (100 + len(body)) // 2) + bytes(72) + body)
    fields = b"".join(n.ljust(11, b"\0") + t + bytes(4) + bytes([w]) + bytes(15) for n, t, w in [(b"ogc_fid", b"N", 4), (b"ta_name", b"C", 6)])
    records = b"    1 One  " + b"*   2Two   " + b"    3      "
    with open(os.path.join(folder, "ta.dbf"), "wb") as fh:
        fh.write(struct.pack("<4BIHH20x", 3, 126, 1, 1, 3, 32 + len(fields) + 1, 11) + fields + b"\r" + records)
    got = sorted((r["ogc_fid"], r["ta_name"], r["geom"][0][0][0]["x"]) for r in read_shapefiles(spark, folder).collect())
    assert got == [(1, " One", 0.0), (3, None, 2.0)]
