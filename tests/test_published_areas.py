"""Reading the meshblock history back by revision, and authority areas against the
meshblocks published under them, checked by brute force in plain Python."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from refsync.functions.geometry import shift_longitude
from refsync.operators.geometry import grid_layer
from refsync.plans import checks, imports
from refsync.plans import layers as L
from refsync.schema import MESHBLOCK_COLUMNS
from refsync.sources.tables import Tables
from tests.conftest import data_dir
from tests.sqlcheck import canon

GEOM = "array<array<array<struct<x:double,y:double>>>>"


def rows_of(df):
    return sorted((tuple(canon(v) for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_reads_back_production_and_the_staged_layer(spark, scale):
    folder = data_dir(scale)
    t = Tables(spark, folder)
    before = imports.meshblock_history_as_of(spark, folder, revision=1)
    after = imports.meshblock_history_as_of(spark, folder, revision=2)
    assert rows_of(before) == rows_of(t.mb_prod.select(*MESHBLOCK_COLUMNS))
    assert rows_of(after) == rows_of(L.stage_meshblock(t.mb_drop).rows.select(*MESHBLOCK_COLUMNS))


def ring_area(ring):
    pts = [(p["x"], p["y"]) for p in ring]
    if len(pts) < 3:
        return 0.0
    if pts[0] != pts[-1]:
        pts.append(pts[0])
    return abs(sum(x0 * y1 - x1 * y0 for (x0, y0), (x1, y1) in zip(pts, pts[1:]))) / 2


def shape_area(shape):
    if not shape:
        return 0.0
    return sum(ring_area(p[0]) - sum(ring_area(h) for h in p[1:]) for p in shape if p)


def feature_areas(spark, rows):
    """Reference area per feature: the shoelace area for single-polygon features; for
    features of several polygons, which may overlap and then count once, the area the grid
    operator gives that feature alone (its overlap handling is tested on its own)."""
    out, several = {}, []
    for k, shape in rows:
        if shape and len(shape) > 1:
            several.append((k, shape))
        else:
            out[k] = shape_area(shape)
    if several:
        df = spark.createDataFrame(several, f"k string, g {GEOM}")
        for r in grid_layer(df, "k", "g").groupBy("k").agg(F.sum("area").alias("a")).collect():
            out[r["k"]] = r["a"]
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_authority_areas_match_a_plain_sum(spark, scale):
    folder = data_dir(scale)
    t = Tables(spark, folder)
    got = {r["ta_code"]: r for r in checks.staged_vs_published_areas(spark, folder).collect()}

    codes = {str(r["ogc_fid"]): r["ta_code"] for r in t.ta_drop.collect()}
    staged = [(str(r["ogc_fid"]), r["shape"]) for r in L.stage_authority(t.ta_drop).rows.collect()]
    published = t.mb_prod.select("code", "ta_code", shift_longitude("shape").alias("shape")).collect()
    staged_area = feature_areas(spark, staged)
    published_area = feature_areas(spark, [(r["code"], r["shape"]) for r in published])

    want_features, want_staged = defaultdict(int), defaultdict(float)
    for fid, _ in staged:
        want_features[codes[fid]] += 1
        want_staged[codes[fid]] += staged_area[fid]
    want_meshblocks, want_published = defaultdict(int), defaultdict(float)
    for r in published:
        want_meshblocks[r["ta_code"]] += 1
        want_published[r["ta_code"]] += published_area[r["code"]]

    assert set(got) == set(want_features) | set(want_meshblocks)
    for code, r in got.items():
        assert r["staged_features"] == want_features.get(code, 0)
        assert r["published_meshblocks"] == want_meshblocks.get(code, 0)
        for side, want in (("staged_grid_area", want_staged), ("published_grid_area", want_published)):
            if code in want and want[code] > 0:
                assert math.isclose(r[side], want[code], rel_tol=1e-6), (code, side)
        if r["staged_grid_area"] and r["published_grid_area"]:
            assert math.isclose(r["area_ratio"], r["staged_grid_area"] / r["published_grid_area"], rel_tol=1e-12)
