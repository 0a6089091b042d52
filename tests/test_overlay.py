"""Shared and moved areas against a count of unit squares: all rings run along whole numbers,
so every unit square lies wholly inside or outside, whatever the rings do."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from refsync.operators.location import features_at

GEOM = "array<array<array<struct<x:double,y:double>>>>"
SIDE = 12


def ring(pick):
    """A closed walk along grid lines that may cross itself, sometimes left open."""
    xs, ys = ([pick.randint(0, SIDE) for _ in range(pick.randint(2, 4))] for _ in "xy")
    n = min(len(xs), len(ys))
    path = [p for i in range(n) for p in ((xs[i], ys[i]), (xs[(i + 1) % n], ys[i]))]
    return path + path[:1] if pick.random() < 0.5 else path


def feature(pick):
    return [[ring(pick) for _ in range(pick.randint(1, 3))] for _ in range(pick.randint(1, 3))]


def in_ring(path, x, y):
    """Even-odd rule: vertical edges to the right of the point."""
    return sum(a[0] == b[0] > x and min(a[1], b[1]) < y < max(a[1], b[1]) for a, b in zip(path, path[1:] + path[:1])) % 2 == 1


def squares(shape):
    inside = lambda x, y: any(in_ring(p[0], x, y) and not any(in_ring(h, x, y) for h in p[1:]) for p in shape)
    return {(i, j) for i, j in itertools.product(range(SIDE), repeat=2) if inside(i + 0.5, j + 0.5)}


def arrays(shape):
    return [[np.array(r, float) for r in polygon] for polygon in shape]


def points(shape):
    return [[[(float(x), float(y)) for x, y in r] for r in p] for p in shape]


BAD = [[[(0.0, 0.0), (9.0, 0.0), (math.nan, 9.0)]]]


def coverage_of(boundary, parts):
    """Numbers of unit squares, in the order of the columns of ``coverage``."""
    times = Counter(square for part in parts for square in part)
    return [len(boundary), len(times), sum(n > 1 for n in times.values()), len(boundary - set(times)), len(set(times) - boundary)]


def test_points_find_the_features_that_hold_them(spark):
    pick = random.Random(9)
    layer = [(f"t{i % 5}", feature(pick)) for i in range(9)]
    covered = {k: set().union(*(squares(s) for name, s in layer if name == k)) for k, _ in layer}
    # Cells of side 0.5 and 2.5 put many of the points on the side or corner of a cell.
    places = [(i, j) for i, j in itertools.product(range(-1, SIDE + 1), repeat=2)]
    rows = [(i, j, i + 0.5, j + 0.5) for i, j in places] + [(99, 0, math.nan, 1.0), (99, 1, 1.0, math.inf), (99, 2, None, 1.0)]
    at = spark.createDataFrame(rows, "i int, j int, x double, y double")
    shapes = spark.createDataFrame([(k, points(s)) for k, s in layer] + [("t0", None), ("t9", BAD)], f"ta string, shape {GEOM}")
    for resolution in (0.5, 2.5):
        got = {(r["i"], r["j"]): r["found"] for r in features_at(at, shapes, "ta", "found", resolution).collect()}
        assert got == {(i, j): sorted(k for k, c in covered.items() if (i, j) in c) for i, j, *_ in rows}
    assert {tuple(r["found"]) for r in features_at(at, shapes.limit(0), "ta", "found", 1.0).collect()} == {()}
