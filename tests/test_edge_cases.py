"""Edge cases of status, comparison, revisions, casts and gridding, on small tables built
here."""

import math

from refsync.operators.diff import diff_tables
from refsync.operators.geometry import grid_layer, union_area
from refsync.operators.history import as_of, commit_revision
from refsync.operators.mapping import cast_columns
from refsync.plans.layers import layer_status, unpublished_layer_status

SCHEMA = "k1 long, k2 string, a string, b string, x double"


def status(spark, dest_rows, staged_rows):
    dest = spark.createDataFrame(dest_rows, SCHEMA)
    staged = None if staged_rows is None else spark.createDataFrame(staged_rows, SCHEMA)
    r = layer_status("t", dest, staged).first()
    return r["status"], r["dest_rows"], r["staged_rows"]


def test_status_cases(spark):
    rows = [(1, "p", "v", None, 1.0), (2, "p", None, None, float("nan"))]
    assert status(spark, rows, None) == ("BLANK", 2, None)
    assert status(spark, rows, rows + rows) == ("COMPLETE", 2, 4)
    assert status(spark, rows, rows + [(3, "q", "v", "w", 0.0)]) == ("LOADED", 2, 3)
    assert status(spark, rows, rows[:1]) == ("LOADED", 2, 1)
    assert status(spark, rows, []) == ("LOADED", 2, 0)
    assert status(spark, [], []) == ("COMPLETE", 0, 0)
    empty = spark.createDataFrame([], SCHEMA)
    assert unpublished_layer_status("t", empty).first()["status"] == "COMPLETE"


def test_composite_keys_moved_values_and_nan(spark):
    dest = spark.createDataFrame([(1, "p", "v", None, float("nan")), (1, "q", "v", None, 2.0), (2, None, "v", None, 0.0)], SCHEMA)
    staged = spark.createDataFrame([(1, "p", "v", None, float("nan")), (1, "q", None, "v", 2.0), (2, None, "v", None, 0.0)], SCHEMA)
    got = {tuple(r) for r in diff_tables(dest, staged, ["k1", "k2"]).collect()}
    # NaN equals NaN; a value moved to the neighbouring column is a change; null keys never
    # match, so the keyless row is deleted and added.
    assert got == {(1, "q", "u"), (2, None, "a"), (2, None, "d")}


def test_key_deleted_then_added_again(spark):
    cols = ["k", "v"]
    history = spark.createDataFrame([], "k string, v string, rev_created long, rev_expired long")
    for rev, rows in enumerate([[("a", "1"), ("b", "1")], [("b", "1")], [("a", "1"), ("b", "1")], [("a", "1"), ("b", "1")]], 1):
        staged = spark.createDataFrame(rows, "k string, v string")
        history = commit_revision(history, staged, ["k"], cols, rev)
        history = spark.createDataFrame(history.collect(), "k string, v string, rev_created long, rev_expired long")
    got = sorted(tuple(r) for r in history.collect())
    assert got == [("a", "1", 1, 2), ("a", "1", 3, None), ("b", "1", 1, None)]
    assert sorted(tuple(r) for r in as_of(history, 2, cols).collect()) == [("b", "1")]


def test_safe_cast_gives_null(spark):
    df = spark.createDataFrame([("1.5",), ("n/a",), (None,)], "v string")
    assert [r["v"] for r in cast_columns(df, {"v": "double"}, safe=True).collect()] == [1.5, None, None]


def square(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


def test_grid_edges_on_lines_and_overlapping_polygons(spark):
    geom = "array<array<array<struct<x:double,y:double>>>>"
    aligned = square(0.1, 0.1, 0.15, 0.15)
    overlap = [[square(0.0, 0.0, 0.04, 0.04)], [square(0.02, 0.02, 0.06, 0.06)]]
    df = spark.createDataFrame([(1, [[aligned]]), (2, overlap)], f"id long, g {geom}")
    pieces = grid_layer(df, "id", "g", 0.05).collect()
    one = [p for p in pieces if p["id"] == 1]
    assert [(p["cell_x"], p["cell_y"]) for p in one] == [(2, 2)]
    assert math.isclose(one[0]["area"], 0.0025, rel_tol=1e-9)
    total = sum(p["area"] for p in pieces if p["id"] == 2)
    assert math.isclose(total, 0.04 * 0.04 * 2 - 0.02 * 0.02, rel_tol=1e-9)


def test_union_area_of_overlapping_polygons():
    import numpy as np

    def sq(x0, y0, x1, y1):
        return np.array([(x0, y0), (x1, y0), (x1, y1), (x0, y1)], float)

    assert math.isclose(union_area([[sq(0, 0, 2, 2)], [sq(1, 1, 3, 3)]]), 7.0)
    assert math.isclose(union_area([[sq(0, 0, 4, 4), sq(1, 1, 2, 2)], [sq(1.5, 1.5, 3, 3)]]), 15.25)
    tri = np.array([(0, 0), (2, 0), (0, 2)], float)
    assert math.isclose(union_area([[tri], [sq(0, 0, 1, 1)]]), 2.0)
