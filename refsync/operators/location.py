"""Which features of a polygon layer points lie in, for many points and a layer of any size.

The layer is cut to a grid and its pieces are gathered by cell. A point then meets one row, that of
its own cell, and is tested against the few edges there. Points are shuffled once at most; where a
cell holds a large share of them, adaptive execution splits that cell's points over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refsync.operators.overlay import gridded

# Points this close to the side of a cell are tested from this far inside it, in degrees.
INSET = 1e-9


def _edges(ring: Column) -> Column:
    """The edges of a ring that are not level: lower and upper y, x at the lower end, and slope."""
    following = F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1))
    ends = F.filter(F.arrays_zip(ring.alias("a"), following.alias("b")), lambda e: e["a"]["y"] != e["b"]["y"])

    def edge(e: Column) -> Column:
        a, b = e["a"], e["b"]
        return F.struct(F.least(a["y"], b["y"]).alias("low"), F.greatest(a["y"], b["y"]).alias("high"),
                        F.when(a["y"] < b["y"], a["x"]).otherwise(b["x"]).alias("x"), ((b["x"] - a["x"]) / (b["y"] - a["y"])).alias("slope"))

    return F.transform(ends, edge)


def _inside(edges: Column, x: Column, y: Column) -> Column:
    """Even-odd rule: an odd number of edges lie to the right of the point."""
    right = F.filter(edges, lambda e: (e["low"] <= y) & (y < e["high"]) & (x < e["x"] + (y - e["low"]) * e["slope"]))
    return F.size(right) % 2 == 1


def features_at(points: DataFrame, layer: DataFrame, key: str, found: str, resolution: float) -> DataFrame:
    """``points`` with the array ``found``: the distinct ``key`` values, in ascending order, of all
    features of ``layer`` (``key, shape``) that hold the point (``x, y``).

    The array is empty where there is none and where a coordinate is null or not finite. Features
    may share a key and count as one then. A point on a boundary may count as on either side.
    """
    pieces = gridded(layer, key, "shape", resolution)
    polygons = F.transform("shape", lambda polygon: F.transform(polygon, _edges))
    cells = pieces.select("cell_x", "cell_y", F.struct(F.col(key).alias("key"), polygons.alias("polygons")).alias("piece")).groupBy(
        "cell_x", "cell_y").agg(F.collect_list("piece").alias("_pieces"))

    placed = (F.abs("x") < float("inf")) & (F.abs("y") < float("inf"))  # a NaN is above infinity
    cell = lambda c: F.when(placed, F.floor(F.col(c) / resolution))
    within = lambda c: F.greatest(F.least(F.col(c), (F.col(f"cell_{c}") + 1) * resolution - INSET), F.col(f"cell_{c}") * resolution + INSET)
    located = points.withColumns({"cell_x": cell("x"), "cell_y": cell("y")}).join(cells, ["cell_x", "cell_y"], "left")

    x, y = F.col("_at.x"), F.col("_at.y")
    holds = lambda polygon: _inside(polygon[0], x, y) & ~F.exists(F.slice(polygon, 2, F.size(polygon)), lambda hole: _inside(hole, x, y))
    holding = F.filter("_pieces", lambda piece: F.exists(piece["polygons"], holds))
    keys = F.array_sort(F.array_distinct(F.transform(holding, lambda piece: piece["key"])))
    none = F.array().cast(f"array<{layer.schema[key].dataType.simpleString()}>")
    return located.withColumn("_at", F.struct(within("x").alias("x"), within("y").alias("y"))).select(*points.columns, F.coalesce(keys, none).alias(found))
