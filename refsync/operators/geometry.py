"""Geometry operators that need per-vertex numerics: reprojection and gridding.

Both run as Arrow-batched Python (``mapInArrow``) over partitions that Spark schedules:
coordinates are taken out of the nested Arrow arrays as flat NumPy vectors, computed on in
bulk and put back with the original offsets, so no row is converted to Python objects.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refsync.schema import GEOM_DDL

POINT_ARROW = pa.struct([("x", pa.float64()), ("y", pa.float64())])
GEOM_ARROW = pa.list_(pa.list_(pa.list_(POINT_ARROW)))

# Column strips of gridded features that go to Spark at a time.
STRIPS_PER_BATCH = 1024


# ----------------------------------------------------------------------------------------
# Nested Arrow arrays <-> flat coordinates
# ----------------------------------------------------------------------------------------
def map_points(arr: pa.Array, fn) -> pa.Array:
    """Rebuild a nested list-of-points array with ``fn(x, y) -> (x, y)`` applied to all
    points at once; offsets, nulls and nesting are kept."""
    if isinstance(arr, pa.ChunkedArray):
        arr = pa.concat_arrays(arr.chunks) if arr.num_chunks else pa.array([], type=arr.type)
    if pa.types.is_list(arr.type):
        inner = map_points(arr.values, fn)
        mask = arr.is_null() if arr.null_count else None
        return pa.ListArray.from_arrays(arr.offsets, inner, mask=mask)
    xs = arr.field("x").to_numpy(zero_copy_only=False)
    ys = arr.field("y").to_numpy(zero_copy_only=False)
    nx, ny = fn(np.asarray(xs, dtype=np.float64), np.asarray(ys, dtype=np.float64))
    mask = arr.is_null() if arr.null_count else None
    return pa.StructArray.from_arrays([pa.array(nx, pa.float64()), pa.array(ny, pa.float64())], names=["x", "y"], mask=mask)


# ----------------------------------------------------------------------------------------
# Transverse Mercator, inverse (Krüger series as given by Karney 2011)
# ----------------------------------------------------------------------------------------
@dataclass(frozen=True)
class TransverseMercator:
    """A transverse Mercator projection on an ellipsoid."""

    a: float = 6378137.0
    inv_f: float = 298.257222101
    lon0: float = 173.0
    lat0: float = 0.0
    k0: float = 0.9996
    false_easting: float = 1600000.0
    false_northing: float = 10000000.0

    def _constants(self):
        f = 1.0 / self.inv_f
        n = f / (2.0 - f)
        e = math.sqrt(f * (2.0 - f))
        big_a = self.a / (1.0 + n) * (1.0 + n**2 / 4.0 + n**4 / 64.0 + n**6 / 256.0)
        beta = [
            n / 2 - 2 * n**2 / 3 + 37 * n**3 / 96 - n**4 / 360 - 81 * n**5 / 512 + 96199 * n**6 / 604800,
            n**2 / 48 + n**3 / 15 - 437 * n**4 / 1440 + 46 * n**5 / 105 - 1118711 * n**6 / 3870720,
            17 * n**3 / 480 - 37 * n**4 / 840 - 209 * n**5 / 4480 + 5569 * n**6 / 90720,
            4397 * n**4 / 161280 - 11 * n**5 / 504 - 830251 * n**6 / 7257600,
            4583 * n**5 / 161280 - 108847 * n**6 / 3991680,
            20648693 * n**6 / 638668800,
        ]
        alpha = [
            n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16 + 41 * n**4 / 180,
            13 * n**2 / 48 - 3 * n**3 / 5 + 557 * n**4 / 1440,
            61 * n**3 / 240 - 103 * n**4 / 140,
            49561 * n**4 / 161280,
        ]
        return n, e, big_a, beta, alpha

    def _northing_offset(self, big_a, alpha, e) -> float:
        if self.lat0 == 0.0:
            return 0.0
        x, _ = self.forward_raw(np.array([self.lon0]), np.array([self.lat0]))
        return float(x[0])

    def forward_raw(self, lon, lat):
        """Projected (northing-like xi, easting-like eta) in metres before false origin."""
        n, e, big_a, _, alpha = self._constants()
        phi = np.radians(lat)
        lam = np.radians(lon - self.lon0)
        t = np.sinh(np.arctanh(np.sin(phi)) - e * np.arctanh(e * np.sin(phi)))
        xi_p = np.arctan2(t, np.cos(lam))
        eta_p = np.arctanh(np.sin(lam) / np.sqrt(1 + t * t))
        xi, eta = xi_p.copy(), eta_p.copy()
        for j, a_j in enumerate(alpha, start=1):
            xi += a_j * np.sin(2 * j * xi_p) * np.cosh(2 * j * eta_p)
            eta += a_j * np.cos(2 * j * xi_p) * np.sinh(2 * j * eta_p)
        return self.k0 * big_a * xi, self.k0 * big_a * eta

    def forward(self, lon, lat):
        """Degrees to (easting, northing) metres."""
        north, east = self.forward_raw(np.asarray(lon, float), np.asarray(lat, float))
        return east + self.false_easting, north + self.false_northing

    def inverse(self, easting, northing):
        """(easting, northing) metres to (longitude, latitude) degrees, longitude in (-180, 180]."""
        n, e, big_a, beta, _ = self._constants()
        xi = (northing - self.false_northing) / (self.k0 * big_a)
        eta = (easting - self.false_easting) / (self.k0 * big_a)
        xi_p, eta_p = xi.copy(), eta.copy()
        for j, b_j in enumerate(beta, start=1):
            xi_p -= b_j * np.sin(2 * j * xi) * np.cosh(2 * j * eta)
            eta_p -= b_j * np.cos(2 * j * xi) * np.sinh(2 * j * eta)
        s = np.sinh(eta_p)
        c = np.cos(xi_p)
        tau_p = np.sin(xi_p) / np.hypot(s, c)
        lam = np.arctan2(s, c)
        tau = _tau_from_conformal(tau_p, e)
        lat = np.degrees(np.arctan(tau))
        lon = self.lon0 + np.degrees(lam)
        lon = np.where(lon > 180.0, lon - 360.0, lon)
        lon = np.where(lon <= -180.0, lon + 360.0, lon)
        return lon, lat


def _tau_from_conformal(tau_p, e):
    """Tangent of geodetic latitude from the tangent of conformal latitude (Newton's method)."""
    e2m = 1.0 - e * e
    tau = tau_p / e2m
    for _ in range(5):
        tau1 = np.hypot(1.0, tau)
        sig = np.sinh(e * np.arctanh(e * tau / tau1))
        tau_pa = np.hypot(1.0, sig) * tau - sig * tau1
        tau = tau + (tau_p - tau_pa) * (1 + e2m * tau * tau) / (e2m * tau1 * np.hypot(1.0, tau_pa))
    return tau


# New Zealand Transverse Mercator on GRS80, the projection authority boundaries arrive in.
NZTM = TransverseMercator()


def reproject(df: DataFrame, column: str, projection: TransverseMercator = NZTM, out: str | None = None) -> DataFrame:
    """Replace projected metre coordinates in ``column`` by longitude and latitude degrees
    (written to ``out``, default the same column). Nesting, order and nulls are kept."""
    out = out or column
    fields = [f for f in df.schema.fields]
    names = [f.name for f in fields]

    def run(batches):
        for batch in batches:
            converted = map_points(batch.column(column), projection.inverse)
            cols = [batch.column(name) for name in names]
            if out == column:
                cols[names.index(column)] = converted
                yield pa.RecordBatch.from_arrays(cols, names=names)
            else:
                yield pa.RecordBatch.from_arrays(cols + [converted], names=names + [out])

    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    if out != column:
        ddl += f", `{out}` {GEOM_DDL}"
    return df.mapInArrow(run, ddl)


# ----------------------------------------------------------------------------------------
# Gridding: one clipped piece per feature and square cell (Sutherland and Hodgman 1974)
# ----------------------------------------------------------------------------------------
def _clip_axis(pts: np.ndarray, axis: int, bound: float, keep_above: bool) -> np.ndarray:
    """Clip a closed ring (no repeated closing vertex) against one axis-parallel line."""
    if len(pts) == 0:
        return pts
    v = pts[:, axis]
    inside = v >= bound if keep_above else v <= bound
    if inside.all():
        return pts
    if not inside.any():
        return pts[:0]
    nxt = np.concatenate((pts[1:], pts[:1]))
    nxt_in = np.concatenate((inside[1:], inside[:1]))
    crossing = inside != nxt_in
    with np.errstate(divide="ignore", invalid="ignore"):
        t = (bound - v) / (nxt[:, axis] - v)
        cut = pts + (nxt - pts) * t[:, None]
    cut[:, axis] = bound
    # For edge i (pts[i] -> pts[i+1]): emit the crossing point when it crosses, then the
    # end point when the end is inside.
    emit_cut = crossing
    emit_end = nxt_in
    order = np.empty((len(pts), 2, 2))
    order[:, 0] = cut
    order[:, 1] = nxt
    mask = np.stack([emit_cut, emit_end], axis=1)
    return order[mask]


def clip_ring(ring: np.ndarray, x0: float, x1: float, y0: float, y1: float) -> np.ndarray:
    """Clip a ring to the box ``[x0, x1] x [y0, y1]``. A ring wholly inside or wholly
    outside the box, the usual cases, is decided from its bounding box alone."""
    if len(ring) == 0:
        return ring
    lo = ring.min(axis=0)
    hi = ring.max(axis=0)
    if lo[0] >= x0 and hi[0] <= x1 and lo[1] >= y0 and hi[1] <= y1:
        return ring
    if hi[0] < x0 or lo[0] > x1 or hi[1] < y0 or lo[1] > y1:
        return ring[:0]
    out = _clip_axis(ring, 0, x0, True) if lo[0] < x0 else ring
    out = _clip_axis(out, 0, x1, False) if hi[0] > x1 else out
    out = _clip_axis(out, 1, y0, True) if lo[1] < y0 else out
    return _clip_axis(out, 1, y1, False) if hi[1] > y1 else out


def ring_area(ring: np.ndarray) -> float:
    """Unsigned shoelace area. Coordinates are taken relative to the first vertex, which
    leaves the result unchanged but avoids cancellation when a small ring lies far from
    the origin (a 0.05-degree cell near longitude 175)."""
    if len(ring) < 3:
        return 0.0
    x = ring[:, 0] - ring[0, 0]
    y = ring[:, 1] - ring[0, 1]
    # With the first vertex at the origin the closing edge adds nothing.
    return 0.5 * abs(float(np.dot(x[:-1], y[1:]) - np.dot(x[1:], y[:-1])))


def _edges(ring: np.ndarray) -> np.ndarray:
    """``x0, y0, x1, y1`` of every edge of a ring, the closing one included."""
    return np.hstack([ring, np.roll(ring, -1, axis=0)])


def crossings(edges: np.ndarray, block: int = 256) -> np.ndarray:
    """The x of every point where two edges cross inside both. Edges are taken from left to
    right in blocks, each compared only with the edges that start before the block ends."""
    edges = edges[np.argsort(np.minimum(edges[:, 0], edges[:, 2]), kind="stable")]
    left, right = np.minimum(edges[:, 0], edges[:, 2]), np.maximum(edges[:, 0], edges[:, 2])
    found = [np.empty(0)]
    for at in range(0, len(edges), block):
        one = edges[at:at + block]
        other = edges[at:np.searchsorted(left, right[at:at + block].max(), side="right")]
        x, y, dx, dy = one[:, :1], one[:, 1:2], one[:, 2:3] - one[:, :1], one[:, 3:] - one[:, 1:2]
        ex, ey = other[:, 2] - other[:, 0], other[:, 3] - other[:, 1]
        ox, oy = other[:, 0] - x, other[:, 1] - y
        den = dx * ey - dy * ex
        with np.errstate(divide="ignore", invalid="ignore"):
            t, u = (ox * ey - oy * ex) / den, (ox * dy - oy * dx) / den
        row, _ = hit = np.nonzero((den != 0) & (t > 0) & (t < 1) & (u > 0) & (u < 1))
        found.append(x[row, 0] + t[hit] * dx[row, 0])
    return np.concatenate(found)


def _merged(intervals: list[tuple[float, float]]) -> list[tuple[float, float]]:
    """Intervals joined where they touch or overlap, in order."""
    out: list[tuple[float, float]] = []
    for lo, hi in sorted(intervals):
        if out and lo <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], hi))
        else:
            out.append((lo, hi))
    return out


def _without(interval: tuple[float, float], holes: list[tuple[float, float]]) -> list[tuple[float, float]]:
    """What merged ``holes`` leave of an interval."""
    lo, end = interval
    out = []
    for a, b in holes:
        if b > lo and a < end:
            if a > lo:
                out.append((lo, a))
            lo = max(lo, b)
    return out + [(lo, end)] if lo < end else out


def union_area(polygons: list[list[np.ndarray]]) -> float:
    """Area of the union of polygons, each the inside of its first ring without the insides
    of its other rings, however the rings overlap, reach out of each other or cross.

    The plane is cut into vertical slabs at every vertex and every crossing of two edges;
    inside a slab no edges cross, so the covered length is linear in x and the slab's area
    is its width times the covered length at its middle. A point is inside a ring when a
    vertical ray crosses the ring an odd number of times.
    """
    rings = [(k, i, ring) for k, rings in enumerate(polygons) for i, ring in enumerate(rings) if len(ring) >= 3]
    if not rings:
        return 0.0
    e = np.vstack([_edges(ring) for _, _, ring in rings])
    who = np.repeat(np.arange(len(rings)), [len(ring) for _, _, ring in rings])
    x0, y0, x1, y1 = e.T
    dx, dy = x1 - x0, y1 - y0
    cuts = np.unique(np.concatenate([x0, x1, crossings(e)]))
    lo, hi = np.minimum(x0, x1), np.maximum(x0, x1)
    total = 0.0
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b <= a:
            continue
        xm = 0.5 * (a + b)
        live = (lo < xm) & (hi > xm)
        if not live.any():
            continue
        ys = y0[live] + (xm - x0[live]) * dy[live] / dx[live]
        inside: dict[int, list] = {}
        holes: dict[int, list] = {}
        for r in np.unique(who[live]):
            yr = np.sort(ys[who[live] == r]).tolist()
            polygon, place, _ = rings[r]
            (holes if place else inside).setdefault(polygon, []).extend(zip(yr[0::2], yr[1::2]))
        left = [part for k, outer in inside.items() for one in outer for part in _without(one, _merged(holes.get(k, [])))]
        total += (b - a) * sum(hi - lo for lo, hi in _merged(left))
    return total


def _boxes_overlap(pieces: list[list[np.ndarray]]) -> bool:
    boxes = [(r[0][:, 0].min(), r[0][:, 1].min(), r[0][:, 0].max(), r[0][:, 1].max()) for r in pieces]
    for i in range(len(boxes)):
        for j in range(i + 1, len(boxes)):
            a, b = boxes[i], boxes[j]
            if a[0] < b[2] and b[0] < a[2] and a[1] < b[3] and b[1] < a[3]:
                return True
    return False


def _as_closed_free(ring: np.ndarray) -> np.ndarray:
    """Drop a repeated closing vertex; an open ring is closed implicitly."""
    if len(ring) > 1 and ring[0, 0] == ring[-1, 0] and ring[0, 1] == ring[-1, 1]:
        return ring[:-1]
    return ring


def _feature_rings(feature) -> list[list[np.ndarray]]:
    polys = []
    for poly in feature or []:
        rings = []
        for ring in poly or []:
            pts = np.array([(p["x"], p["y"]) for p in (ring or [])], dtype=np.float64).reshape(-1, 2)
            rings.append(_as_closed_free(pts))
        polys.append(rings)
    return polys


def grid_pieces(polys: list[list[np.ndarray]], i: int, j_lo: int, j_hi: int, res: float, min_area: float):
    """Pieces of one feature in column ``i`` of the grid, rows ``j_lo`` to ``j_hi``."""
    x0, x1 = i * res, (i + 1) * res
    strip = []
    for rings in polys:
        clipped = [clip_ring(r, x0, x1, -np.inf, np.inf) for r in rings]
        strip.append(clipped)
    out = []
    for j in range(j_lo, j_hi + 1):
        y0, y1 = j * res, (j + 1) * res
        area = 0.0
        shape = []
        for rings in strip:
            if not rings or len(rings[0]) < 3:
                continue
            outer = clip_ring(rings[0], x0, x1, y0, y1)
            if len(outer) < 3:
                continue
            holes = [clip_ring(h, x0, x1, y0, y1) for h in rings[1:]]
            holes = [h for h in holes if len(h) >= 3]
            # The signed area is right for one ring that does not cross itself.
            plain = not holes and (len(outer) == 3 or not len(crossings(_edges(outer))))
            piece_area = ring_area(outer) if plain else union_area([[outer] + holes])
            if piece_area <= 0.0:
                continue
            area += piece_area
            shape.append([outer] + holes)
        # Polygons of one feature that overlap in this cell count their common part once.
        if len(shape) > 1 and _boxes_overlap(shape):
            area = union_area(shape)
        if area >= min_area:
            out.append((j, area, shape))
    return out


def _geom_to_arrow(features: list[list[list[np.ndarray]]]) -> pa.Array:
    """Build a GEOM array from features of polygons of (n, 2) coordinate arrays."""
    poly_off, ring_off, pt_off = [0], [0], [0]
    xs, ys = [], []
    for feature in features:
        for poly in feature:
            for ring in poly:
                xs.append(ring[:, 0])
                ys.append(ring[:, 1])
                pt_off.append(pt_off[-1] + len(ring))
            ring_off.append(ring_off[-1] + len(poly))
        poly_off.append(poly_off[-1] + len(feature))
    x = np.concatenate(xs) if xs else np.empty(0)
    y = np.concatenate(ys) if ys else np.empty(0)
    points = pa.StructArray.from_arrays([pa.array(x, pa.float64()), pa.array(y, pa.float64())], names=["x", "y"])
    rings = pa.ListArray.from_arrays(pa.array(pt_off, pa.int32()), points)
    polys = pa.ListArray.from_arrays(pa.array(ring_off, pa.int32()), rings)
    return pa.ListArray.from_arrays(pa.array(poly_off, pa.int32()), polys)


def arrow_features(arr) -> list[list[list[np.ndarray]] | None]:
    """Features of a GEOM Arrow array as polygons of rings of (n, 2) arrays, read through
    the list offsets without converting vertices to Python objects; null gives None."""
    if isinstance(arr, pa.ChunkedArray):
        arr = pa.concat_arrays(arr.chunks) if arr.num_chunks else pa.array([], type=GEOM_ARROW)
    po = arr.offsets.to_numpy()
    rings = arr.values
    ro = rings.offsets.to_numpy()
    pts = rings.values
    pto = pts.offsets.to_numpy()
    xy = pts.values
    x = xy.field("x").to_numpy(zero_copy_only=False)
    y = xy.field("y").to_numpy(zero_copy_only=False)
    valid = arr.is_valid().to_numpy(zero_copy_only=False)
    out = []
    for i in range(len(arr)):
        if not valid[i]:
            out.append(None)
            continue
        polys = []
        for p in range(po[i], po[i + 1]):
            polys.append([
                _as_closed_free(np.column_stack((x[pto[r]:pto[r + 1]], y[pto[r]:pto[r + 1]])))
                for r in range(ro[p], ro[p + 1])
            ])
        out.append(polys)
    return out


def _strip_pieces(polys: list[list[np.ndarray]], x0: float, x1: float) -> list[list[np.ndarray]]:
    """The polygons clipped to the vertical strip ``x0 <= x <= x1``; polygons whose outer
    ring leaves nothing are dropped, holes that leave nothing are dropped."""
    out = []
    for rings in polys:
        if not rings or len(rings[0]) < 3:
            continue
        outer = clip_ring(rings[0], x0, x1, -np.inf, np.inf)
        if len(outer) < 3:
            continue
        holes = [clip_ring(h, x0, x1, -np.inf, np.inf) for h in rings[1:]]
        out.append([outer] + [h for h in holes if len(h) >= 3])
    return out


def column_strips(polys: list[list[np.ndarray]], i0: int, i1: int, res: float):
    """``(column, strip)`` for the grid columns ``i0`` to ``i1`` a feature reaches. The range
    is halved until one column is left, so each cut handles only the part it divides."""
    todo = [(i0, i1, polys)]
    while todo:
        a, b, part = todo.pop()
        part = _strip_pieces(part, a * res, (b + 1) * res)
        if part and a == b:
            yield a, part
        elif part:
            middle = (a + b) // 2
            todo += [(middle + 1, b, part), (a, middle, part)]


def grid_layer(df: DataFrame, key: str, column: str, res: float = 0.05, min_area: float = 1e-12) -> DataFrame:
    """Cut every feature into one piece per grid cell of side ``res`` (origin (0, 0)).

    Returns ``key, cell_x, cell_y, area, shape``. A first pass, where the features lie,
    cuts each feature into the grid columns it spans, so a column strip carries only its
    own part of the geometry. The strips are then hash-partitioned by feature and column,
    spreading a large feature over many tasks, and a second pass cuts each strip into its
    cells. Holes are subtracted, open rings are closed, polygons of one feature that overlap
    in a cell count once, and pieces under ``min_area`` are left out.
    """
    key_type = df.schema[key].dataType.simpleString()
    strip_schema = f"_key {key_type}, cell_x bigint, _j0 bigint, _j1 bigint, _geom {GEOM_DDL}"

    def strips_of(keys, feats):
        for k, polys in zip(keys, feats):
            every = [r for rings in polys or [] for r in rings if len(r)]
            if not every:
                continue
            pts = np.vstack(every)
            if not np.isfinite(pts).all():
                continue  # no place on the grid; ``geometry_defects`` reports the feature
            i0, i1 = int(np.floor(pts[:, 0].min() / res)), int(np.floor(pts[:, 0].max() / res))
            for i, strip in column_strips(polys, i0, i1, res):
                ys = np.concatenate([r[:, 1] for rings in strip for r in rings])
                yield k, i, int(np.floor(ys.min() / res)), int(np.floor(ys.max() / res)), strip

    def cut_columns(batches):
        for batch in batches:
            strips = strips_of(batch.column(0).to_pylist(), arrow_features(batch.column(1)))
            while some := list(islice(strips, STRIPS_PER_BATCH)):
                keys, columns, j0s, j1s, geoms = zip(*some)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, batch.schema.field(0).type), pa.array(columns, pa.int64()), pa.array(j0s, pa.int64()),
                     pa.array(j1s, pa.int64()), _geom_to_arrow(geoms)],
                    names=["_key", "cell_x", "_j0", "_j1", "_geom"],
                )

    def cut_cells(batches):
        for batch in batches:
            keys = batch.column("_key").to_pylist()
            cols = batch.column("cell_x").to_pylist()
            j0s = batch.column("_j0").to_pylist()
            j1s = batch.column("_j1").to_pylist()
            feats = arrow_features(batch.column("_geom"))
            out_k, cx, cy, areas, shapes = [], [], [], [], []
            for k, i, j0, j1, polys in zip(keys, cols, j0s, j1s, feats):
                for j, area, shape in grid_pieces(polys or [], i, j0, j1, res, min_area):
                    out_k.append(k)
                    cx.append(i)
                    cy.append(j)
                    areas.append(area)
                    shapes.append(shape)
            yield pa.RecordBatch.from_arrays(
                [pa.array(out_k, batch.schema.field("_key").type), pa.array(cx, pa.int64()), pa.array(cy, pa.int64()),
                 pa.array(areas, pa.float64()), _geom_to_arrow(shapes)],
                names=[key, "cell_x", "cell_y", "area", "shape"],
            )

    features = df.where(F.col(column).isNotNull()).select(F.col(key).alias("_key"), F.col(column).alias("_geom"))
    strips = features.mapInArrow(cut_columns, strip_schema).repartition("_key", "cell_x")
    return strips.mapInArrow(cut_cells, f"`{key}` {key_type}, cell_x bigint, cell_y bigint, area double, shape {GEOM_DDL}")
