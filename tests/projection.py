"""Transverse Mercator to geographic coordinates as native column expressions.

The inverse uses Krüger's series to sixth order in the third flattening and Newton's
method for the geodetic latitude (C. F. F. Karney, "Transverse Mercator with an accuracy
of a few nanometers", Journal of Geodesy 85(8), 2011). Each step is one ``transform`` over
the nested vertex arrays, so the work stays in the JVM and intermediate values are struct
fields rather than repeated sub-expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from refsync.functions.geometry import map_vertices

# Newton steps for the latitude; five reach full double precision.
NEWTON_STEPS = 5


def tm_inverse(geom: Column, projection) -> Column:
    """Easting/northing metres (``x``, ``y``) to longitude/latitude degrees, longitude in
    (-180, 180]; nesting, order and nulls are kept. ``projection`` carries the ellipsoid,
    origin, scale and false origin (``operators.geometry.TransverseMercator``)."""
    n, e, big_a, beta, _ = projection._constants()
    k0a = projection.k0 * big_a
    e2m = 1.0 - e * e
    lon0 = projection.lon0

    def start(v):
        return F.struct(
            ((v["y"] - F.lit(projection.false_northing)) / F.lit(k0a)).alias("xi"),
            ((v["x"] - F.lit(projection.false_easting)) / F.lit(k0a)).alias("eta"),
        )

    def series(v):
        xi, eta = v["xi"], v["eta"]
        xi_p, eta_p = xi, eta
        for j, b in enumerate(beta, start=1):
            xi_p = xi_p - F.lit(b) * F.sin(F.lit(2 * j) * xi) * F.cosh(F.lit(2 * j) * eta)
            eta_p = eta_p - F.lit(b) * F.cos(F.lit(2 * j) * xi) * F.sinh(F.lit(2 * j) * eta)
        return F.struct(xi_p.alias("xi"), eta_p.alias("eta"))

    def conformal(v):
        s = F.sinh(v["eta"])
        c = F.cos(v["xi"])
        tau_p = F.sin(v["xi"]) / F.hypot(s, c)
        return F.struct(tau_p.alias("tau_p"), (tau_p / F.lit(e2m)).alias("tau"), F.atan2(s, c).alias("lam"))

    def newton(v):
        tau, tau_p = v["tau"], v["tau_p"]
        tau1 = F.hypot(F.lit(1.0), tau)
        sig = F.sinh(F.lit(e) * F.atanh(F.lit(e) * tau / tau1))
        tau_pa = F.hypot(F.lit(1.0), sig) * tau - sig * tau1
        step = (tau_p - tau_pa) * (F.lit(1.0) + F.lit(e2m) * tau * tau) / (
            F.lit(e2m) * tau1 * F.hypot(F.lit(1.0), tau_pa)
        )
        return F.struct(tau_p.alias("tau_p"), (tau + step).alias("tau"), v["lam"].alias("lam"))

    def degrees(v):
        lon = F.lit(lon0) + v["lam"] * F.lit(180.0 / math.pi)
        lon = F.when(lon > 180.0, lon - 360.0).when(lon <= -180.0, lon + 360.0).otherwise(lon)
        lat = F.atan(v["tau"]) * F.lit(180.0 / math.pi)
        return F.struct(lon.alias("x"), lat.alias("y"))

    out = map_vertices(geom, start)
    out = map_vertices(out, series)
    out = map_vertices(out, conformal)
    for _ in range(NEWTON_STEPS):
        out = map_vertices(out, newton)
    return map_vertices(out, degrees)
