"""One digest per boundary, whichever way its rings are written down.

Two features have the same boundary when they hold the same polygons in any order, each with the
same first ring and the same other rings in any order. A ring may start at any vertex, run in
either direction and repeat its first vertex at the end. Coordinates compare exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from refsync.operators.geometry import arrow_features


def _least_turn(ring: np.ndarray) -> bytes:
    """The ring from the start whose sequence of vertices is the least of all starts.

    Starts are ranked by their first vertex, then by twice as many vertices each time, until
    one start comes first alone or all vertices have been compared.
    """
    vertices = np.ascontiguousarray(ring).view(complex)[:, 0]  # complex numbers sort by x, then y
    rank = np.unique(vertices, return_inverse=True)[1].astype(np.int64)
    compared = 1
    while compared < len(ring) and np.count_nonzero(rank == 0) > 1:
        rank = np.unique(rank * len(ring) + np.roll(rank, -compared), return_inverse=True)[1]
        compared *= 2
    return np.roll(ring, -int(np.argmin(rank)), axis=0).tobytes()


def _ring_digest(ring: np.ndarray) -> bytes:
    ring = ring + 0.0  # makes -0 equal to 0
    if not len(ring):
        return hashlib.sha256().digest()
    return hashlib.sha256(min(_least_turn(ring), _least_turn(ring[::-1]))).digest()


def outline(polygons: list[list[np.ndarray]] | None) -> bytes | None:
    """The digest of a feature's boundary; null for one that is null, has no vertices, or has a
    coordinate that is null or not finite."""
    rings = [ring for polygon in polygons or [] for ring in polygon]
    if not any(map(len, rings)) or not all(np.isfinite(ring).all() for ring in rings):
        return None
    digests = []
    for polygon in polygons:
        first, *others = [_ring_digest(ring) for ring in polygon] or [b""]
        digests.append(hashlib.sha256(first + b"".join(sorted(others))).digest())
    return hashlib.sha256(b"".join(sorted(digests))).digest()


def with_outline(rows: DataFrame, shape: str) -> DataFrame:
    """``rows`` with the digest ``outline`` in place of the column ``shape``, so that boundaries
    can be joined without shuffling their vertices."""
    kept = [c for c in rows.columns if c != shape]
    types = rows.select(*kept).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = pa.array([outline(feature) for feature in arrow_features(batch.column(shape))], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), digests], [*kept, "outline"])

    return rows.mapInArrow(run, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in types), "outline binary"]))
