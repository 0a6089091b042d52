"""Reading polygon layers delivered as shapefiles: a ``.shp`` file of geometries and a
``.dbf`` file of attributes per layer, paired by their common stem.

A ``binaryFile`` scan lists the landed files; the two halves of each layer are joined on
their stem, and each pair is decoded by one task (``mapInArrow``) with NumPy views over the
bytes, so layers are read in parallel and no file passes through Spark's driver. Shapefile
polygons are flat lists of rings; a ring wound clockwise starts a new polygon and the
anticlockwise rings after it are its holes, as the format prescribes.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refsync.operators.geometry import GEOM_ARROW, _geom_to_arrow

NULL_SHAPE, POLYGON = 0, 5


def read_dbf(blob: bytes) -> tuple[list[str], list[list[str | None] | None]]:
    """Field names and records as text; blank fields are null, deleted records are None.

    Text is padded on its right and numbers on their left, so only that padding is removed."""
    n_records, header_len, record_len = struct.unpack("<IHH", blob[4:12])
    fields = []
    pos = 32
    while blob[pos] != 0x0D:
        name = blob[pos:pos + 11].split(b"\x00", 1)[0].decode("ascii")
        width = blob[pos + 16]
        fields.append((name, width, blob[pos + 11:pos + 12] == b"C"))
        pos += 32
    records = []
    for i in range(n_records):
        start = header_len + i * record_len
        if blob[start:start + 1] == b"*":
            records.append(None)
            continue
        offset = start + 1
        values = []
        for _, width, is_text in fields:
            text = blob[offset:offset + width].decode("utf-8").rstrip(" ")
            values.append((text if is_text else text.lstrip(" ")) or None)
            offset += width
        records.append(values)
    return [f[0] for f in fields], records


def _ring_area2(ring: np.ndarray) -> float:
    x, y = ring[:, 0], ring[:, 1]
    return float(np.dot(x, np.roll(y, -1)) - np.dot(np.roll(x, -1), y))


def read_shp(blob: bytes) -> list[list[list[np.ndarray]] | None]:
    """Each record's polygons of rings of (n, 2) vertex arrays; null shapes give None."""
    out = []
    pos = 100
    end = min(len(blob), struct.unpack(">i", blob[24:28])[0] * 2)
    while pos + 8 <= end:
        content_len = struct.unpack(">i", blob[pos + 4:pos + 8])[0] * 2
        body = pos + 8
        shape_type = struct.unpack("<i", blob[body:body + 4])[0]
        if shape_type == NULL_SHAPE:
            out.append(None)
        elif shape_type == POLYGON:
            n_parts, n_points = struct.unpack("<ii", blob[body + 36:body + 44])
            parts = np.frombuffer(blob, "<i4", n_parts, body + 44)
            pts = np.frombuffer(blob, "<f8", 2 * n_points, body + 44 + 4 * n_parts).reshape(-1, 2)
            bounds = list(parts) + [n_points]
            polygons: list[list[np.ndarray]] = []
            for a, b in zip(bounds[:-1], bounds[1:]):
                ring = pts[a:b].copy()
                # Clockwise (negative signed area) opens a polygon; the others are its holes.
                if _ring_area2(ring) <= 0 or not polygons:
                    polygons.append([ring])
                else:
                    polygons[-1].append(ring)
            out.append(polygons)
        else:
            raise ValueError(f"shape type {shape_type} is not a polygon")
        pos = body + content_len
    return out


def _decode_pairs(batches):
    for batch in batches:
        stems = batch.column("stem").to_pylist()
        shps = batch.column("shp").to_pylist()
        dbfs = batch.column("dbf").to_pylist()
        layer, fids, codes, names, shapes, valid = [], [], [], [], [], []
        for stem, shp, dbf in zip(stems, shps, dbfs):
            fields, records = read_dbf(dbf)
            geoms = read_shp(shp)
            if len(geoms) != len(records):
                raise ValueError(f"{stem}: {len(geoms)} shapes but {len(records)} attribute records")
            idx = {f.lower(): i for i, f in enumerate(fields)}
            for rec, geom in zip(records, geoms):
                if rec is None:
                    continue  # deleted together with its shape
                layer.append(stem)
                fid = rec[idx["ogc_fid"]] if "ogc_fid" in idx else None
                fids.append(int(fid) if fid is not None else None)
                codes.append(rec[idx["ta_code"]] if "ta_code" in idx else None)
                names.append(rec[idx["ta_name"]] if "ta_name" in idx else None)
                shapes.append(geom or [])
                valid.append(geom is not None)
        geom_arr = _geom_to_arrow(shapes)
        mask = pa.array([not v for v in valid])
        geom_arr = pa.ListArray.from_arrays(geom_arr.offsets, geom_arr.values, mask=mask, type=GEOM_ARROW)
        yield pa.RecordBatch.from_arrays(
            [pa.array(layer, pa.string()), pa.array(fids, pa.int64()), pa.array(codes, pa.string()),
             pa.array(names, pa.string()), geom_arr],
            names=["layer", "ogc_fid", "ta_code", "ta_name", "geom"],
        )


def read_shapefiles(spark: SparkSession, folder: str) -> DataFrame:
    """Authority features from every ``.shp``/``.dbf`` pair in ``folder``:
    ``layer`` (the stem), ``ogc_fid, ta_code, ta_name, geom``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select(
        # The two halves of a layer share their path up to the extension, so layers of the
        # same name in different folders stay apart.
        F.regexp_replace("path", r"\.(?i:shp|dbf)$", "").alias("_base"),
        F.regexp_extract("path", r"([^/]*)\.(?i:shp|dbf)$", 1).alias("stem"),
        F.lower(F.regexp_extract("path", r"\.([^./]*)$", 1)).alias("ext"),
        "content",
    )
    shp = files.where(F.col("ext") == "shp").select("_base", "stem", F.col("content").alias("shp"))
    dbf = files.where(F.col("ext") == "dbf").select("_base", F.col("content").alias("dbf"))
    pairs = shp.join(dbf, "_base").drop("_base").repartition(max(1, spark.sparkContext.defaultParallelism), "stem")
    return pairs.mapInArrow(
        _decode_pairs,
        "layer string, ogc_fid bigint, ta_code string, ta_name string, "
        "geom array<array<array<struct<x:double,y:double>>>>",
    )
