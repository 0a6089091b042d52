"""Types shared by the layers and account stores."""

from __future__ import annotations

from pyspark.sql import types as T

# A vertex, a ring (list of vertices), a polygon (list of rings, the first one outer) and a
# feature (list of polygons), in the coordinate units of the layer.
POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RING = T.ArrayType(POINT)
POLYGON = T.ArrayType(RING)
GEOM = T.ArrayType(POLYGON)
GEOM_DDL = "array<array<array<struct<x:double,y:double>>>>"

# Geographic longitude and latitude on the GRS80 ellipsoid.
OUTPUT_SRID = 4167

MESHBLOCK_COLUMNS = ["code", "ta_code", "land_area_sqkm", "shape"]
CONCORDANCE_COLUMNS = ["meshblock", "ta_code", "region_code", "ward_code", "urban_code"]
CONCORDANCE_LINE_COLUMNS = ["meshblock", "ta_code", "ta_name", "region_code", "ward_code", "urban_code"]
