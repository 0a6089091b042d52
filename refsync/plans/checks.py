"""Checks and reports on deliveries before they are staged, on the spatial layers, and on
the published revision history. Each job takes ``(spark, root)`` where ``root`` holds the
landed tables and returns a DataFrame; none of them writes anything."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refsync.functions import geometry as G
from refsync.functions.text import cast_fails, decimal_or_null, strip_space
from refsync.operators.diff import DELETED
from refsync.operators.geometry import grid_layer
from refsync.operators.history import as_of, changes_between, integrity_violations, periods
from refsync.operators.mapping import ColumnMap, apply_mapping
from refsync.plans import layers as L
from refsync.schema import CONCORDANCE_COLUMNS
from refsync.sources import deliveries as D
from refsync.sources.deliveries import audit_listing
from refsync.sources.tables import Tables

# The grid meshblocks are cut into, in degrees.
GRID_RESOLUTION = 0.05

# Pieces smaller than this many square degrees are rounding noise from clipping.
MIN_PIECE_AREA = 1e-12


# ----------------------------------------------------------------------------------------
# Deliveries
# ----------------------------------------------------------------------------------------
def discover_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Concordance deliveries in the landing listing, their dates, and the newest complete one."""
    return D.discover_deliveries(Tables(spark, root).drop_files).select("path", "drop_date", "complete", "newest")


def delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every landed path classified as delivery, marker or rejected, with arrival flags."""
    return audit_listing(Tables(spark, root).drop_files)


def newest_delivery_lines(t: Tables) -> DataFrame:
    """Distinct lines of the newest complete delivery, before any quarantine."""
    return L.distinct_lines(L.delivery_lines(t.concordance_drops, L.newest_delivery(t.drop_files)))


def delivery_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed concordance file: line counts and counts of each kind of bad line."""
    drops = Tables(spark, root).concordance_drops
    distinct = drops.groupBy(*drops.columns).agg(F.count(F.lit(1)).alias("_lines"))
    mb = F.col("meshblock")
    defects = {
        "null_meshblock": mb.isNull(),
        "long_meshblock": F.length(mb) > L.MAX_CODE_LENGTH,
        "padded_meshblock": mb != strip_space(mb),
        "short_meshblock": F.length(mb) <= L.MAX_CODE_LENGTH - 1,
        "null_ta_code": F.col("ta_code").isNull(),
    }
    per_meshblock = distinct.groupBy("delivery_file", "meshblock").agg(
        F.sum("_lines").alias("lines"), F.count(F.lit(1)).alias("distinct_lines"), *[F.count_if(found).alias(name) for name, found in defects.items()])
    sums = {name: F.sum(name).alias(name) for name in ("lines", "distinct_lines", *defects)}
    conflicts = F.count_if(mb.isNotNull() & (F.col("distinct_lines") > 1)).alias("conflicting_meshblocks")
    per_file = per_meshblock.groupBy("delivery_file").agg(*sums.values(), conflicts)
    return per_file.select("delivery_file", "lines", "distinct_lines", (F.col("lines") - F.col("distinct_lines")).alias("repeated_lines"),
                           *defects, "conflicting_meshblocks")


def authority_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Authority codes spelled with more than one name within a delivery file."""
    drops = Tables(spark, root).concordance_drops.where(F.col("ta_code").isNotNull() & F.col("ta_name").isNotNull())
    # Count lines per spelling first, so only distinct spellings reach the per-code step.
    spellings = drops.groupBy("delivery_file", "ta_code", "ta_name").agg(F.count(F.lit(1)).alias("_n"))
    per_code = spellings.groupBy("delivery_file", "ta_code").agg(
        F.array_sort(F.collect_list("ta_name")).alias("names"), F.sum("_n").alias("lines")
    )
    return per_code.where(F.size("names") > 1)


def approx_distinct_meshblocks(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct meshblock codes per file, from a mergeable HyperLogLog sketch.

    With ``lg_k`` 14 the relative standard error is under 1%; a sketch of few values keeps
    them as a list, so small files are counted exactly.
    """
    drops = Tables(spark, root).concordance_drops
    return drops.groupBy("delivery_file").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("meshblock", lg_k)).cast("double").alias("approx_meshblocks")
    )


def validation_rules(spark: SparkSession, root: str) -> DataFrame:
    """The configured data rules, each a count expected to be zero."""
    t = Tables(spark, root)
    mb = t.mb_drop.agg(F.count_if(F.length("mb_code") > L.MAX_CODE_LENGTH).cast("long").alias("actual")).select(
        F.lit("meshblock_code_length").alias("rule"), "actual"
    )
    conc = newest_delivery_lines(t).agg(
        F.count_if(F.length("meshblock") > L.MAX_CODE_LENGTH).cast("long").alias("actual")
    ).select(F.lit("concordance_code_length").alias("rule"), "actual")
    rules = mb.unionByName(conc)
    return rules.select("rule", "actual", F.lit(0).cast("long").alias("expected"), (F.col("actual") == 0).alias("passed"))


@dataclass(frozen=True)
class Rule:
    """A query that gives one value, and the text that the value should have."""

    group: str
    query: str
    expected: str


def run_rules(spark: SparkSession, root: str, rules: Sequence[Rule]) -> DataFrame:
    """Run validation queries over the delivered layers: ``rule_no, rule_group, actual, expected,
    passed, failed_to_run``. A query that cannot run fails alone.

    The queries see the views ``meshblock`` (mapped, without shapes), ``meshblock_concordance``
    (distinct lines of the newest complete delivery) and ``territorial_authority`` (as delivered),
    in a session of their own, so views of the caller are neither seen nor replaced.
    """
    own = spark.newSession()
    t = Tables(own, root)
    map_with_added_columns(own, root).createOrReplaceTempView("meshblock")
    newest_delivery_lines(t).createOrReplaceTempView("meshblock_concordance")
    t.ta_drop.createOrReplaceTempView("territorial_authority")
    rows = []
    for number, rule in enumerate(rules, start=1):
        try:
            found = own.sql(rule.query)
            row, failed = found.select(F.col(f"`{found.columns[0]}`").cast("string")).first(), False
        except PySparkException:
            row, failed = None, True
        actual = row[0] if row else None
        rows.append((number, rule.group, actual, rule.expected, actual is not None and actual == rule.expected, failed))
    return spark.createDataFrame(rows, "rule_no int, rule_group string, actual string, expected string, passed boolean, failed_to_run boolean")


def cross_layer_ta_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Meshblocks whose authority code differs between the geometry and concordance deliveries."""
    t = Tables(spark, root)
    geom = t.mb_drop.where(F.col("mb_code").isNotNull()).select(
        F.col("mb_code").alias("meshblock"), F.col("ta_code").alias("geom_ta_code")
    )
    conc = newest_delivery_lines(t).where(F.col("meshblock").isNotNull()).select(
        "meshblock", F.col("ta_code").alias("conc_ta_code")
    )
    joined = geom.join(conc, "meshblock")
    return joined.where(~F.col("geom_ta_code").eqNullSafe(F.col("conc_ta_code"))).distinct()


def cross_layer_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Meshblocks found in only one of the geometry and concordance deliveries."""
    t = Tables(spark, root)
    geom = t.mb_drop.where(F.col("mb_code").isNotNull()).select(F.col("mb_code").alias("meshblock"), F.lit(1).alias("_g"), F.lit(0).alias("_c"))
    conc = newest_delivery_lines(t).where(F.col("meshblock").isNotNull()).select("meshblock", F.lit(0).alias("_g"), F.lit(1).alias("_c"))
    sides = geom.unionByName(conc).groupBy("meshblock").agg(F.max("_g").alias("_g"), F.max("_c").alias("_c"))
    return sides.where(F.col("_g") != F.col("_c")).select(
        "meshblock", F.when(F.col("_g") == 1, F.lit("concordance")).otherwise(F.lit("geometry")).alias("missing_from")
    )


# ----------------------------------------------------------------------------------------
# Meshblock delivery
# ----------------------------------------------------------------------------------------
def meshblock_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Delivered codes that are null or carried by more than one row."""
    counts = Tables(spark, root).mb_drop.groupBy(F.col("mb_code").alias("code")).agg(F.count(F.lit(1)).alias("n"))
    reason = F.when(F.col("code").isNull(), F.lit("null")).when(F.col("n") > 1, F.lit("repeated"))
    return counts.select("code", "n", reason.alias("reason")).where(F.col("reason").isNotNull())


def cast_failures(spark: SparkSession, root: str) -> DataFrame:
    """Delivered rows whose land-area text is not a decimal number."""
    mb = Tables(spark, root).mb_drop
    return mb.where(cast_fails(F.col("land_area_sqkm"))).select(
        "ogc_fid", "mb_code", F.col("land_area_sqkm").alias("value")
    )


def map_with_added_columns(spark: SparkSession, root: str) -> DataFrame:
    """A column map that renames, drops (an absent column too), casts and adds columns."""
    spec = ColumnMap(
        rename={"mb_code": "code"},
        add={"valid_from": "date", "note": "string"},
        drop=("ogc_fid", "geom", "objectid"),
        casts={"land_area_sqkm": decimal_or_null},
    )
    mapped = apply_mapping(Tables(spark, root).mb_drop, spec)
    return mapped.select("code", "ta_code", "land_area_sqkm", "valid_from", "note")


def geometry_defects(spark: SparkSession, root: str) -> DataFrame:
    """One row per delivered feature and validity rule it breaks."""
    mb = Tables(spark, root).mb_drop
    flags = G.defect_flags(F.col("geom"))
    names = F.array(*[F.when(flag, F.lit(name)) for name, flag in flags.items()])
    return mb.select("ogc_fid", F.explode(F.filter(names, lambda d: d.isNotNull())).alias("defect"))


def shifted_meshblocks(t: Tables) -> DataFrame:
    return t.mb_drop.select("ogc_fid", G.shift_longitude(F.col("geom")).alias("geom"))


def shift_meshblock_longitude(spark: SparkSession, root: str) -> DataFrame:
    """Delivered meshblocks with every negative longitude moved into 180 to 360."""
    return shifted_meshblocks(Tables(spark, root))


def antimeridian_crossings(spark: SparkSession, root: str) -> DataFrame:
    """Delivered meshblocks with a ring that jumps across the 180th meridian."""
    mb = Tables(spark, root).mb_drop
    b = G.bounds(F.col("geom"))
    return mb.where(G.crosses_antimeridian(F.col("geom"))).select("ogc_fid", "mb_code", b["min_x"].alias("min_x"),
                                                                  b["max_x"].alias("max_x"))


def meshblock_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Bounding box and polygon, ring and vertex counts of each shifted meshblock."""
    shifted = shifted_meshblocks(Tables(spark, root))
    geom = F.col("geom")
    b = G.bounds(geom)
    c = G.counts(geom)
    present = geom.isNotNull()
    return shifted.select(
        "ogc_fid",
        *[F.when(present, b[k]).alias(k) for k in ("min_x", "min_y", "max_x", "max_y")],
        *[F.when(present, c[k]).cast("int").alias(k) for k in ("n_polygons", "n_rings", "n_vertices")],
    )


def grid_meshblocks(spark: SparkSession, root: str) -> DataFrame:
    """Every shifted meshblock cut into pieces on the 0.05-degree grid."""
    shifted = shifted_meshblocks(Tables(spark, root))
    return grid_layer(shifted, "ogc_fid", "geom", GRID_RESOLUTION, MIN_PIECE_AREA)


def grid_cell_density(spark: SparkSession, root: str) -> DataFrame:
    """Per grid cell, how many meshblocks overlap it and their total overlapping area."""
    pieces = grid_meshblocks(spark, root).where(F.col("area") >= MIN_PIECE_AREA)
    return pieces.groupBy("cell_x", "cell_y").agg(
        F.count(F.lit(1)).alias("meshblocks"), F.sum("area").alias("area")
    )


def reproject_ta_layer(spark: SparkSession, root: str) -> DataFrame:
    """Authority shapes converted from projected metres to longitude and latitude degrees."""
    return L.reproject_authority(Tables(spark, root).ta_drop)


def land_area_by_authority(spark: SparkSession, root: str) -> DataFrame:
    """Meshblock count and land area per authority, production against the staged delivery."""
    t = Tables(spark, root)

    def per_ta(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy("ta_code").agg(
            F.count(F.lit(1)).alias(f"{side}_meshblocks"), F.sum("land_area_sqkm").alias(f"{side}_area")
        )

    prod = per_ta(t.mb_prod, "prod").alias("p")
    staged = per_ta(L.stage_meshblock(t.mb_drop).rows, "staged").alias("s")
    joined = prod.join(staged, F.col("p.ta_code").eqNullSafe(F.col("s.ta_code")), "full_outer")
    return joined.select(
        F.coalesce(F.col("p.ta_code"), F.col("s.ta_code")).alias("ta_code"),
        F.coalesce(F.col("prod_meshblocks"), F.lit(0)).cast("long").alias("prod_meshblocks"),
        F.coalesce(F.col("staged_meshblocks"), F.lit(0)).cast("long").alias("staged_meshblocks"),
        "prod_area",
        "staged_area",
    )


def staged_vs_published_areas(spark: SparkSession, root: str) -> DataFrame:
    """Per authority, the grid area of its staged boundary against the grid area of the
    production meshblocks published under it, both in square degrees on the 0.05-degree
    grid after the antimeridian shift. Meshblocks tile their authority, so a ratio far
    from 1 points at a boundary that was reshaped (or a meshblock filed under the wrong
    authority). Null area means that side has no shape for the authority.

    Both layers are cut by the distributed grid operator and summed per feature before
    the join to their authority codes, so only one row per feature and then one per
    authority is shuffled; the authority join is on the delivery's keyed rows."""
    t = Tables(spark, root)
    staged = L.stage_authority(t.ta_drop).rows
    ta_pieces = grid_layer(staged.select("ogc_fid", "shape"), "ogc_fid", "shape", GRID_RESOLUTION, MIN_PIECE_AREA)
    ta_area = ta_pieces.groupBy("ogc_fid").agg(F.sum("area").alias("_area"))
    ta_codes = L.sound_rows(t.ta_drop, L.AUTHORITY).select("ogc_fid", "ta_code")
    staged_side = ta_codes.join(ta_area, "ogc_fid", "left").groupBy("ta_code").agg(
        F.count(F.lit(1)).alias("staged_features"), F.sum("_area").alias("staged_grid_area")
    ).alias("s")

    prod = t.mb_prod.select("code", G.shift_longitude(F.col("shape")).alias("shape"))
    mb_area = grid_layer(prod, "code", "shape", GRID_RESOLUTION, MIN_PIECE_AREA).groupBy("code").agg(
        F.sum("area").alias("_area")
    )
    published_side = t.mb_prod.select("code", "ta_code").join(mb_area, "code", "left").groupBy("ta_code").agg(
        F.count(F.lit(1)).alias("published_meshblocks"), F.sum("_area").alias("published_grid_area")
    ).alias("p")

    joined = staged_side.join(published_side, F.col("s.ta_code").eqNullSafe(F.col("p.ta_code")), "full_outer")
    return joined.select(
        F.coalesce(F.col("s.ta_code"), F.col("p.ta_code")).alias("ta_code"),
        F.coalesce(F.col("staged_features"), F.lit(0)).cast("long").alias("staged_features"),
        "staged_grid_area",
        F.coalesce(F.col("published_meshblocks"), F.lit(0)).cast("long").alias("published_meshblocks"),
        "published_grid_area",
        (F.col("staged_grid_area") / F.nullif(F.col("published_grid_area"), F.lit(0.0))).alias("area_ratio"),
    )


# ----------------------------------------------------------------------------------------
# Published history
# ----------------------------------------------------------------------------------------
def concordance_as_of_revision(spark: SparkSession, root: str, revision: int = 1004) -> DataFrame:
    """The published concordance as it stood at ``revision``."""
    return as_of(Tables(spark, root).concordance_history, revision, CONCORDANCE_COLUMNS)


def revision_diff(spark: SparkSession, root: str, r1: int = 1003, r2: int = 1006) -> DataFrame:
    """Meshblocks whose published rows differ between revisions ``r1`` and ``r2``."""
    return changes_between(Tables(spark, root).concordance_history, "meshblock", CONCORDANCE_COLUMNS, (r1, r2)).select("meshblock", "change")


def revision_churn_by_ta(spark: SparkSession, root: str) -> DataFrame:
    """Per revision and authority, meshblocks added, changed or removed against the revision
    before. In a broken history a meshblock counts under each authority it is then in."""
    changes = changes_between(Tables(spark, root).concordance_history, "meshblock", CONCORDANCE_COLUMNS)
    rows = F.when(F.col("change") == DELETED, F.col("before")).otherwise(F.col("after"))
    codes = F.explode(F.array_distinct(F.transform(rows, lambda r: r["ta_code"])))
    return changes.select("revision", codes.alias("ta_code"), "change").groupBy("revision", "ta_code", "change").agg(F.count(F.lit(1)).alias("n"))


def authority_membership_periods(spark: SparkSession, root: str) -> DataFrame:
    """Which authority every meshblock belonged to, from which revision and until which."""
    return periods(Tables(spark, root).concordance_history, ["meshblock", "ta_code"])


def authority_conversion_shares(spark: SparkSession, root: str, old: int = 1001, new: int = 1006) -> DataFrame:
    """The shares by which figures for the authorities of revision ``old`` are converted to those of
    revision ``new``: the land area of the meshblocks that each pair of them has in common, over that
    of all meshblocks that the old authority shares with any. An area that is unknown counts as 0."""
    t = Tables(spark, root)
    then, now = (as_of(t.concordance_history, r, ["meshblock", "ta_code"]).distinct().withColumnRenamed("ta_code", f"{side}_ta_code")
                 for r, side in ((old, "old"), (new, "new")))
    known = F.when((F.col("land_area_sqkm") >= 0) & (F.col("land_area_sqkm") < float("inf")), F.col("land_area_sqkm"))
    areas = t.mb_prod.groupBy(F.col("code").alias("meshblock")).agg(F.max(known).alias("_area"))
    pairs = then.join(now, "meshblock").join(areas, "meshblock", "left").groupBy("old_ta_code", "new_ta_code").agg(
        F.count(F.lit(1)).alias("meshblocks"), F.coalesce(F.sum("_area"), F.lit(0.0)).alias("area"))
    total = F.sum("area").over(Window.partitionBy("old_ta_code"))
    return pairs.withColumn("share", F.try_divide("area", total))


def history_integrity_violations(spark: SparkSession, root: str) -> DataFrame:
    """Broken revision intervals in the published concordance history."""
    return integrity_violations(Tables(spark, root).concordance_history, "meshblock")



# ----------------------------------------------------------------------------------------
# Published layers against each other
# ----------------------------------------------------------------------------------------
def published_layer_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Meshblocks in only one of the production meshblock layer and the published
    concordance (rows in force), so the two published layers can be brought together."""
    t = Tables(spark, root)
    geom = t.mb_prod.select(F.col("code").alias("meshblock"), F.lit(1).alias("_g"), F.lit(0).alias("_c"))
    conc = L.published_concordance(t.concordance_history).where(F.col("meshblock").isNotNull()).select(
        "meshblock", F.lit(0).alias("_g"), F.lit(1).alias("_c")
    )
    sides = geom.unionByName(conc).groupBy("meshblock").agg(F.max("_g").alias("_g"), F.max("_c").alias("_c"))
    return sides.where(F.col("_g") != F.col("_c")).select(
        "meshblock", F.when(F.col("_g") == 1, F.lit("concordance")).otherwise(F.lit("geometry")).alias("missing_from")
    )


def published_ta_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Meshblocks whose authority code in the production layer differs (null-safe) from the
    one the published concordance gives them."""
    t = Tables(spark, root)
    prod = t.mb_prod.select(F.col("code").alias("meshblock"), F.col("ta_code").alias("layer_ta_code"))
    conc = L.published_concordance(t.concordance_history).select("meshblock", F.col("ta_code").alias("concordance_ta_code"))
    joined = prod.join(conc, "meshblock")
    return joined.where(~F.col("layer_ta_code").eqNullSafe(F.col("concordance_ta_code")))
