"""Staging, review and status of the imported layers.

A layer is described by a ``LayerSpec``: the delivered table, its column map and key, and the
production table. The import of ``refsync.plans.workflow`` works from nothing else, so a further
layer needs a spec and no code. ``LAYERS`` lists the three that every import handles: the
meshblock geometry layer, the meshblock concordance (published as a revision history) and the
territorial authorities (delivered in projected metres).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refsync.functions.geometry import shift_longitude
from refsync.functions.text import decimal_or_null
from refsync.operators.diff import diff_tables
from refsync.operators.geometry import NZTM, reproject
from refsync.operators.history import current_rows
from refsync.operators.mapping import ColumnMap, apply_mapping
from refsync.schema import CONCORDANCE_COLUMNS, CONCORDANCE_LINE_COLUMNS, MESHBLOCK_COLUMNS, OUTPUT_SRID
from refsync.sources.deliveries import complete_deliveries, newest_complete
from refsync.sources.tables import Tables

# Meshblock codes are at most seven characters.
MAX_CODE_LENGTH = 7

# Quarantine reasons, in the order they are given when several apply.
NULL_KEY, LONG_CODE, FAILED_CAST, REPEATED_KEY = "null_key", "long_code", "failed_cast", "repeated_key"

# Staging table names: the prefix plus the delivered table's name.
STAGING_PREFIX = "temp_"
QUARANTINE_SUFFIX = "_quarantine"

# A list of deliveries is broadcast to the line scan only up to this many entries; a longer
# list is joined by shuffling like any other table.
MAX_BROADCAST_DELIVERIES = 100_000

# Staging table names: the prefix plus the delivered table's name.
STAGING_PREFIX = "temp_"
STAGING = {"meshblock": "temp_mb_drop", "concordance": "temp_concordance", "territorial_authority": "temp_ta_drop"}
QUARANTINE_SUFFIX = "_quarantine"


@dataclass
class Staged:
    """A staging result: the rows to stage and the rows set aside with a reason."""

    rows: DataFrame
    quarantine: DataFrame


@dataclass(frozen=True)
class LayerSpec:
    """What the import needs to know about a layer.

    ``columns`` turns the table ``delivered`` into the layer and names its key, one column. Casts
    that give null where there was a value have failed. ``published`` are the columns that
    production holds and that are compared; ``landed`` is the table production starts from, if
    any. Rows set aside are known by ``row_id`` and ``code`` (the key unless named), both columns
    of the delivery. ``finish`` works on the mapped rows before they are staged. A layer whose
    deliveries are more than one table brings its own ``stage``, which gives the staged rows
    and details for the log, or nothing when no delivery is complete. With ``revisions`` the
    production table is a history; ``grid`` is the size of the cells that staged shapes are cut to.
    """

    name: str
    delivered: str
    production: str
    columns: ColumnMap
    published: Sequence[str]
    landed: str | None = None
    row_id: str = "ogc_fid"
    code: str | None = None
    max_key_length: int | None = None
    finish: Callable[[DataFrame], DataFrame] | None = None
    stage: Callable[[Tables], tuple[Staged, dict] | None] | None = None
    revisions: bool = False
    grid: float | None = None

    @property
    def staging(self) -> str:
        return STAGING_PREFIX + self.delivered

    @property
    def key(self) -> str:
        return self.columns.key[0]

    def converted(self, delivered_name: str) -> Column:
        """A delivered column after its cast, if it has one; a failed cast gives null."""
        name = self.columns.rename.get(delivered_name, delivered_name)
        value, cast = F.col(f"`{delivered_name}`"), self.columns.casts.get(name)
        return value if cast is None else cast(value) if callable(cast) else value.try_cast(cast)


# ----------------------------------------------------------------------------------------
# Layers delivered as one table
# ----------------------------------------------------------------------------------------
def _judged(delivered: DataFrame, spec: LayerSpec) -> tuple[DataFrame, DataFrame]:
    """Delivered rows that may be staged, with their key as ``_key``, and the keys that several
    rows carry. Rows that fail on their own are left to :func:`_own_reason`."""
    key = spec.converted(_delivered_key(spec))
    repeated = delivered.where(key.isNotNull()).groupBy(key.alias("_key")).count().where("count > 1").select("_key")
    return delivered.where(_own_reason(delivered, spec).isNull()).withColumn("_key", key), repeated


def _delivered_key(spec: LayerSpec) -> str:
    return next((old for old, new in spec.columns.rename.items() if new == spec.key), spec.key)


def _own_reason(delivered: DataFrame, spec: LayerSpec) -> Column:
    """Why a row cannot be staged whatever the others hold, or null."""
    key = F.col(f"`{_delivered_key(spec)}`")
    reason = F.when(key.isNull(), F.lit(NULL_KEY))
    if spec.max_key_length:
        reason = reason.when(F.length(key) > spec.max_key_length, F.lit(LONG_CODE))
    for name in delivered.columns:
        if spec.columns.rename.get(name, name) in spec.columns.casts:
            reason = reason.when(F.col(f"`{name}`").isNotNull() & spec.converted(name).isNull(), F.lit(FAILED_CAST))
    return reason


def sound_rows(delivered: DataFrame, spec: LayerSpec) -> DataFrame:
    """The delivered rows that staging keeps, as they were delivered."""
    sound, repeated = _judged(delivered, spec)
    return sound.join(repeated, "_key", "left_anti").select(*[F.col(f"`{c}`") for c in delivered.columns])


def stage_layer(delivered: DataFrame, spec: LayerSpec) -> Staged:
    """The rows to stage, and those set aside with their first quarantine reason.

    Repeated keys are counted without the other columns, so a shape moves only where a join needs
    it. Rows that fail on their own, those without a key among them, take part in no join.
    The repeated keys of a usual delivery are few; adaptive execution measures them and then
    sends them to the rows, which stay where they are.
    """
    rows = apply_mapping(sound_rows(delivered, spec), spec.columns, safe_casts=True)
    reason, code = _own_reason(delivered, spec), spec.code or _delivered_key(spec)

    def set_aside(failed: DataFrame, why: Column) -> DataFrame:
        return failed.select(F.lit(spec.name).alias("layer"), F.col(spec.row_id).alias("row_id"), F.col(code).alias("code"), why.alias("reason"))

    sound, repeated = _judged(delivered, spec)
    failed = set_aside(delivered.where(reason.isNotNull()), reason)
    again = set_aside(sound.join(repeated, "_key", "left_semi"), F.lit(REPEATED_KEY))
    return Staged(spec.finish(rows) if spec.finish else rows, failed.unionByName(again))


def in_degrees(rows: DataFrame) -> DataFrame:
    """Projected shapes as longitude and latitude, whole across the antimeridian."""
    degrees = reproject(rows, "shape", NZTM)
    return degrees.withColumn("shape", shift_longitude(F.col("shape"))).withColumn("srid", F.lit(OUTPUT_SRID))


MESHBLOCK = LayerSpec(
    name="meshblock", delivered="mb_drop", production="meshblock", landed="mb_prod",
    columns=ColumnMap(rename={"mb_code": "code", "geom": "shape"}, drop=("ogc_fid",), casts={"land_area_sqkm": decimal_or_null}, key=("code",)),
    published=MESHBLOCK_COLUMNS, max_key_length=MAX_CODE_LENGTH,
)
AUTHORITY = LayerSpec(
    name="territorial_authority", delivered="ta_drop", production="territorial_authority",
    columns=ColumnMap(rename={"geom": "shape"}, drop=("ta_code",), key=("ogc_fid",)),
    published=("ogc_fid", "ta_name", "shape", "srid"), code="ta_code", finish=in_degrees, grid=0.05,
)


def stage_meshblock(mb_drop: DataFrame) -> Staged:
    return stage_layer(mb_drop, MESHBLOCK)


def review_meshblock(mb_prod: DataFrame, staged: DataFrame) -> DataFrame:
    """Which codes the staged layer would add, update or delete in production."""
    return diff_tables(mb_prod.select(*MESHBLOCK_COLUMNS), staged, ["code"], code="change")


# ----------------------------------------------------------------------------------------
# Concordance layer
# ----------------------------------------------------------------------------------------
def newest_delivery(listing: DataFrame):
    """The newest complete delivery (``path, file_name, drop_date``) or None. The listing
    holds one row per landed file, so this is a small job; its answer becomes a literal
    filter that reaches the scan of the delivery lines."""
    return newest_complete(listing).first()


def delivery_lines(drops: DataFrame, delivery) -> DataFrame:
    """The landed lines of one delivery, with its ``delivery_date``."""
    if delivery is None:
        return drops.where(F.lit(False)).withColumn("delivery_date", F.lit(None).cast("date"))
    return drops.where(F.col("delivery_file") == F.lit(delivery["file_name"])).withColumn(
        "delivery_date", F.lit(delivery["drop_date"])
    )


def distinct_lines(lines: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Distinct lines (exact repeats collapse map-side), with ``row_id`` the first line
    number of each distinct line."""
    return lines.groupBy("delivery_file", "delivery_date", *(extra or []), *CONCORDANCE_LINE_COLUMNS).agg(
        F.min("line_no").alias("row_id")
    )


def lines_of_deliveries(drops: DataFrame, chosen: DataFrame) -> DataFrame:
    """The lines of the chosen deliveries (``delivery_file`` plus columns to carry). The
    chosen list has one row per delivery file; it is counted first and broadcast only
    when it is within ``MAX_BROADCAST_DELIVERIES``."""
    small = chosen.count() <= MAX_BROADCAST_DELIVERIES
    return drops.join(F.broadcast(chosen) if small else chosen, "delivery_file")


def classify_concordance_lines(lines: DataFrame) -> DataFrame:
    """Distinct delivery lines with their first quarantine reason (or null). Lines without a
    meshblock need no count, so they join by their line number, which spreads them."""
    group = ["delivery_file"] + (["seq"] if "seq" in lines.columns else [])
    counts = lines.where(F.col("meshblock").isNotNull()).groupBy(*group, "meshblock").agg(F.count(F.lit(1)).alias("_n"))
    spread = F.coalesce(F.col("meshblock"), F.concat(F.lit("\u0000"), F.col("row_id").cast("string")))
    rows = lines.withColumn("_key", spread).join(counts.withColumnRenamed("meshblock", "_key"), [*group, "_key"], "left")
    reason = (
        F.when(F.col("meshblock").isNull(), F.lit(NULL_KEY))
        .when(F.length("meshblock") > MAX_CODE_LENGTH, F.lit(LONG_CODE))
        .when(F.col("_n") > 1, F.lit(REPEATED_KEY))
    )
    return rows.select(*lines.columns, reason.alias("reason"))


def staged_concordance_rows(lines: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The lines staging keeps, by one aggregation per meshblock: a meshblock is kept when
    all its lines are the same line (repeats count once) and it is at most seven characters.
    Comparing the smallest and largest whole line per meshblock decides this without
    materialising the distinct lines."""
    extra = list(extra or [])
    others = [c for c in CONCORDANCE_LINE_COLUMNS if c != "meshblock"]
    line = F.struct(*[F.col(c) for c in others])
    per_key = (
        lines.where(F.col("meshblock").isNotNull() & (F.length("meshblock") <= MAX_CODE_LENGTH))
        .groupBy("delivery_file", "delivery_date", *extra, "meshblock")
        .agg(F.min(line).alias("_lo"), F.max(line).alias("_hi"))
    )
    kept = per_key.where(F.col("_lo").eqNullSafe(F.col("_hi")))
    return kept.select("meshblock", *[F.col(f"_lo.{c}").alias(c) for c in others], "delivery_date", *extra).select(
        *CONCORDANCE_LINE_COLUMNS, "delivery_date", *extra
    )


def stage_lines(lines: DataFrame) -> Staged:
    """Stage the lines of one delivery: the kept rows and the quarantined distinct lines."""
    classified = classify_concordance_lines(distinct_lines(lines))
    return Staged(
        staged_concordance_rows(lines),
        classified.where(F.col("reason").isNotNull()).select(
            F.lit("concordance").alias("layer"), "row_id", F.col("meshblock").alias("code"), "reason"
        ),
    )


def stage_concordance(drops: DataFrame, listing: DataFrame) -> Staged:
    """Stage the newest complete delivery: one row per meshblock of its distinct lines."""
    return stage_lines(delivery_lines(drops, newest_delivery(listing)))


def stage_all_deliveries(drops: DataFrame, listing: DataFrame, numbers: range | None = None) -> DataFrame:
    """Every complete delivery, or those with the given ``numbers``, staged by the same rules and
    tagged with its number ``seq`` in date order."""
    chosen = complete_deliveries(listing).select(
        F.col("file_name").alias("delivery_file"), F.col("drop_date").alias("delivery_date"), "seq"
    )
    if numbers is not None:
        chosen = chosen.where(F.col("seq").between(numbers.start, numbers.stop - 1))
    return staged_concordance_rows(lines_of_deliveries(drops, chosen), ["seq"])


def published_concordance(history: DataFrame) -> DataFrame:
    return current_rows(history, CONCORDANCE_COLUMNS)


def review_concordance(history: DataFrame, staged: DataFrame) -> DataFrame:
    """Which meshblocks the staged concordance would add, update or delete."""
    return diff_tables(published_concordance(history), staged.select(*CONCORDANCE_COLUMNS), ["meshblock"], code="change")


def stage_newest_concordance(tables: Tables) -> tuple[Staged, dict] | None:
    """The newest complete delivery, staged. Without one nothing is staged, which is not the same
    as staging an empty layer: publishing that would delete every row."""
    newest = newest_delivery(tables.drop_files)
    if newest is None:
        return None
    staged = stage_lines(delivery_lines(tables.concordance_drops, newest))
    return staged, {"delivery_file": newest["file_name"], "delivery_path": newest["path"], "delivery_date": str(newest["drop_date"])}


CONCORDANCE = LayerSpec(
    name="concordance", delivered="concordance", production="concordance_history", landed="concordance_history",
    columns=ColumnMap(key=("meshblock",)), published=CONCORDANCE_COLUMNS, max_key_length=MAX_CODE_LENGTH,
    stage=stage_newest_concordance, revisions=True,
)
LAYERS = (MESHBLOCK, CONCORDANCE, AUTHORITY)


# ----------------------------------------------------------------------------------------
# Territorial authority layer
# ----------------------------------------------------------------------------------------
def stage_authority(ta_drop: DataFrame) -> Staged:
    return stage_layer(ta_drop, AUTHORITY)


def reproject_authority(ta_drop: DataFrame) -> DataFrame:
    degrees = reproject(ta_drop.select("ogc_fid", "geom"), "geom", NZTM)
    return degrees.select("ogc_fid", F.col("geom").alias("shape"), F.lit(OUTPUT_SRID).alias("srid"))


# ----------------------------------------------------------------------------------------
# Import status
# ----------------------------------------------------------------------------------------
STATUS_RANK = {"BLANK": 0, "LOADED": 1, "COMPLETE": 2}


def layer_status(layer: str, dest: DataFrame, staged: DataFrame | None) -> DataFrame:
    """One row ``layer, dest_rows, staged_rows, status, status_rank``. COMPLETE when the
    distinct staged rows, on the destination's columns, equal the distinct destination rows.

    Counting and comparing share one aggregation: the two sides are tagged, unioned and
    grouped by the whole row (combined map-side before the shuffle), which yields per
    distinct row its count on each side; a second, global aggregate sums the counts and
    notes whether any distinct row is on one side only.
    """
    if staged is None:
        return dest.agg(F.count(F.lit(1)).alias("dest_rows")).select(
            F.lit(layer).alias("layer"), "dest_rows", F.lit(None).cast("long").alias("staged_rows"),
            F.lit("BLANK").alias("status"), F.lit(0).alias("status_rank"),
        )
    cols = [F.col(f"`{c}`") for c in dest.columns]
    tagged = dest.select(*cols, F.lit(1).alias("_d")).unionByName(staged.select(*cols, F.lit(0).alias("_d")))
    per_row = tagged.groupBy(*cols).agg(
        F.sum("_d").alias("_nd"), F.sum(1 - F.col("_d")).alias("_ns")
    )
    totals = per_row.agg(
        F.coalesce(F.sum("_nd"), F.lit(0)).cast("long").alias("dest_rows"),
        F.coalesce(F.sum("_ns"), F.lit(0)).cast("long").alias("staged_rows"),
        F.coalesce(F.bool_or((F.col("_nd") == 0) | (F.col("_ns") == 0)), F.lit(False)).alias("_changed"),
    )
    return totals.select(
        F.lit(layer).alias("layer"), "dest_rows", "staged_rows",
        F.when(F.col("_changed"), F.lit("LOADED")).otherwise(F.lit("COMPLETE")).alias("status"),
        F.when(F.col("_changed"), F.lit(1)).otherwise(F.lit(2)).alias("status_rank"),
    )


def unpublished_layer_status(layer: str, staged: DataFrame) -> DataFrame:
    """The status of a layer without a production table (counted as empty): COMPLETE only
    when nothing is staged. Only the staged rows are counted, so nothing is reprojected."""
    n = F.count(F.lit(1))
    return staged.agg(n.alias("staged_rows")).select(
        F.lit(layer).alias("layer"), F.lit(0).cast("long").alias("dest_rows"), "staged_rows",
        F.when(F.col("staged_rows") > 0, F.lit("LOADED")).otherwise(F.lit("COMPLETE")).alias("status"),
        F.when(F.col("staged_rows") > 0, F.lit(1)).otherwise(F.lit(2)).alias("status_rank"),
    )


def with_overall_status(statuses: DataFrame) -> DataFrame:
    """Add the least advanced status over all layers (one row per layer, a handful of rows)."""
    overall = F.min_by("status", "status_rank").over(Window.partitionBy())
    return statuses.select("layer", "dest_rows", "staged_rows", "status", "status_rank", overall.alias("overall_status"))


# What may be done at each overall status.
ACTIONS = ("load", "transfer", "reject", "optional")
ALLOWED = {"BLANK": ("load", "optional"), "LOADED": ACTIONS, "COMPLETE": ACTIONS}


def staging_checks(staged: DataFrame, key: str, max_length: int | None = None) -> dict[str, int]:
    """Counts of null keys, repeated keys and over-long codes in staged rows (one aggregate)."""
    per_key = staged.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    aggs = [
        F.sum(F.when(F.col(key).isNull(), F.col("_n")).otherwise(0)).alias("null_key"),
        F.sum(F.when(F.col(key).isNotNull() & (F.col("_n") > 1), 1).otherwise(0)).alias("repeated_key"),
    ]
    if max_length:
        aggs.append(F.sum(F.when(F.length(key) > max_length, F.col("_n")).otherwise(0)).alias("long_code"))
    row = per_key.agg(*aggs).first()
    return {k: int(row[k] or 0) for k in row.asDict()}
