"""Deliveries in a landing listing: which files are deliveries, their dates, completion
markers, late and replayed arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Concordance deliveries are zip files named with their delivery date.
DELIVERY_PATTERN = r"^Stats_Meshblock_concordance_(\d{8})\.zip\z"
DELIVERY_SUFFIX = ".zip"
MARKER_SUFFIX = ".done"


def file_name(path_col):
    return F.regexp_extract(path_col, r"([^/]*)$", 1)


def delivery_date(name_col, pattern: str = DELIVERY_PATTERN):
    """The date in a delivery's file name, or null when the name does not match or the
    eight digits are not a calendar date."""
    digits = F.regexp_extract(name_col, pattern, 1)
    parsed = F.try_to_date(F.when(name_col.rlike(pattern), digits), "yyyyMMdd")
    return F.when(F.date_format(parsed, "yyyyMMdd") == digits, parsed)


def marker_path(path_col):
    return F.regexp_replace(path_col, r"\.zip$", MARKER_SUFFIX)


def found_deliveries(listing: DataFrame, pattern: str = DELIVERY_PATTERN) -> DataFrame:
    """One row per distinct delivery path: ``path, file_name, drop_date, complete``. Each
    marker is mapped to the archive path it completes, so one aggregation over the listing
    finds both; the listing is one row per landed file, never delivery lines."""
    name = file_name(F.col("path"))
    is_marker = name.endswith(MARKER_SUFFIX)
    archive = F.when(is_marker, F.regexp_replace("path", r"\.done$", DELIVERY_SUFFIX)).otherwise(F.col("path"))
    per_path = listing.groupBy(archive.alias("path")).agg(
        F.bool_or(~is_marker).alias("_listed"), F.bool_or(is_marker).alias("complete")
    )
    return (
        per_path.where("_listed")
        .withColumn("file_name", file_name(F.col("path")))
        .withColumn("drop_date", delivery_date(F.col("file_name"), pattern))
        .where(F.col("drop_date").isNotNull())
        .select("path", "file_name", "drop_date", "complete")
    )


def discover_deliveries(listing: DataFrame, pattern: str = DELIVERY_PATTERN) -> DataFrame:
    """One row per distinct delivery path: ``path, file_name, drop_date, complete, newest``.

    A delivery is complete when the listing also holds its marker (the same path ending in
    '.done'); ``newest`` marks the complete delivery with the latest date.
    """
    found = found_deliveries(listing, pattern)
    newest = found.where("complete").agg(F.max_by("path", F.struct("drop_date", "path")).alias("_newest"))
    return (
        found.join(F.broadcast(newest), F.col("path") == F.col("_newest"), "left")
        .withColumn("newest", F.col("_newest").isNotNull())
        .select("path", "file_name", "drop_date", "complete", "newest")
    )


def newest_complete(listing: DataFrame, pattern: str = DELIVERY_PATTERN) -> DataFrame:
    """At most one row: the newest complete delivery's ``path, file_name, drop_date``,
    taken by one aggregate over the deliveries."""
    latest = found_deliveries(listing, pattern).where("complete").agg(
        F.max_by(F.struct("path", "file_name", "drop_date"), F.struct("drop_date", "path")).alias("_d")
    )
    return latest.where(F.col("_d").isNotNull()).select("_d.path", "_d.file_name", "_d.drop_date")


def complete_deliveries(listing: DataFrame, pattern: str = DELIVERY_PATTERN) -> DataFrame:
    """Complete deliveries numbered 1, 2, ... in date order (``seq``)."""
    found = found_deliveries(listing, pattern).where("complete")
    # One row per delivery file: a small table whatever the size of the deliveries.
    return found.withColumn("seq", F.row_number().over(Window.orderBy("drop_date", "path")))


def audit_listing(listing: DataFrame, pattern: str = DELIVERY_PATTERN) -> DataFrame:
    """Classify every distinct path: delivery, marker or rejected, with completeness,
    lateness and replays."""
    per_path = listing.groupBy("path").agg(
        F.min("arrived_at").alias("first_arrived"), F.countDistinct("arrived_at").alias("times_listed")
    )
    named = per_path.withColumn("file_name", file_name(F.col("path"))).withColumn(
        "_date", delivery_date(F.col("file_name"), pattern)
    )
    kind = (
        F.when(F.col("file_name").endswith(MARKER_SUFFIX), F.lit("marker"))
        .when(F.col("_date").isNotNull(), F.lit("delivery"))
        .otherwise(F.lit("rejected"))
    )
    named = named.withColumn("kind", kind).withColumn("drop_date", F.when(F.col("kind") == "delivery", F.col("_date")))
    markers = per_path.select(F.col("path").alias("_marker"), F.lit(True).alias("_has_marker"))
    named = named.join(markers, marker_path(F.col("path")) == F.col("_marker"), "left")
    is_delivery = F.col("kind") == "delivery"
    # A delivery is late when a delivery with a later date arrived before it. Deliveries
    # are few (one per file), so ordering them by date in one window is cheap.
    deliveries = named.where(is_delivery).select("path", "drop_date", "first_arrived")
    by_date = deliveries.groupBy("drop_date").agg(F.min("first_arrived").alias("_date_first"))
    running = by_date.withColumn(
        "_later_first",
        F.min("_date_first").over(Window.orderBy(F.col("drop_date").desc()).rowsBetween(Window.unboundedPreceding, -1)),
    ).select(F.col("drop_date").alias("_d"), "_later_first")
    named = named.join(running, F.col("drop_date") == F.col("_d"), "left")
    return named.select(
        "path",
        "file_name",
        "kind",
        "drop_date",
        "first_arrived",
        "times_listed",
        F.when(is_delivery, F.coalesce(F.col("_has_marker"), F.lit(False))).alias("complete"),
        F.when(is_delivery, F.coalesce(F.col("_later_first") < F.col("first_arrived"), F.lit(False))).alias("late"),
        (F.col("times_listed") > 1).alias("replayed"),
    )


def list_landing(spark, folder: str, pattern: str | None = None) -> DataFrame:
    """A landing listing (``path, arrived_at, size_bytes``) of every file below ``folder``,
    from file metadata only: the ``binaryFile`` source skips file contents when they are
    not selected. ``arrived_at`` is the file's modification time."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    files = reader.load(folder)
    return files.select(
        F.regexp_replace("path", "^file:", "").alias("path"),
        F.col("modificationTime").alias("arrived_at"),
        F.col("length").alias("size_bytes"),
    )
