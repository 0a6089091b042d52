"""The unattended reload: watch the landing listing as a stream and keep the concordance
staging table equal to the newest complete delivery.

Each micro-batch of listing rows updates a small per-delivery state table (first arrival of
the archive and of its completion marker, and what was decided). A delivery completes when
the later of the two has arrived; completed deliveries are taken in completion order and
staged only when their date is later than the staged one's. Late older deliveries, replays,
incomplete deliveries and names that do not match are recorded and never staged. Nothing
is ever published.

Batch outputs are written to new folders and committed by a log row that names the batch,
so a replayed batch is recognised and skipped, and a stop part-way leaves the previous
state in force.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from refsync.plans import layers as L
from refsync.schema import CONCORDANCE_LINE_COLUMNS
from refsync.sinks.store import TableStore
from refsync.sources.deliveries import DELIVERY_PATTERN, MARKER_SUFFIX, delivery_date, file_name

STATE = "reload_deliveries"
STAGING = L.CONCORDANCE.staging
STATE_SCHEMA = (
    "path string, file_name string, drop_date date, zip_arrived timestamp, done_arrived timestamp, "
    "completed_at timestamp, outcome string, reason string, batch_id long"
)


def _last_batch(store: TableStore) -> int:
    entry = store.latest(STATE)
    return -1 if entry is None else int(entry.details.get("batch_id", -1))


def _state(spark: SparkSession, store: TableStore) -> DataFrame:
    if store.exists(STATE):
        return store.read(STATE)
    return spark.createDataFrame([], STATE_SCHEMA)


def arrivals(listing: DataFrame, pattern: str = DELIVERY_PATTERN) -> DataFrame:
    """First arrival of each delivery archive and of its marker in a batch of listing rows:
    ``path`` (the archive's), ``file_name, drop_date, zip_arrived, done_arrived``."""
    named = listing.select("path", "arrived_at", file_name(F.col("path")).alias("_name"))
    is_marker = F.col("_name").endswith(MARKER_SUFFIX)
    archive_path = F.when(is_marker, F.regexp_replace("path", "\\.done$", ".zip")).otherwise(F.col("path"))
    archive_name = file_name(archive_path)
    rows = named.select(
        archive_path.alias("path"),
        archive_name.alias("file_name"),
        delivery_date(archive_name, pattern).alias("drop_date"),
        F.when(~is_marker, F.col("arrived_at")).alias("_zip"),
        F.when(is_marker, F.col("arrived_at")).alias("_done"),
    ).where(F.col("drop_date").isNotNull())
    return rows.groupBy("path", "file_name", "drop_date").agg(
        F.min("_zip").alias("zip_arrived"), F.min("_done").alias("done_arrived")
    )


def process_batch(spark: SparkSession, store: TableStore, drops: DataFrame, batch: DataFrame, batch_id: int) -> None:
    """Apply one micro-batch of listing rows; a batch at or before the last committed one
    is skipped."""
    if batch_id <= _last_batch(store):
        return
    old = _state(spark, store)
    new = arrivals(batch)
    merged = (
        old.select("path", "file_name", "drop_date", "zip_arrived", "done_arrived", "outcome", "reason", "batch_id")
        .unionByName(new.select("*", F.lit(None).cast("string").alias("outcome"), F.lit(None).cast("string").alias("reason"),
                                F.lit(None).cast("long").alias("batch_id")))
        .groupBy("path", "file_name", "drop_date")
        .agg(
            F.min("zip_arrived").alias("zip_arrived"),
            F.min("done_arrived").alias("done_arrived"),
            F.max("outcome").alias("outcome"),
            F.max("reason").alias("reason"),
            F.max("batch_id").alias("batch_id"),
        )
        .withColumn("completed_at", F.greatest("zip_arrived", "done_arrived"))
        .withColumn("completed_at", F.when(F.col("zip_arrived").isNotNull() & F.col("done_arrived").isNotNull(),
                                           F.col("completed_at")))
    )
    # The deliveries completed by this batch: one row per delivery file, a handful per batch.
    fresh = merged.where(F.col("completed_at").isNotNull() & F.col("outcome").isNull()).orderBy("completed_at", "path").collect()
    # The staged date as of the last committed batch (not the staging log, which a stopped
    # attempt of this batch may already have moved).
    committed = store.latest(STATE)
    current = committed.details.get("staged_date") if committed else None
    decisions, chosen = {}, None
    for row in fresh:
        date = row["drop_date"].isoformat()
        if current is None or date > current:
            decisions[row["path"]] = ("staged", f"newer than the staged delivery {current}" if current else "nothing staged")
            current, chosen = date, row
        else:
            decisions[row["path"]] = ("ignored", f"not newer than the staged delivery {current}")
    if chosen is not None:
        result = L.stage_lines(L.delivery_lines(drops, chosen))
        store.write(STAGING + L.QUARANTINE_SUFFIX, result.quarantine, f"reload batch {batch_id}")
        store.write(STAGING, result.rows, f"reload batch {batch_id}", delivery_file=chosen["file_name"],
                    delivery_date=chosen["drop_date"].isoformat(), batch_id=batch_id)
    if decisions:
        decided = spark.createDataFrame([(p, o, r) for p, (o, r) in decisions.items()],
                                        "_path string, _outcome string, _reason string")
        merged = merged.join(F.broadcast(decided), F.col("path") == F.col("_path"), "left").select(
            *[c for c in merged.columns if c not in ("outcome", "reason", "batch_id")],
            F.coalesce("outcome", "_outcome").alias("outcome"),
            F.coalesce("reason", "_reason").alias("reason"),
            F.when(F.col("_outcome").isNotNull(), F.lit(batch_id)).otherwise(F.col("batch_id")).cast("long").alias("batch_id"),
        )
    # The state row names the batch and is written last: it commits the batch.
    store.write(STATE, merged.select(*[f.split(" ")[0] for f in STATE_SCHEMA.split(", ")]), f"reload batch {batch_id}",
                batch_id=batch_id, staged_date=current)


def start_reload(spark: SparkSession, listing_stream: DataFrame, drops: DataFrame, store: TableStore,
                 checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the reload over a streaming listing (``path, arrived_at, ...``)."""
    writer = (
        listing_stream.writeStream.foreachBatch(lambda batch, batch_id: process_batch(spark, store, drops, batch, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def staged_rows(store: TableStore) -> DataFrame:
    """The staging table as the reload left it; empty while no delivery was complete."""
    if not store.exists(STAGING):
        return store.spark.createDataFrame([], ", ".join(f"{c} string" for c in CONCORDANCE_LINE_COLUMNS) + ", delivery_date date")
    return store.read(STAGING)


def decisions(store: TableStore) -> DataFrame:
    """Per completed delivery: whether it was staged or ignored, and why."""
    return store.read(STATE).where(F.col("outcome").isNotNull())
