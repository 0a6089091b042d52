"""The account edit feed: apply edits as they arrive and keep every store's account list
current, placing late edits by their request time.

Accounts are kept in hash buckets of their key, and so are the edits received so far and the
accounts each store began with. A micro-batch adds its edits (one sub-folder per batch, rewritten
whole on a replay), then re-decides only the accounts it touches, and reads only their buckets:
all edits of those names are classified again in request order, so an edit that arrives late
is placed before later ones and their outcomes change accordingly.

A batch rewrites only the buckets of the account list that its edits touch, into a new folder, and commits one log row that lists the folder
of every bucket (new ones for touched buckets, the previous ones for the rest), so readers
switch to the new list at once and a replayed batch is recognised and skipped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from refsync.operators import accounts as A
from refsync.sinks.store import TableStore

ACCOUNTS = "accounts"
KEY = ["store", "user_name"]
SCHEMA = "store string, user_name string"

# Buckets of the account list; a batch rewrites the buckets holding the accounts it edits.
BUCKETS = 64


def bucket_of(buckets: int = BUCKETS):
    return F.pmod(F.xxhash64(*[F.col(k) for k in KEY]), F.lit(buckets)).cast("int")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def _last_batch(store: TableStore) -> int:
    entry = store.latest(ACCOUNTS)
    return -1 if entry is None else int(entry.details.get("batch_id", -1))


def _parts(store: TableStore) -> dict[int, str]:
    entry = store.latest(ACCOUNTS)
    return {} if entry is None else {int(b): loc for b, loc in entry.details.get("parts", {}).items()}


def received_folder(store: TableStore) -> str:
    return f"{store.root}/received_edits"


def starting_folder(store: TableStore) -> str:
    return f"{store.root}/starting_accounts"


def _write_by_bucket(rows: DataFrame, folder: str) -> None:
    rows.withColumn("bucket", bucket_of()).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(folder)


def _read_parts(spark: SparkSession, locations: list[str]) -> DataFrame:
    if not locations:
        return spark.createDataFrame([], SCHEMA)
    return spark.read.schema(SCHEMA).parquet(*locations)


def _write_buckets(spark: SparkSession, store: TableStore, rows: DataFrame, touched: set[int], base: dict[int, str],
                   comment: str, batch_id: int) -> None:
    """Write ``rows`` (accounts of the ``touched`` buckets) into a new folder, one
    sub-folder per bucket, and commit the bucket list: touched buckets point at the new
    folder (or are gone when empty), the others keep their previous folder."""
    folder = f"{store.root}/{ACCOUNTS}/v-{uuid.uuid4().hex}"
    _write_by_bucket(rows, folder)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    written = {
        int(s.getPath().getName().split("=", 1)[1]): f"{folder}/{s.getPath().getName()}"
        for s in fs.listStatus(path)
        if s.getPath().getName().startswith("bucket=")
    }
    parts = {b: loc for b, loc in base.items() if b not in touched}
    parts.update({b: loc for b, loc in written.items() if b in touched})
    store.commit(ACCOUNTS, folder, comment, batch_id=batch_id, parts={str(b): v for b, v in parts.items()})


def process_batch(spark: SparkSession, store: TableStore, batch: DataFrame, batch_id: int) -> None:
    if batch_id <= _last_batch(store):
        return
    touched = batch.select(*KEY).distinct()
    # At most one row per bucket, so the set of touched buckets is bounded by BUCKETS.
    touched_buckets = {r[0] for r in touched.select(bucket_of()).distinct().collect()}
    if not touched_buckets:
        return
    _write_by_bucket(batch, f"{received_folder(store)}/batch={batch_id}")
    # Filters on the folders' own columns: files of other buckets are not read.
    of_these = F.col("bucket").isin(sorted(touched_buckets))
    received = spark.read.schema(f"{_ddl(batch)}, batch long, bucket int").parquet(received_folder(store))
    edits = received.where(of_these & (F.col("batch") <= batch_id)).drop("batch", "bucket").join(touched, KEY, "left_semi")
    started = spark.read.schema(f"{SCHEMA}, bucket int").parquet(starting_folder(store))
    starts = started.where(of_these).select(*KEY).join(touched, KEY, "left_semi")
    classified = A.classify_edits(edits, starts)
    last = classified.where(F.col("outcome") != A.IGNORED).groupBy(*KEY).agg(
        F.max_by("outcome", A.edit_order()).alias("_last")
    )
    parts = _parts(store)
    before = _read_parts(spark, [parts[b] for b in touched_buckets if b in parts])
    started = starts.select(*KEY).distinct().withColumn("_started", F.lit(True))
    decided = touched.join(last, KEY, "left").join(started, KEY, "left")
    exists = F.when(F.col("_last").isNull(), F.col("_started").isNotNull()).otherwise(F.col("_last").isin(A.ADD, A.EDIT))
    now = decided.where(exists).select(*KEY)
    after = before.join(touched, KEY, "left_anti").unionByName(now)
    _write_buckets(spark, store, after, touched_buckets, parts, f"edit batch {batch_id}", batch_id)


def start_edit_feed(spark: SparkSession, edit_stream: DataFrame, starting: DataFrame, store: TableStore,
                    checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the feed over a streaming table of edits; ``starting`` holds the accounts
    (``store, user_name``) the stores hold before any edit."""
    if store.latest(ACCOUNTS) is None:
        first = starting.select(*KEY).where(F.col("user_name").isNotNull()).distinct()
        _write_by_bucket(first, starting_folder(store))
        _write_buckets(spark, store, first, set(range(BUCKETS)), {}, "starting accounts", -1)
    writer = edit_stream.writeStream.foreachBatch(
        lambda batch, batch_id: process_batch(spark, store, batch, batch_id)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_accounts(store: TableStore) -> DataFrame:
    """The account list as of the last committed batch: ``store, user_name``."""
    return _read_parts(store.spark, sorted(_parts(store).values()))
