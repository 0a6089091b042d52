"""The reload stream and the edit feed: a restart from the checkpoint neither repeats nor
skips a file, and a replayed batch changes nothing. Listings, lines and edits below are
made up for the tests."""

import datetime as dt
import os
import tempfile


from refsync.sinks.store import TableStore
from refsync.streaming import accounts as feed
from refsync.streaming import reload

LISTING = "path string, arrived_at timestamp, size_bytes long"
LINES = ("delivery_file string, line_no long, meshblock string, ta_code string, ta_name string, region_code string, "
         "ward_code string, urban_code string")


def t(day):
    return dt.datetime(2025, 1, day)


def land(spark, folder, rows, schema, index):
    path = os.path.join(folder, f"arrival-{index:04d}")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path + "-tmp")
    part = [f for f in os.listdir(path + "-tmp") if f.endswith(".parquet")][0]
    os.rename(os.path.join(path + "-tmp", part), path + ".parquet")
    os.utime(path + ".parquet", (1_700_000_000 + index, 1_700_000_000 + index))


def test_reload_restarts_and_ignores_older_deliveries(spark):
    work = tempfile.mkdtemp(prefix="refsync-test-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    name = "Stats_Meshblock_concordance_{}.{}"
    drops = spark.createDataFrame(
        [
            (name.format("20240101", "zip"), 1, "0000001", "001", "A", "01", "00101", "U1"),
            (name.format("20250101", "zip"), 1, "0000001", "002", "B", "01", "00101", "U1"),
            (name.format("20250101", "zip"), 2, "0000002", "002", "B", "01", "00101", "U1"),
            (name.format("20230101", "zip"), 1, "0000009", "009", "Z", "09", "00909", "U9"),
        ],
        LINES,
    )
    batches = [
        [("/l/" + name.format("20240101", "zip"), t(1), 10), ("/l/" + name.format("20240101", "done"), t(2), 0)],
        [("/l/" + name.format("20250101", "zip"), t(3), 10), ("/l/junk.txt", t(3), 1)],
        [("/l/" + name.format("20250101", "done"), t(4), 0), ("/l/" + name.format("20230101", "zip"), t(5), 10)],
        [("/l/" + name.format("20230101", "done"), t(6), 0), ("/l/" + name.format("20250101", "zip"), t(7), 10)],
    ]
    store = TableStore(spark, os.path.join(work, "staging"))
    checkpoint = os.path.join(work, "checkpoint")
    for i, rows in enumerate(batches[:2]):
        land(spark, landing, rows, LISTING, i)

    def run():
        stream = spark.readStream.schema(LISTING).option("maxFilesPerTrigger", 1).parquet(landing)
        reload.start_reload(spark, stream, drops, store, checkpoint).awaitTermination()

    run()
    assert [r["meshblock"] for r in reload.staged_rows(store).collect()] == ["0000001"]
    for i, rows in enumerate(batches[2:], start=2):
        land(spark, landing, rows, LISTING, i)
    run()
    staged = sorted((r["meshblock"], r["ta_code"], str(r["delivery_date"])) for r in reload.staged_rows(store).collect())
    assert staged == [("0000001", "002", "2025-01-01"), ("0000002", "002", "2025-01-01")]
    decided = {r["file_name"][-12:-4]: r["outcome"] for r in reload.decisions(store).collect()}
    assert decided == {"20240101": "staged", "20250101": "staged", "20230101": "ignored"}
    version = store.latest(reload.STATE).version
    reload.process_batch(spark, store, drops, spark.createDataFrame(batches[3], LISTING), store.latest(reload.STATE).details["batch_id"])
    assert store.latest(reload.STATE).version == version


EDITS = ("edit_id long, requested_at timestamp, store string, action string, user_name string, password string, "
         "roles string, email string, organisation string, role string")


def test_edit_feed_places_late_edits_by_request_time(spark):
    work = tempfile.mkdtemp(prefix="refsync-test-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    starting = spark.createDataFrame([("db", "old")], "store string, user_name string")
    batches = [
        [(1, t(1), "db", "save", "new", None, "addr_user", None, None, None)],
        [(2, t(3), "db", "delete", "new", None, None, None, None, None),
         (3, t(4), "db", "delete", "old", None, None, None, None, None)],
        # requested before the delete of 'new' but received after it
        [(4, t(2), "db", "save", "new", None, "addr_admin", None, None, None),
         (5, t(5), "db", "save", "old", None, "addr_user", None, None, None)],
    ]
    for i, rows in enumerate(batches):
        land(spark, landing, rows, EDITS, i)
    store = TableStore(spark, os.path.join(work, "state"))
    stream = spark.readStream.schema(EDITS).option("maxFilesPerTrigger", 1).parquet(landing)
    feed.start_edit_feed(spark, stream, starting, store, os.path.join(work, "checkpoint")).awaitTermination()
    assert sorted(tuple(r) for r in feed.current_accounts(store).collect()) == [("db", "old")]
    version = store.latest(feed.ACCOUNTS).version
    feed.process_batch(spark, store, spark.createDataFrame(batches[2], EDITS), 2)
    assert store.latest(feed.ACCOUNTS).version == version
