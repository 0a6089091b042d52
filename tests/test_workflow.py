"""Load, review, transfer and reject over a workspace, and the versioned store beneath."""

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from refsync.operators.history import as_of, current_rows
from refsync.plans import imports
from refsync.plans import layers as L
from refsync.plans import workflow as W
from refsync.schema import CONCORDANCE_COLUMNS, MESHBLOCK_COLUMNS
from refsync.sinks.store import TableStore
from tests.conftest import data_dir


def frozen(v):
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        return tuple(frozen(x) for x in v)
    return v


def rows(df, cols=None):
    return Counter(frozen(r) for r in (df.select(*cols) if cols else df).collect())


def test_transfer_reaches_complete_and_does_not_publish_twice(spark):
    folder = data_dir("sf0.001")
    ws = W.Workspace.open(spark, folder, tempfile.mkdtemp(prefix="refsync-test-"))
    statuses = {r["layer"]: r["status"] for r in W.load_all(ws).collect()}
    assert statuses == {"meshblock": "LOADED", "concordance": "LOADED", "territorial_authority": "LOADED"}
    history_before = ws.store.read("concordance_history")
    report = {r["layer"]: r for r in W.transfer_all(ws).collect()}
    assert {r["outcome"] for r in report.values()} == {"published"}
    after = {r["layer"]: r["status"] for r in W.import_status(ws).collect()}
    assert after == {"meshblock": "COMPLETE", "concordance": "COMPLETE", "territorial_authority": "COMPLETE"}
    assert {r["layer"]: r["changed"] for r in W.detect_changes(ws).collect()} == dict.fromkeys(after, False)
    versions = {name: ws.store.latest(name).version for name in ("meshblock", "concordance_history")}
    W.transfer_all(ws)
    assert {name: ws.store.latest(name).version for name in versions} == versions
    # The new history reads back the old revisions unchanged and the staged rows as current.
    history = ws.store.read("concordance_history")
    last_old = history_before.agg(F.max("rev_created")).first()[0]
    assert rows(as_of(history, last_old, CONCORDANCE_COLUMNS)) == rows(as_of(history_before, last_old, CONCORDANCE_COLUMNS))
    staged = ws.staged(L.CONCORDANCE).select(*CONCORDANCE_COLUMNS)
    assert rows(current_rows(history, CONCORDANCE_COLUMNS)) == rows(staged)
    assert rows(ws.store.read("meshblock"), MESHBLOCK_COLUMNS) == rows(ws.staged(L.MESHBLOCK), MESHBLOCK_COLUMNS)


def test_reject_drops_staging_and_keeps_production(spark):
    folder = data_dir("sf0.001")
    ws = W.Workspace.open(spark, folder, tempfile.mkdtemp(prefix="refsync-test-"))
    W.load(ws, L.MESHBLOCK)
    W.load(ws, L.CONCORDANCE)
    production = rows(ws.production(L.MESHBLOCK))
    out = {r["layer"]: (r["status"], r["staged_rows"]) for r in W.reject(ws).collect()}
    assert out == {k: ("BLANK", None) for k in ("meshblock", "concordance", "territorial_authority")}
    assert ws.staged(L.MESHBLOCK) is None and ws.staged(L.CONCORDANCE) is None
    assert rows(ws.production(L.MESHBLOCK)) == production
    W.reject(ws)


def test_refused_transfer_writes_nothing(spark):
    folder = data_dir("sf0.001")
    ws = W.Workspace.open(spark, folder, tempfile.mkdtemp(prefix="refsync-test-"))
    bad = spark.createDataFrame([("0000001", "001", 1.0, None), ("0000001", "002", 2.0, None)],
                                "code string, ta_code string, land_area_sqkm double, "
                                "shape array<array<array<struct<x:double,y:double>>>>")
    ws.store.write(L.MESHBLOCK.staging, bad, "duplicate keys")
    try:
        W.transfer(ws, L.MESHBLOCK)
        raise AssertionError("transfer should have been refused")
    except W.TransferRefused as err:
        assert "repeated_key" in str(err)
    assert ws.store.latest("meshblock") is None


def test_store_keeps_previous_version_until_log_row(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="refsync-test-"))
    store.write("t", spark.createDataFrame([(1,)], "a int"), "first")
    # A stopped write: data lands in a new folder but no log row names it.
    spark.createDataFrame([(2,)], "a int").write.parquet(f"{store.root}/t/v-stopped")
    assert [r["a"] for r in store.read("t").collect()] == [1]
    reopened = TableStore(spark, store.root)
    assert [r["a"] for r in reopened.read("t").collect()] == [1]
    reopened.drop("t")
    assert not TableStore(spark, store.root).exists("t")


def test_table_log_gives_every_commit_with_its_time(spark):
    import tempfile

    from refsync.sinks.store import TableStore

    root = tempfile.mkdtemp(prefix="refsync-test-")
    store = TableStore(spark, root)
    store.write("t", spark.range(3), "first")
    store.drop("t")
    for log in (store.log("t"), TableStore(spark, root).log("t")):
        rows = log.orderBy("version").collect()
        assert [(r["version"], r["comment"], r["location"] is None) for r in rows] == [(1, "first", False), (2, "dropped", True)]
        assert rows[0]["committed_at"] <= rows[1]["committed_at"]


def test_an_import_cycle_ends_blank_with_production_kept(spark):
    rows = imports.import_cycle(spark, data_dir("sf0.001")).collect()
    steps = {r["step_no"]: (r["step"], r["done"], r["overall_status"]) for r in rows}
    assert steps == {1: ("start", True, "BLANK"), 2: ("load", True, "LOADED"), 3: ("transfer", True, "COMPLETE"), 4: ("reject", True, "BLANK")}
    assert {r["action"] for r in rows if r["overall_status"] == "BLANK" and r["allowed"]} == {"load", "optional"}
    assert all(r["allowed"] for r in rows if r["overall_status"] != "BLANK") and len(rows) == 16


def test_a_second_unattended_run_finds_nothing_new(spark):
    rows = imports.unattended_reload(spark, data_dir("sf0.001")).collect()
    first, second = ({r["layer"]: (r["outcome"], r["status"]) for r in rows if r["run_no"] == n} for n in (1, 2))
    assert set(first.values()) == {("staged", "LOADED")} and set(second.values()) == {("unchanged", "BLANK")}


def test_a_step_out_of_turn_is_refused_and_writes_nothing(spark):
    ws = W.Workspace.open(spark, data_dir("sf0.001"), tempfile.mkdtemp(prefix="refsync-test-"))
    rows = W.run_steps(ws, ["transfer", "reject"]).collect()
    assert {(r["step"], r["done"], r["overall_status"]) for r in rows} == {("start", True, "BLANK"), ("transfer", False, "BLANK"), ("reject", False, "BLANK")}
    assert not any(ws.store.latest(name) for spec in ws.layers for name in (spec.staging, spec.production))


def test_a_rerun_skips_targets_that_are_published(spark):
    base = tempfile.mkdtemp(prefix="refsync-test-")
    publish = lambda targets: W.publish_many(spark, data_dir("sf0.001"), [f"{base}/{t}" for t in targets], f"{base}/source").collect()
    first, again = publish(["one"]), publish(["one", "two"])
    assert [tuple(r)[1:] for r in again] == 2 * [tuple(first[0])[1:]]
    assert [TableStore(spark, f"{base}/{t}").latest("meshblock").version for t in ("one", "two")] == [1, 1]
