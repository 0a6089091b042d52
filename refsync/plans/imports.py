"""Import jobs over a data folder: each takes ``(spark, root)`` where ``root`` holds the
landed tables, runs in a fresh workspace under the shared folder and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refsync.operators.diff import symmetric_difference, tables_differ
from refsync.operators.history import as_of, commit_revision, extend_history, next_revision, restore_revision, snapshot_changes
from refsync.plans import layers as L
from refsync.plans import workflow as W
from refsync.schema import CONCORDANCE_COLUMNS, MESHBLOCK_COLUMNS
from refsync.session import new_work_root
from refsync.sources.deliveries import complete_deliveries
from refsync.sources.tables import Tables


def _load(ws: W.Workspace, spec: L.LayerSpec) -> DataFrame:
    W.load(ws, spec)
    return ws.staged(spec)


def stage_meshblock_layer(spark: SparkSession, root: str) -> DataFrame:
    """Map, check and stage the meshblock delivery; bad rows go to the quarantine table."""
    return _load(W.Workspace.open(spark, root), L.MESHBLOCK)


def stage_concordance_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Stage the newest complete concordance delivery, quarantining lines that break the key."""
    ws = W.Workspace.open(spark, root)
    staged = _load(ws, L.CONCORDANCE)
    return L.stage_lines(L.delivery_lines(ws.tables.concordance_drops, None)).rows if staged is None else staged


def stage_ta_layer(spark: SparkSession, root: str) -> DataFrame:
    """Stage the authority delivery in degrees, shifted, and write its 0.05-degree grid."""
    return _load(W.Workspace.open(spark, root), L.AUTHORITY)


def import_status_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts and BLANK / LOADED / COMPLETE per layer, computed from the staged rows."""
    t = Tables(spark, root)
    mb = L.stage_meshblock(t.mb_drop).rows
    conc = L.stage_concordance(t.concordance_drops, t.drop_files).rows if L.newest_delivery(t.drop_files) else None
    parts = [
        L.layer_status("meshblock", t.mb_prod.select(*MESHBLOCK_COLUMNS), mb),
        L.layer_status("concordance", L.published_concordance(t.concordance_history), conc),
        L.unpublished_layer_status("territorial_authority", L.sound_rows(t.ta_drop, L.AUTHORITY)),
    ]
    return L.with_overall_status(parts[0].unionByName(parts[1]).unionByName(parts[2]))


def review_meshblock_changes(spark: SparkSession, root: str) -> DataFrame:
    """Which meshblock codes the staged delivery would add ('a'), update ('u') or delete ('d')."""
    t = Tables(spark, root)
    return L.review_meshblock(t.mb_prod, L.stage_meshblock(t.mb_drop).rows)


def review_concordance_changes(spark: SparkSession, root: str) -> DataFrame:
    """Which meshblocks the staged concordance would add, update or delete against the published one."""
    t = Tables(spark, root)
    changes = L.review_concordance(t.concordance_history, L.stage_concordance(t.concordance_drops, t.drop_files).rows)
    return changes if L.newest_delivery(t.drop_files) else changes.where(F.lit(False))


def change_notice(spark: SparkSession, root: str) -> DataFrame:
    """Stage both layers and write the per-layer, per-change counts for reviewers."""
    ws = W.Workspace.open(spark, root)
    W.load(ws, L.MESHBLOCK)
    W.load(ws, L.CONCORDANCE)
    return W.write_change_notice(ws)


def transfer_meshblocks(spark: SparkSession, root: str) -> DataFrame:
    """Stage and publish the meshblock layer, applying only the changed rows."""
    ws = W.Workspace.open(spark, root)
    W.load(ws, L.MESHBLOCK)
    return W.transfer(ws, L.MESHBLOCK).select(*MESHBLOCK_COLUMNS)


def commit_concordance_revision(spark: SparkSession, root: str) -> DataFrame:
    """Stage the newest concordance delivery and commit it as the next revision. Without a
    complete delivery the history stays as it is."""
    ws = W.Workspace.open(spark, root)
    if W.load(ws, L.CONCORDANCE) == "no_delivery":
        return ws.store.read("concordance_history")
    return W.transfer(ws, L.CONCORDANCE)


def reject_import(spark: SparkSession, root: str, work_root: str | None = None) -> DataFrame:
    """Reject the import held in ``work_root``: drop every staging table with its
    quarantine and grid tables and report the statuses (all BLANK). Without a workspace
    the layers are first staged in a new one, so the rejection has an import to drop."""
    ws = W.Workspace.open(spark, root, work_root)
    if work_root is None:
        for spec in ws.layers:
            W.load(ws, spec)
    return W.reject(ws)


def load_all_layers(spark: SparkSession, root: str) -> DataFrame:
    """Stage every layer from its newest delivery, send the change notice, and report the statuses."""
    return W.load_all(W.Workspace.open(spark, root))


def transfer_all_layers(spark: SparkSession, root: str) -> DataFrame:
    """Stage, then publish every layer whose checks pass, one revision per layer; report each layer."""
    ws = W.Workspace.open(spark, root)
    for spec in ws.layers:
        W.load(ws, spec)
    return W.transfer_all(ws)


def import_cycle(spark: SparkSession, root: str) -> DataFrame:
    """A whole import, load, transfer and reject, with the status and the allowed actions after each step."""
    return W.run_steps(W.Workspace.open(spark, root), ["load", "transfer", "reject"])


def unattended_reload(spark: SparkSession, root: str) -> DataFrame:
    """Two unattended runs, before and after the staged layers are published: what became of each
    layer, its staged rows and its status. The second run finds nothing new."""
    ws = W.Workspace.open(spark, root)
    W.load_all(ws)
    out = None
    for run in (1, 2):
        outcomes = spark.createDataFrame(W.reload_changed(ws), "layer string, outcome string")
        report = outcomes.join(W.import_status(ws), "layer").select(F.lit(run).alias("run_no"), "layer", "outcome", "staged_rows", "status")
        out = report if out is None else out.unionByName(report)
        if run == 1:
            W.transfer_all(ws)
    return out


def import_layer(spark: SparkSession, root: str, spec: L.LayerSpec) -> DataFrame:
    """Load, check and publish one layer from its spec: the published rows, and what happened to
    each (``change``: added, updated, or null)."""
    ws = W.Workspace.open(spark, root, layers=[spec])
    W.load(ws, spec)
    return W.transfer(ws, spec)


def detect_changed_layers(spark: SparkSession, root: str) -> DataFrame:
    """Per layer, whether staging differs from production at all (distinct rows, nulls equal)."""
    t = Tables(spark, root)
    mb = tables_differ(t.mb_prod.select(*MESHBLOCK_COLUMNS), L.stage_meshblock(t.mb_drop).rows)
    if L.newest_delivery(t.drop_files) is None:  # the concordance is not staged
        return mb.select(F.lit("meshblock").alias("layer"), "changed")
    conc = tables_differ(
        L.published_concordance(t.concordance_history),
        L.stage_concordance(t.concordance_drops, t.drop_files).rows.select(*CONCORDANCE_COLUMNS),
    )
    return mb.select(F.lit("meshblock").alias("layer"), "changed").unionByName(
        conc.select(F.lit("concordance").alias("layer"), "changed")
    )


def layer_symmetric_difference(spark: SparkSession, root: str) -> DataFrame:
    """Distinct concordance rows found only in production ('dest') or only in staging ('staged')."""
    t = Tables(spark, root)
    staged = L.stage_concordance(t.concordance_drops, t.drop_files).rows
    found = symmetric_difference(L.published_concordance(t.concordance_history), staged.select(*CONCORDANCE_COLUMNS))
    return found if L.newest_delivery(t.drop_files) else found.where(F.lit(False))


def staging_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The rows the meshblock and concordance staging set aside, with the first reason that applies."""
    t = Tables(spark, root)
    return L.stage_meshblock(t.mb_drop).quarantine.unionByName(
        L.stage_concordance(t.concordance_drops, t.drop_files).quarantine
    )


def commit_meshblock_revision(spark: SparkSession, root: str) -> DataFrame:
    """Production as revision 1 and the staged layer as revision 2, written to a new location."""
    ws = W.Workspace.open(spark, root)
    staged = _load(ws, L.MESHBLOCK)
    prod = ws.tables.mb_prod.select(*MESHBLOCK_COLUMNS)
    base = prod.select("*", F.lit(1).cast("long").alias("rev_created"), F.lit(None).cast("long").alias("rev_expired"))
    history = commit_revision(base, staged.select(*MESHBLOCK_COLUMNS), ["code"], MESHBLOCK_COLUMNS, 2)
    return ws.store.write("meshblock_history", history, "meshblock revision 2", revision=2)


def meshblock_history_as_of(spark: SparkSession, root: str, revision: int = 1) -> DataFrame:
    """The meshblock layer as it stood at ``revision`` of the geometry history that
    ``commit_meshblock_revision`` writes, read back from the written table: revision 1 is
    production before the delivery, revision 2 the staged delivery. The read is one filter
    on the revision columns, so it is a scan of the history with no shuffle."""
    history = commit_meshblock_revision(spark, root)
    return as_of(history, revision, MESHBLOCK_COLUMNS)


def meshblock_revision_churn_by_ta(spark: SparkSession, root: str) -> DataFrame:
    """Per authority, the meshblocks whose shape or land area changed from the first to the second
    revision of the geometry history. A changed meshblock has a row that ended at the second
    revision and one that began there; the rest of the history is not joined."""
    history = commit_meshblock_revision(spark, root)
    old = history.where("rev_expired = 2").select("code", F.col("shape").alias("_shape"), F.col("land_area_sqkm").alias("_area"))
    both = history.where("rev_created = 2").join(old, "code")
    shape, area = (~F.col(new).eqNullSafe(F.col(before)) for new, before in (("shape", "_shape"), ("land_area_sqkm", "_area")))
    moved = both.select("ta_code", shape.alias("_s"), area.alias("_a")).where("_s or _a")
    return moved.groupBy("ta_code").agg(F.count(F.lit(1)).alias("changed"), F.count_if("_s").alias("shape_changed"), F.count_if("_a").alias("area_changed"))


def restore_concordance_revision(spark: SparkSession, root: str, revision: int = 1004) -> DataFrame:
    """Publish the concordance as it stood at ``revision`` anew, in a history written to a new
    place. The log row that puts it in force comes last and names the restored revision."""
    ws = W.Workspace.open(spark, root)
    name = L.CONCORDANCE.production
    history = ws.store.read(name)
    number = next_revision(history)
    restored = restore_revision(history, L.CONCORDANCE.key, CONCORDANCE_COLUMNS, revision, number)
    return ws.store.write(name, restored, f"revision {revision} restored", revision=number, restored=revision)


def rebuild_history_from_deliveries(spark: SparkSession, root: str, work_root: str | None = None, at_once: int = 24) -> DataFrame:
    """Publish every complete delivery in date order as revisions 1, 2, ..., in a history of its
    own, never over the published one.

    ``at_once`` deliveries are worked out in one pass and committed together. A run that stopped
    is continued after the last committed revision when it is given the same ``work_root``; if an
    older delivery has landed since, so that the revisions' numbers no longer fit, it starts anew.
    """
    t, name = Tables(spark, root), "concordance_history_rebuilt"
    store = W.TableStore(spark, work_root or new_work_root(spark, "rebuild"))
    # One name per delivery, in order.
    files = [r["path"] for r in complete_deliveries(t.drop_files).orderBy("seq").select("path").collect()]
    latest = store.latest(name)
    done = latest.details["revisions"] if latest else 0
    if latest and latest.details["deliveries"] != files[:done]:
        done = 0
    columns = ", ".join(f"{c} string" for c in CONCORDANCE_COLUMNS)
    history = store.read(name) if done else spark.createDataFrame([], f"{columns}, rev_created long, rev_expired long")
    if not files:
        return store.write(name, history, "no complete delivery", revisions=0, deliveries=[])
    while done < len(files):
        last = min(done + at_once, len(files))
        snapshots = L.stage_all_deliveries(t.concordance_drops, t.drop_files, range(done + 1, last + 1))
        grown = extend_history(history, snapshots, ["meshblock"], CONCORDANCE_COLUMNS, done, last)
        history = store.write(name, grown, f"deliveries {done + 1} to {last}", revisions=last, deliveries=files[:last])
        done = last
    return history


def delivery_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per complete delivery after the first, how many meshblocks it added, changed or removed
    against the delivery before it."""
    t = Tables(spark, root)
    deliveries = complete_deliveries(t.drop_files)
    count = deliveries.count()
    snapshots = L.stage_all_deliveries(t.concordance_drops, t.drop_files)
    diffs = snapshot_changes(snapshots, ["meshblock"], CONCORDANCE_COLUMNS, "seq", count)
    dates = deliveries.select("seq", "drop_date")
    return diffs.groupBy("seq", "change").agg(F.count(F.lit(1)).alias("n")).join(dates, "seq").select(
        "drop_date", "change", "n"
    )


def grid_ta_layer(spark: SparkSession, root: str) -> DataFrame:
    """The staged authority shapes cut into pieces on the 0.05-degree grid, written next to
    the staged layer."""
    ws = W.Workspace.open(spark, root)
    W.load(ws, L.AUTHORITY)
    return ws.store.read(L.AUTHORITY.staging + W.GRID_SUFFIX)


def publish_to_targets(spark: SparkSession, root: str, copies: int = 2) -> DataFrame:
    """Publish the meshblock delivery to several identical destination stores."""
    base = new_work_root(spark, "targets")
    return W.publish_many(spark, root, [f"{base}/target-{i}" for i in range(1, copies + 1)])


# ----------------------------------------------------------------------------------------
# Follow-up refreshes
# ----------------------------------------------------------------------------------------
def authority_meshblock_counts(history: DataFrame, mb_prod: DataFrame) -> DataFrame:
    """Meshblocks and land area per authority and region of the published concordance."""
    current = L.published_concordance(history)
    areas = mb_prod.select(F.col("code").alias("meshblock"), "land_area_sqkm")
    return current.join(areas, "meshblock", "left").groupBy("ta_code", "region_code").agg(
        F.count(F.lit(1)).alias("meshblocks"), F.sum("land_area_sqkm").alias("land_area_sqkm")
    )


def meshblock_lookup(history: DataFrame, mb_prod: DataFrame) -> DataFrame:
    """Each production meshblock with the authority, region, ward and urban area it is
    published under (null when the concordance does not list it)."""
    current = L.published_concordance(history).select(
        F.col("meshblock").alias("code"), F.col("ta_code").alias("concordance_ta_code"), "region_code", "ward_code",
        "urban_code",
    )
    return mb_prod.select("code", "ta_code").join(current, "code", "left")


# The refreshes run after an import, in order: each builds a derived table from the
# published tables.
REFRESH_STEPS = [
    ("authority_meshblock_counts", authority_meshblock_counts),
    ("meshblock_lookup", meshblock_lookup),
]


def post_import_refresh(spark: SparkSession, root: str, steps=None) -> DataFrame:
    """Run the configured refreshes and report, per step, the table written and its rows."""
    t = Tables(spark, root)
    store = W.TableStore(spark, new_work_root(spark, "refresh"))
    rows = []
    for order, (name, step) in enumerate(steps or REFRESH_STEPS, start=1):
        written = store.write(name, step(t.concordance_history, t.mb_prod), f"refresh {name}")
        rows.append((order, name, store.location(name), written.count()))
    return spark.createDataFrame(rows, "step int, table_name string, location string, rows bigint")
