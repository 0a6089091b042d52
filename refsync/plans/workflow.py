"""The import workflow: load (stage), review, transfer (publish) and reject, over a
workspace that keeps production and staging tables in a versioned store.

Every step works on any layer that has a ``LayerSpec``. Production starts as the landed
production tables, read in place; every write goes to the workspace's own folder, so the landed
data is never changed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from refsync.operators.diff import ADDED, DELETED, UPDATED, diff_tables, merge_changes, tables_differ
from refsync.operators.geometry import grid_layer
from refsync.operators.history import commit_revision, current_rows, next_revision
from refsync.plans import layers as L
from refsync.plans.layers import LAYERS, LayerSpec
from refsync.session import ensure_checkpoint_dir, new_work_root
from refsync.sinks.store import TableStore
from refsync.sources.tables import Tables

# The suffix of the grid table written next to a staging table.
GRID_SUFFIX = "_grid"


class TransferRefused(RuntimeError):
    """A staged layer failed a check, so nothing was written."""


@dataclass
class Workspace:
    spark: SparkSession
    tables: Tables
    store: TableStore
    layers: Sequence[LayerSpec] = LAYERS

    @classmethod
    def open(cls, spark: SparkSession, root: str, work_root: str | None = None, layers: Sequence[LayerSpec] = LAYERS) -> "Workspace":
        """A workspace over the landed tables in ``root``, new unless ``work_root`` holds one."""
        tables = Tables(spark, root)
        landed = {spec.production: tables.path(spec.landed) for spec in layers if spec.landed}
        ensure_checkpoint_dir(spark)
        return cls(spark, tables, TableStore(spark, work_root or new_work_root(spark, "import"), initial=landed), layers)

    def staged(self, spec: LayerSpec) -> DataFrame | None:
        return self.store.read(spec.staging) if self.store.exists(spec.staging) else None

    def production(self, spec: LayerSpec) -> DataFrame | None:
        """The published rows of a layer; nothing while it has no production table."""
        if not self.store.exists(spec.production):
            return None
        table = self.store.read(spec.production)
        return current_rows(table, spec.published) if spec.revisions else table.select(*spec.published)

    def compared(self, spec: LayerSpec) -> tuple[DataFrame, DataFrame]:
        """Production, empty if there is none, and the staged rows, on the same columns."""
        staged = self.staged(spec)
        if staged is None:
            raise LookupError(f"{spec.name} is not staged")
        staged, production = staged.select(*spec.published), self.production(spec)
        return staged.where(F.lit(False)) if production is None else production, staged


# ----------------------------------------------------------------------------------------
# Load
# ----------------------------------------------------------------------------------------
def load(ws: Workspace, spec: LayerSpec, only_changed: bool = False) -> str:
    """Stage a layer's delivery: 'staged', 'no_delivery' when none is complete or, with
    ``only_changed``, 'unchanged' when it equals production.

    Quarantine and grid tables are written first and the staging table's log row last, so a
    stop part-way leaves the layer as it was.
    """
    found = spec.stage(ws.tables) if spec.stage else (L.stage_layer(getattr(ws.tables, spec.delivered), spec), {})
    if found is None:
        return "no_delivery"
    staged, details = found
    where = ws.store.save(spec.staging, staged.rows)
    rows = ws.spark.read.parquet(where)
    if only_changed:
        production = ws.production(spec)
        changed = rows.head(1) if production is None else tables_differ(production, rows.select(*spec.published)).first()["changed"]
        if not changed:
            return "unchanged"
    comment = f"{spec.name} delivery"
    ws.store.write(spec.staging + L.QUARANTINE_SUFFIX, staged.quarantine, comment)
    if spec.grid:
        ws.store.write(spec.staging + GRID_SUFFIX, grid_layer(rows, spec.key, "shape", spec.grid), f"grid {spec.grid}")
    ws.store.commit(spec.staging, where, comment, **details)
    return "staged"


def load_all(ws: Workspace) -> DataFrame:
    """Stage every layer, send the change notice and return the import statuses."""
    for spec in ws.layers:
        load(ws, spec)
    write_change_notice(ws)
    return import_status(ws)


# ----------------------------------------------------------------------------------------
# Review
# ----------------------------------------------------------------------------------------
def import_status(ws: Workspace) -> DataFrame:
    """Row counts and status of every layer, and the least advanced status over all."""
    parts = []
    for spec in ws.layers:
        production, staged = ws.production(spec), ws.staged(spec)
        if production is not None:
            parts.append(L.layer_status(spec.name, production, staged))
        elif staged is not None:
            parts.append(L.unpublished_layer_status(spec.name, staged))
        else:
            parts.append(ws.spark.range(1).select(
                F.lit(spec.name).alias("layer"), F.lit(0).cast("long").alias("dest_rows"), F.lit(None).cast("long").alias("staged_rows"),
                F.lit("BLANK").alias("status"), F.lit(0).alias("status_rank")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return L.with_overall_status(out)


def changes(ws: Workspace, spec: LayerSpec) -> DataFrame:
    """Which keys the staged layer would add, update or delete in production."""
    production, staged = ws.compared(spec)
    return diff_tables(production, staged, [spec.key])


def change_summary(ws: Workspace, layers: Sequence[LayerSpec] = (L.MESHBLOCK, L.CONCORDANCE)) -> DataFrame:
    """Per layer and change code, the number of changed keys; codes without rows are omitted."""
    out = ws.spark.createDataFrame([], "layer string, change string, n bigint")
    for spec in layers:
        if ws.staged(spec) is not None:
            counts = changes(ws, spec).groupBy("change").agg(F.count(F.lit(1)).alias("n"))
            out = out.unionByName(counts.select(F.lit(spec.name).alias("layer"), "change", "n"))
    return out


def write_change_notice(ws: Workspace) -> DataFrame:
    """The table a reviewer notification carries, written for the notification step."""
    return ws.store.write("change_notice", change_summary(ws), "change notice")


def detect_changes(ws: Workspace) -> DataFrame:
    """Per staged layer, whether it differs from production at all."""
    out = ws.spark.createDataFrame([], "layer string, changed boolean")
    for spec in ws.layers:
        if ws.staged(spec) is not None:
            out = out.unionByName(tables_differ(*ws.compared(spec)).select(F.lit(spec.name).alias("layer"), "changed"))
    return out


# ----------------------------------------------------------------------------------------
# Transfer and reject
# ----------------------------------------------------------------------------------------
_COUNTS = {"added": ADDED, "updated": UPDATED, "deleted": DELETED}


def _count_changes(column: str = "change") -> list:
    return [F.count_if(F.col(column) == code).alias(name) for name, code in _COUNTS.items()]


def check_staged(ws: Workspace, spec: LayerSpec) -> list[str]:
    """Names of the checks the staged rows fail: null keys, repeated keys, long codes. A
    layer that is not staged fails as such."""
    staged = ws.staged(spec)
    if staged is None:
        return ["nothing staged"]
    return [name for name, n in L.staging_checks(staged, spec.key, spec.max_key_length).items() if n > 0]


def transfer(ws: Workspace, spec: LayerSpec, comment: str | None = None) -> DataFrame:
    """Publish a staged layer by applying only the changed rows, and return production.

    A layer with revisions gets the next one. Otherwise the new table also holds, as ``change``,
    what this publication did to each row. The log row, with the counts of added, updated and
    deleted keys, comes last; rows that are published already are not published again.
    """
    failed = check_staged(ws, spec)
    if failed:
        raise TransferRefused(f"{spec.name} refused: {', '.join(failed)}")
    staging, latest = ws.store.location(spec.staging), ws.store.latest(spec.production)
    if latest is not None and latest.details.get("staging_location") == staging:
        return ws.store.read(spec.production)
    merged = merge_changes(*ws.compared(spec), [spec.key])
    details = {"staging_location": staging}
    if spec.revisions:
        history = ws.store.read(spec.production)
        details["revision"] = next_revision(history)
        # Codes only, and used several times.
        merged = merged.checkpoint(eager=True)
        new = commit_revision(history, ws.staged(spec), [spec.key], spec.published, details["revision"], merged=merged)
        counts = merged.agg(*_count_changes()).first().asDict()
        where = ws.store.save(spec.production, new)
    else:
        # The changes are counted while the new table is written, so shapes are joined once.
        seen = Observation()
        where = ws.store.save(spec.production, merged.observe(seen, *_count_changes()).where(F.coalesce(F.col("change") != DELETED, F.lit(True))))
        counts = seen.get
    date = ws.store.latest(spec.staging)
    date = date and date.details.get("delivery_date")
    ws.store.commit(spec.production, where, comment or f"{spec.name} delivery {date or ''}".strip(), **details, **{k: counts[k] or 0 for k in _COUNTS})
    return ws.store.read(spec.production)


def transfer_all(ws: Workspace) -> DataFrame:
    """Publish every staged layer whose checks pass; report what each layer did."""
    rows = []
    for spec in ws.layers:
        if ws.staged(spec) is None:
            continue
        try:
            transfer(ws, spec)
        except TransferRefused:
            rows.append((spec.name, "refused", 0, 0, 0))
        else:
            details = ws.store.latest(spec.production).details
            rows.append((spec.name, "published", *(details[k] for k in _COUNTS)))
    return ws.spark.createDataFrame(rows, "layer string, outcome string, added bigint, updated bigint, deleted bigint")


def drop_staging(ws: Workspace) -> None:
    """Drop every staging table and its quarantine and grid tables; production is untouched."""
    for spec in ws.layers:
        for suffix in ("", L.QUARANTINE_SUFFIX, GRID_SUFFIX):
            ws.store.drop(spec.staging + suffix, "rejected")


def reject(ws: Workspace) -> DataFrame:
    """Drop the staging tables and report the statuses."""
    drop_staging(ws)
    return import_status(ws).select("layer", "status", "dest_rows", "staged_rows")


# ----------------------------------------------------------------------------------------
# Whole runs
# ----------------------------------------------------------------------------------------
STEPS = {"load": load_all, "transfer": transfer_all, "reject": reject}


def run_steps(ws: Workspace, steps: Sequence[str]) -> DataFrame:
    """Run steps of an import in turn, each only if the status allows it, and report after each
    the status and what may be done next: ``step_no, step, done, overall_status, action, allowed``.

    A step whose turn comes when its action is not allowed is refused before it writes anything.
    The report begins with the state before the first step, as step 'start'.
    """
    overall = lambda: import_status(ws).first()["overall_status"]
    status, rows = overall(), []
    for number, step in enumerate(["start", *steps], start=1):
        done = step == "start" or step in L.ALLOWED[status]
        if done and step in STEPS:
            STEPS[step](ws)
            status = overall()
        rows += [(number, step, done, status, action, action in L.ALLOWED[status]) for action in L.ACTIONS]
    return ws.spark.createDataFrame(rows, "step_no int, step string, done boolean, overall_status string, action string, allowed boolean")


def reload_changed(ws: Workspace) -> list[tuple[str, str]]:
    """An unattended run: drop the old staging tables, stage only the layers whose delivery
    differs from production, and send the change notice. Gives each layer's outcome."""
    drop_staging(ws)
    outcomes = [(spec.name, load(ws, spec, only_changed=True)) for spec in ws.layers]
    write_change_notice(ws)
    return outcomes


def publish_many(spark: SparkSession, root: str, targets: Sequence[str], work_root: str | None = None) -> DataFrame:
    """Stage the meshblock delivery once, then apply it to each of several identically
    configured destination stores. Not atomic across targets: each target is published on its
    own. A rerun with the same ``work_root`` keeps the staging of the first run and skips the
    targets that already hold it."""
    spec = L.MESHBLOCK
    source = Workspace.open(spark, root, work_root, [spec])
    if source.staged(spec) is None:
        load(source, spec)
    rows = []
    for target in targets:
        landed = {spec.production: source.tables.path(spec.landed), spec.staging: source.store.location(spec.staging)}
        ws = Workspace(spark, source.tables, TableStore(spark, target, initial=landed), [spec])
        transfer(ws, spec, f"{spec.name} transfer to {target}")
        details = ws.store.latest(spec.production).details
        rows.append((target, spec.name, *(details[k] for k in _COUNTS)))
    return spark.createDataFrame(rows, "target string, layer string, added bigint, updated bigint, deleted bigint")
