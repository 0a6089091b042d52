"""Revision histories: rows carry ``rev_created`` and ``rev_expired`` (null while current).

A revision is committed by expiring the current rows of changed or deleted keys and adding
the new rows of added or changed keys; older revisions stay readable by filter. All steps
are joins and windows partitioned by key, so they scale with the table, and a key's rows
are bounded by its number of revisions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refsync.operators.diff import ADDED, DELETED, UPDATED, merge_changes

_FOREVER = (1 << 63) - 1


def current_rows(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    return history.where(F.col("rev_expired").isNull()).select(*columns)


def as_of(history: DataFrame, revision: int | Column, columns: Sequence[str]) -> DataFrame:
    """The rows in force at ``revision``."""
    r = revision if isinstance(revision, Column) else F.lit(revision)
    live = (F.col("rev_created") <= r) & (F.col("rev_expired").isNull() | (F.col("rev_expired") > r))
    return history.where(live).select(*columns)


def next_revision(history: DataFrame) -> int:
    """One more than the greatest revision named in the history (1 for an empty one)."""
    row = history.agg(F.greatest(F.max("rev_created"), F.max("rev_expired")).alias("r")).first()
    return int(row["r"] or 0) + 1


# Keys expired by one revision are broadcast to the history scan up to this many; more
# are joined by shuffling the history on the key.
MAX_BROADCAST_KEYS = 1_000_000


def commit_revision(history: DataFrame, staged: DataFrame, keys: Sequence[str], columns: Sequence[str],
                    revision: int, changes: DataFrame | None = None, code: str = "change",
                    merged: DataFrame | None = None) -> DataFrame:
    """The whole history after committing ``staged`` as ``revision``.

    ``merged`` (from ``merge_changes`` of the current rows and ``staged``) supplies both the
    change codes and the new rows, so the staged rows are not joined a second time.
    The keys to expire are counted; when they are few (the usual case: a revision changes
    a small share of a large history) they are broadcast, so the history is rewritten
    without being shuffled.
    """
    keys = list(keys)
    data_cols = [c for c in columns if c not in keys]
    if merged is None and changes is None:
        merged = merge_changes(current_rows(history, columns), staged, keys, data_cols, code=code)
    if merged is not None:
        changes = merged.where(F.col(code).isNotNull())
        added_rows = merged.where(F.col(code).isin(ADDED, UPDATED)).select(*columns)
    else:
        new_keys = changes.where(F.col(code).isin(ADDED, UPDATED)).select(*keys)
        added_rows = staged.join(new_keys, keys, "left_semi").select(*columns)
    gone = changes.where(F.col(code).isin(UPDATED, DELETED)).select(*keys, F.lit(True).alias("_gone"))
    if gone.count() <= MAX_BROADCAST_KEYS:
        gone = F.broadcast(gone)
    expired = history.join(gone, keys, "left").select(
        *columns,
        "rev_created",
        F.when(F.col("_gone") & F.col("rev_expired").isNull(), F.lit(revision).cast("long"))
        .otherwise(F.col("rev_expired"))
        .alias("rev_expired"),
    )
    added = added_rows.select(
        *columns, F.lit(revision).cast("long").alias("rev_created"), F.lit(None).cast("long").alias("rev_expired")
    )
    return expired.unionByName(added)


def history_from_snapshots(snapshots: DataFrame, keys: Sequence[str], columns: Sequence[str],
                           seq: str = "seq", last_seq: int | Column | None = None) -> DataFrame:
    """The history that committing snapshots 1..N in turn would leave, computed at once.

    ``snapshots`` holds every snapshot's rows tagged with its number ``seq`` (at most one
    row per key and snapshot). A key's row starts a new revision when the key was absent
    from the snapshot before or its values changed, and expires at the first later snapshot
    where it is absent or changed. Snapshot ``i`` is revision ``i``, so a snapshot that
    changes nothing keeps its number and adds no rows.
    """
    keys = list(keys)
    data_cols = [c for c in columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(seq)
    prev = snapshots.select(*columns, seq)
    for c in data_cols:
        prev = prev.withColumn(f"_p_{c}", F.lag(c).over(w))
    prev = prev.withColumn("_p_seq", F.lag(seq).over(w))
    same_as_prev = F.lit(True)
    for c in data_cols:
        same_as_prev = same_as_prev & F.col(c).eqNullSafe(F.col(f"_p_{c}"))
    starts = prev.withColumn("_start", (F.col("_p_seq").isNull()) | (F.col("_p_seq") != F.col(seq) - 1) | ~same_as_prev)
    # A run is a stretch of consecutive snapshots with the same values; number the runs.
    runs = starts.withColumn("_run", F.sum(F.col("_start").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    spans = runs.groupBy(*keys, "_run").agg(
        F.min(seq).alias("rev_created"),
        F.max(seq).alias("_last"),
        *[F.first(c, ignorenulls=False).alias(c) for c in data_cols],
    )
    if last_seq is None:
        last_seq = snapshots.agg(F.max(seq)).first()[0]
    last = last_seq if isinstance(last_seq, Column) else F.lit(last_seq)
    return spans.select(
        *columns,
        F.col("rev_created").cast("long").alias("rev_created"),
        F.when(F.col("_last") < last, F.col("_last") + 1).cast("long").alias("rev_expired"),
    )


def extend_history(history: DataFrame, snapshots: DataFrame, keys: Sequence[str], columns: Sequence[str], done: int, last: int, seq: str = "seq") -> DataFrame:
    """``history``, which holds revisions 1 to ``done``, after committing the snapshots up to ``last``
    in turn. ``snapshots`` holds those after ``done`` only; with ``done`` 0 the history is new."""
    current = history.where("rev_expired is null")
    base = current.select(*columns, F.lit(done).cast("int").alias(seq))
    spans = history_from_snapshots(base.unionByName(snapshots.select(*columns, F.col(seq).cast("int").alias(seq))), keys, columns, seq, last)
    # What held at the start keeps the revision that created it.
    first = current.select(*keys, F.col("rev_created").alias("_first"))
    created = F.when(F.col("rev_created") == done, F.col("_first")).otherwise(F.col("rev_created"))
    grown = spans.join(first, list(keys), "left").select(*columns, created.alias("rev_created"), "rev_expired")
    return history.where("rev_expired is not null").select(*columns, "rev_created", "rev_expired").unionByName(grown)


def snapshot_changes(snapshots: DataFrame, keys: Sequence[str], columns: Sequence[str], seq: str = "seq",
                     last_seq: int | None = None, code: str = "change") -> DataFrame:
    """Per key, the change from each snapshot to the next: rows ``keys..., seq, change``
    where ``seq`` is the later snapshot and change is 'a', 'u' or 'd'."""
    keys = list(keys)
    data_cols = [c for c in columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(seq)
    rows = snapshots.select(*columns, seq)
    for c in data_cols:
        rows = rows.withColumn(f"_p_{c}", F.lag(c).over(w))
    rows = rows.withColumn("_p_seq", F.lag(seq).over(w)).withColumn("_n_seq", F.lead(seq).over(w))
    if last_seq is None:
        last_seq = snapshots.agg(F.max(seq)).first()[0]
    same = F.lit(True)
    for c in data_cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_p_{c}"))
    arrive = (
        F.when((F.col(seq) > 1) & (F.col("_p_seq").isNull() | (F.col("_p_seq") != F.col(seq) - 1)), F.lit(ADDED))
        .when((F.col("_p_seq") == F.col(seq) - 1) & ~same, F.lit(UPDATED))
    )
    leave = F.when(
        (F.col(seq) < F.lit(last_seq)) & (F.col("_n_seq").isNull() | (F.col("_n_seq") != F.col(seq) + 1)), F.lit(DELETED)
    )
    first = rows.select(*keys, *[F.col(c) for c in data_cols], F.col(seq), arrive.alias(code))
    second = rows.select(*keys, *[F.col(c) for c in data_cols], (F.col(seq) + 1).alias(seq), leave.alias(code))
    return first.unionByName(second).where(F.col(code).isNotNull())


def integrity_violations(history: DataFrame, key: str = "meshblock") -> DataFrame:
    """Broken revision intervals: 'empty_interval', 'overlap' and 'null_key', with the
    number of rows involved, per key."""
    end = F.coalesce(F.col("rev_expired"), F.lit(_FOREVER))
    rows = history.select(key, "rev_created", end.alias("_end"))
    empty = rows.where(F.col("_end") <= F.col("rev_created"))
    empties = empty.groupBy(key).agg(F.count(F.lit(1)).alias("row_count")).withColumn("violation", F.lit("empty_interval"))
    nulls = rows.where(F.col(key).isNull()).groupBy(key).agg(F.count(F.lit(1)).alias("row_count")).withColumn(
        "violation", F.lit("null_key")
    )
    # Rows without a key are reported above; leaving them out here keeps them from forming
    # one large window group.
    live = rows.where(F.col(key).isNotNull() & (F.col("_end") > F.col("rev_created")))
    w = Window.partitionBy(key).orderBy("rev_created", "_end")
    flagged = live.withColumn(
        "_max_end_before", F.max("_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    ).withColumn("_next_start", F.lead("rev_created").over(w))
    overlap = (F.col("_max_end_before") > F.col("rev_created")) | (F.col("_next_start") < F.col("_end"))
    overlaps = flagged.where(overlap).groupBy(key).agg(F.count(F.lit(1)).alias("row_count")).withColumn(
        "violation", F.lit("overlap")
    )
    return empties.unionByName(nulls).unionByName(overlaps).select(key, "violation", "row_count")


def _row_set(rows: Column, revision: Column, columns: Sequence[str]) -> Column:
    """The distinct values of ``columns`` among ``rows`` in force at ``revision``, in order."""
    live = F.filter(rows, lambda h: (h["rev_created"] <= revision) & (h["rev_expired"].isNull() | (h["rev_expired"] > revision)))
    return F.array_sort(F.array_distinct(F.transform(live, lambda h: F.struct(*[h[c].alias(c) for c in columns]))))


def changes_between(history: DataFrame, key: str, columns: Sequence[str], step: tuple[int, int] | None = None) -> DataFrame:
    """How each key changed from one revision to a later one: ``key, revision, change, before,
    after``, the last two being the sets of rows in force (all ``columns`` but the key).

    ``step`` names the two revisions; by default every published revision after the first is
    compared with the one before it, where a row of the key began or ended between them. A broken history may have several rows of a key in force at once; they are compared
    together, so a key changes once at most. A key's rows are bounded by its revisions.
    """
    data = [c for c in columns if c != key]
    row = F.struct(*data, "rev_created", "rev_expired")
    if step is not None:
        previous, revision = (F.lit(r).cast("long") for r in step)
        keys = history.groupBy(key).agg(F.collect_set(row).alias("rows")).select(key, "rows", previous.alias("previous"), revision.alias("revision"))
    else:
        # One row per revision number that the history names: a small table, whatever its size.
        marks = history.select(F.col("rev_created").alias("mark"), F.lit(True).alias("made")).union(
            history.where("rev_expired is not null").select("rev_expired", F.lit(False))).groupBy("mark").agg(F.max("made").alias("made"))
        made = F.when(F.col("made"), F.col("mark"))
        order = Window.orderBy("mark")
        marks = marks.select("mark", F.min(made).over(order.rowsBetween(0, Window.unboundedFollowing)).alias("revision"),
                             F.max(made).over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("previous"))
        met = history.withColumn("mark", F.explode(F.array_distinct(F.array("rev_created", "rev_expired")))).join(marks, "mark")
        both = F.when(F.col("revision").isNotNull() & F.col("previous").isNotNull(), F.struct("previous", "revision"))
        keys = met.groupBy(key).agg(F.collect_set(row).alias("rows"), F.collect_set(both).alias("steps"))
        keys = keys.select(key, "rows", F.explode("steps").alias("_step")).select(key, "rows", "_step.*")
    sets = keys.select(key, "revision", _row_set(F.col("rows"), F.col("previous"), data).alias("before"), _row_set(F.col("rows"), F.col("revision"), data).alias("after"))
    change = F.when(F.col("before") == F.col("after"), None).when(F.size("before") == 0, ADDED).when(F.size("after") == 0, DELETED).otherwise(UPDATED)
    return sets.withColumn("change", change).where("change is not null")


def periods(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The spans of revisions at which some row had the given values: ``columns, first_revision,
    end_revision`` (null while they still hold). Spans that overlap or touch are one period;
    nulls are equal; rows that were never in force say nothing."""
    end = F.coalesce("rev_expired", F.lit(_FOREVER))
    spans = history.select(*columns, "rev_created", end.alias("_end")).where("_end > rev_created")
    order = Window.partitionBy(*columns).orderBy("rev_created", "_end")
    before = F.max("_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = spans.withColumn("_begins", F.coalesce(F.col("rev_created") > before, F.lit(True)).cast("int"))
    numbered = begins.withColumn("_period", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    joined = numbered.groupBy(*columns, "_period").agg(F.min("rev_created").alias("first_revision"), F.max("_end").alias("_end"))
    return joined.select(*columns, "first_revision", F.nullif("_end", F.lit(_FOREVER)).alias("end_revision"))


def restore_revision(history: DataFrame, key: str, columns: Sequence[str], past: int, revision: int) -> DataFrame:
    """The whole history after publishing the table as it stood at ``past`` as ``revision``.

    Of several rows of a key in force at ``past`` the newest counts. Keys whose one current row
    already has the wanted values are left alone; all revisions below the new one read as before.
    """
    data = F.struct(*[c for c in columns if c != key])
    then = (F.col("rev_created") <= past) & (F.col("rev_expired").isNull() | (F.col("rev_expired") > past))
    current = F.col("rev_expired").isNull()
    per_key = history.groupBy(key).agg(
        F.max_by(F.when(then, data), F.when(then, F.col("rev_created"))).alias("_wanted"),
        F.count_if(current).alias("_current"), F.max(F.when(current, data)).alias("_now"))
    settled = (F.col("_current") == 1) & F.col("_wanted").isNotNull() & F.col("_wanted").eqNullSafe(F.col("_now"))
    open_keys = per_key.where(~settled).select(key, "_wanted", F.lit(True).alias("_open"))
    end = F.when(F.col("_open") & current, F.lit(revision).cast("long")).otherwise(F.col("rev_expired"))
    kept = history.join(open_keys.select(key, "_open"), key, "left").select(*columns, "rev_created", end.alias("rev_expired"))
    new = open_keys.where("_wanted is not null").select(key, "_wanted.*").select(
        *columns, F.lit(revision).cast("long").alias("rev_created"), F.lit(None).cast("long").alias("rev_expired"))
    return kept.unionByName(new)
