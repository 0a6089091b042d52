"""Comparing, joining and restoring revisions of histories whose rows overlap, leave gaps or
never held, against a plain reading of every revision. All histories are made up."""

import random

import pytest

from refsync.operators import history as H
from refsync.plans import imports
from refsync.sinks.store import TableStore
from tests.conftest import data_dir

COLUMNS = ["code", "ta", "ward"]
DDL = "code string, ta string, ward string, rev_created long, rev_expired long"


@pytest.fixture(scope="module")
def rows():
    pick, out = random.Random(8), {}
    for i in range(300):
        start = pick.randint(1, 9)
        row = (f"m{pick.randint(0, 40)}", pick.choice(["047", "001", None]), pick.choice(["w1", "w2"]), start, pick.choice([None, start, *range(start, 12)]))
        out[row[0], start] = row
    return list(out.values())


def held(rows, revision):
    return [r for r in rows if r[3] <= revision and (r[4] is None or r[4] > revision)]


def sets(rows, revision):
    out = {}
    for r in held(rows, revision):
        out.setdefault(r[0], set()).add(r[1:3])
    return out


def compared(rows, r1, r2):
    old, new = sets(rows, r1), sets(rows, r2)
    return {k: "a" if k not in old else "d" if k not in new else "u" for k in old | new if old.get(k) != new.get(k)}


def test_changes_compare_all_rows_in_force(spark, rows):
    history = spark.createDataFrame(rows, DDL)
    for step in ((2, 7), (7, 2), (4, 4)):
        got = H.changes_between(history, "code", COLUMNS, step).select("code", "change").collect()
        assert len(got) == len({r[0] for r in got}) and {tuple(r) for r in got} == set(compared(rows, *step).items())
    made = sorted({r[3] for r in rows})
    want = {(k, r, c) for p, r in zip(made, made[1:]) for k, c in compared(rows, p, r).items()}
    got = [tuple(r) for r in H.changes_between(history, "code", COLUMNS).select("code", "revision", "change").collect()]
    assert len(got) == len(want) and set(got) == want


def test_periods_hold_the_same_pairs_at_every_revision(spark, rows):
    got = [tuple(r) for r in H.periods(spark.createDataFrame(rows, DDL), ["code", "ta"]).collect()]
    for revision in range(0, 14):
        now = [p[:2] for p in got if p[2] <= revision and (p[3] is None or p[3] > revision)]
        assert len(now) == len(set(now)) and set(now) == {r[:2] for r in held(rows, revision)}
    # Touching spans are one period.
    assert not {(*p[:2], p[3]) for p in got} & {p[:3] for p in got}


def test_a_restored_revision_reads_as_the_old_one(spark, rows):
    history = spark.createDataFrame(rows, DDL)
    number = H.next_revision(history)
    new = [tuple(r) for r in H.restore_revision(history, "code", COLUMNS, 5, number).collect()]
    newest = {r[0]: r for r in sorted(held(rows, 5), key=lambda r: r[3])}
    assert sorted((r[:3] for r in held(new, number)), key=str) == sorted((r[:3] for r in newest.values()), key=str)
    for revision in range(number):
        assert sorted((r[:4] for r in held(new, revision)), key=str) == sorted((r[:4] for r in held(rows, revision)), key=str)
    again = H.restore_revision(spark.createDataFrame(new, DDL), "code", COLUMNS, number, number + 1)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(new, key=str)  # nothing left to restore


def test_a_stopped_rebuild_continues_to_the_same_history(spark, tmp_path, monkeypatch):
    folder = data_dir("sf0.001")
    want = sorted((tuple(r) for r in imports.rebuild_history_from_deliveries(spark, folder).collect()), key=str)
    write, written = TableStore.write, []

    def stop_after_one(self, *args, **details):
        if written:
            raise KeyboardInterrupt
        written.append(details["revisions"])
        return write(self, *args, **details)

    monkeypatch.setattr(TableStore, "write", stop_after_one)
    with pytest.raises(KeyboardInterrupt):
        imports.rebuild_history_from_deliveries(spark, folder, str(tmp_path), at_once=1)
    monkeypatch.setattr(TableStore, "write", write)
    again = imports.rebuild_history_from_deliveries(spark, folder, str(tmp_path), at_once=2)
    assert written == [1] and sorted(map(tuple, again.collect()), key=str) == want
    assert TableStore(spark, str(tmp_path)).log("concordance_history_rebuilt").count() > 2
