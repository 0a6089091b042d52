"""Revision histories: building all revisions at once equals committing them one by one,
and every revision reads back as its snapshot."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from refsync.operators.history import as_of, commit_revision, history_from_snapshots

COLUMNS = ["k", "v"]
SCHEMA = "k string, v string, seq int"

snapshots = st.lists(
    st.dictionaries(st.sampled_from(["a", "b", "c", "d"]), st.one_of(st.none(), st.sampled_from(["x", "y"])), max_size=4),
    min_size=1,
    max_size=5,
)


def as_counter(df):
    return Counter(tuple(r) for r in df.collect())


@settings(max_examples=6, deadline=None)
@given(snapshots)
def test_history_at_once_equals_sequential_commits(spark, snaps):
    rows = [(k, v, i) for i, snap in enumerate(snaps, start=1) for k, v in snap.items()]
    all_snaps = spark.createDataFrame(rows, SCHEMA)
    at_once = history_from_snapshots(all_snaps, ["k"], COLUMNS, "seq", len(snaps))
    empty = spark.createDataFrame([], "k string, v string, rev_created long, rev_expired long")
    history = empty
    for i in range(1, len(snaps) + 1):
        staged = all_snaps.where(F.col("seq") == i).select(*COLUMNS)
        history = commit_revision(history, staged, ["k"], COLUMNS, i)
        history = spark.createDataFrame(history.collect(), "k string, v string, rev_created long, rev_expired long")
    assert as_counter(at_once.select("k", "v", "rev_created", "rev_expired")) == as_counter(history)
    for i, snap in enumerate(snaps, start=1):
        assert as_counter(as_of(at_once, i, COLUMNS)) == Counter(snap.items())
