"""Laws of the table comparison operators, on small tables built here (with nulls, NaN and
repeated rows)."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from refsync.operators.diff import apply_changes, diff_tables, merge_changes, symmetric_difference, tables_differ

SCHEMA = "k long, a string, b double"

rows = st.lists(
    st.tuples(
        st.integers(0, 12),
        st.one_of(st.none(), st.sampled_from(["x", "y", " x", "X"])),
        st.one_of(st.none(), st.sampled_from([0.0, 1.5, -2.0, math.nan])),
    ),
    max_size=12,
)


def keyed(rs):
    seen = {}
    for r in rs:
        seen.setdefault(r[0], r)
    return list(seen.values())


def as_set(df):
    return {tuple(r) for r in df.collect()}


@settings(max_examples=8, deadline=None)
@given(rows, rows)
def test_diff_laws(spark, left, right):
    d = spark.createDataFrame(keyed(left), SCHEMA)
    s = spark.createDataFrame(keyed(right), SCHEMA)
    forward = as_set(diff_tables(d, s, ["k"]))
    backward = as_set(diff_tables(s, d, ["k"]))
    swap = {"a": "d", "d": "a", "u": "u"}
    assert {(k, swap[c]) for k, c in forward} == backward
    assert as_set(diff_tables(d, d, ["k"])) == set()
    applied = apply_changes(d, s, diff_tables(d, s, ["k"]), ["k"])

    def norm(rs):
        return sorted((k, a, "nan" if b is not None and math.isnan(b) else b) for k, a, b in rs)

    assert norm(applied.collect()) == norm(s.collect())
    merged = merge_changes(d, s, ["k"]).collect()
    assert {(r["k"], r["change"]) for r in merged if r["change"] is not None} == forward
    assert norm([r[:3] for r in merged if r["change"] != "d"]) == norm(s.collect())


def test_symmetric_difference_is_true_difference(spark):
    dest = spark.createDataFrame([(1, "x", 1.0), (2, None, None), (2, None, None)], SCHEMA)
    add_only = dest.unionByName(spark.createDataFrame([(3, "y", 2.0)], SCHEMA))
    got = as_set(symmetric_difference(dest, add_only))
    assert got == {(3, "y", 2.0, "staged")}
    assert tables_differ(dest, add_only).first()["changed"] is True
    assert tables_differ(dest, dest.union(dest)).first()["changed"] is False


def test_nulls_compare_equal_and_rotation_is_a_change(spark):
    geom = "k long, shape array<array<array<struct<x:double,y:double>>>>"
    ring = [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 0.0)]
    rotated = ring[1:] + ring[1:2]
    d = spark.createDataFrame([(1, [[ring]]), (2, None)], geom)
    s = spark.createDataFrame([(1, [[rotated]]), (2, None)], geom)
    assert as_set(diff_tables(d, s, ["k"])) == {(1, "u")}


def test_customer_pair_counts(spark):
    """A destination and a delivery derived from the customer table by key arithmetic:
    changed balances, nulled segments, and keys only on one side."""
    from pyspark.sql import functions as F

    from tests.conftest import data_dir

    expected = {"sf0.001": {"a": 15, "d": 15, "u": 27}, "sf0.01": {"a": 150, "d": 150, "u": 252}}
    for scale, counts in expected.items():
        customer = spark.read.parquet(f"{data_dir(scale)}/customer.parquet").select(
            "c_custkey", "c_name", "c_nationkey", "c_acctbal", "c_mktsegment"
        )
        dest = customer.where(F.col("c_custkey") % 10 != 2)
        delivery = customer.where(F.col("c_custkey") % 10 != 1).select(
            "c_custkey", "c_name", "c_nationkey",
            F.when(F.col("c_custkey") % 7 == 0, F.col("c_acctbal") + 1).otherwise(F.col("c_acctbal")).alias("c_acctbal"),
            F.when(F.col("c_custkey") % 13 == 0, F.lit(None)).otherwise(F.col("c_mktsegment")).alias("c_mktsegment"),
        )
        got = {r["change"]: r["count"] for r in diff_tables(dest, delivery, ["c_custkey"]).groupBy("change").count().collect()}
        assert got == counts, scale


def test_map_columns_compare_by_entries(spark):
    schema = "k long, m map<string,int>"
    dest = spark.createDataFrame([(1, {"a": 1, "b": 2}), (2, {"a": 1}), (3, None)], schema)
    staged = spark.createDataFrame([(1, {"b": 2, "a": 1}), (2, {"a": 2}), (3, None)], schema)
    assert as_set(diff_tables(dest, staged, ["k"])) == {(2, "u")}
    got = {(r["k"], tuple(sorted(r["m"].items())), r["side"]) for r in symmetric_difference(dest, staged).collect()}
    assert got == {(2, (("a", 1),), "dest"), (2, (("a", 2),), "staged")}
    assert tables_differ(dest, dest).first()["changed"] is False


@settings(max_examples=6, deadline=None)
@given(rows, rows)
def test_symmetric_difference_laws(spark, left, right):
    d = spark.createDataFrame(left, SCHEMA)
    s = spark.createDataFrame(right, SCHEMA)
    forward = symmetric_difference(d, s).collect()
    backward = symmetric_difference(s, d).collect()

    def key(r):
        return (r[0], r[1], "nan" if r[2] is not None and math.isnan(r[2]) else r[2])

    assert {(key(r), r["side"]) for r in forward} == {(key(r), {"dest": "staged", "staged": "dest"}[r["side"]]) for r in backward}
    same = {key(r) for r in left} == {key(r) for r in right}
    assert (len(forward) == 0) == same
    assert tables_differ(d, s).first()["changed"] is (not same)
