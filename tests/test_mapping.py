"""Column maps: renames are checked, absent drops are ignored, added columns are typed
nulls, and staged rows are aligned to the destination by name (names with spaces and dots
included)."""

import pytest

from refsync.operators.diff import diff_tables
from refsync.operators.mapping import ColumnMap, add_columns, align_columns, apply_mapping, rename_columns


def test_rename_checks_names(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    with pytest.raises(ValueError):
        rename_columns(df, {"missing": "c"})
    with pytest.raises(ValueError):
        rename_columns(df, {"a": "b"})
    assert rename_columns(df, {"a": "b", "b": "a"}).columns == ["b", "a"]


def test_apply_mapping(spark):
    df = spark.createDataFrame([("007", "2.5", 1)], "mb_code string, area string, ogc_fid int")
    spec = ColumnMap(rename={"mb_code": "code"}, add={"note": "string", "since": "date"}, drop=("ogc_fid", "objectid"),
                     casts={"area": "double"})
    out = apply_mapping(df, spec)
    assert out.columns == ["code", "area", "note", "since"]
    assert dict(out.dtypes) == {"code": "string", "area": "double", "note": "string", "since": "date"}
    assert tuple(out.first()) == ("007", 2.5, None, None)
    with pytest.raises(ValueError):
        add_columns(df, {"area": "int"})


def test_align_compares_odd_column_names(spark):
    dest = spark.createDataFrame([(1, "x", "y")], "k int, `land area` string, `a.b` string")
    staged = spark.createDataFrame([("z", "y", 1, "extra")], "`land area` string, `a.b` string, k int, more string")
    aligned = align_columns(staged, dest)
    assert aligned.columns == dest.columns
    assert [tuple(r) for r in diff_tables(dest, aligned, ["k"]).collect()] == [(1, "u")]
