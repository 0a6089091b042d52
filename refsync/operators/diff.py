"""Comparing two versions of a table: per-key change codes, whole-row symmetric
difference and equality.

Rows are compared column by column with null-safe equality, never by hashes (a hash of
('a', NULL) can equal one of (NULL, 'a')). Nested arrays, such as shapes, compare element
by element, so a rotated ring counts as a change. Both sides are shuffled once on the key;
unchanged keys are dropped before anything else happens.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ADDED, UPDATED, DELETED = "a", "u", "d"


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def comparable(col: Column, data_type: T.DataType) -> Column:
    """A form of the column that Spark can compare and group: maps become their entries
    sorted by key (maps themselves cannot be compared); other types stay as they are."""
    if isinstance(data_type, T.MapType):
        return F.array_sort(F.map_entries(col))
    return col


def same_row(left: str, right: str, columns: Sequence[str], types: dict | None = None) -> Column:
    """Null-safe equality of all ``columns`` between two aliased sides."""
    if not columns:
        return F.lit(True)
    types = types or {}

    def side(alias: str, c: str) -> Column:
        return comparable(F.col(f"{alias}.`{c}`"), types.get(c, T.StringType()))

    return reduce(lambda a, b: a & b, [side(left, c).eqNullSafe(side(right, c)) for c in columns])


def diff_tables(dest: DataFrame, staged: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None,
                code: str = "change") -> DataFrame:
    """One row per changed key: ``keys..., code`` with 'a' (only staged), 'd' (only in the
    destination) or 'u' (both, some compared column differs). ``columns`` defaults to the
    destination's non-key columns. Keys match exactly; null keys never match."""
    keys = list(keys)
    if columns is None:
        columns = [c for c in dest.columns if c not in keys]
    cols = list(keys) + list(columns)
    d = dest.select(*[_q(c) for c in cols]).withColumn("_in", F.lit(True)).alias("d")
    s = staged.select(*[_q(c) for c in cols]).withColumn("_in", F.lit(True)).alias("s")
    cond = reduce(lambda a, b: a & b, [F.col(f"d.`{k}`") == F.col(f"s.`{k}`") for k in keys])
    joined = d.join(s, cond, "full_outer")
    types = {f.name: f.dataType for f in dest.schema.fields}
    change = (
        F.when(F.col("d._in").isNull(), F.lit(ADDED))
        .when(F.col("s._in").isNull(), F.lit(DELETED))
        .when(~same_row("d", "s", columns, types), F.lit(UPDATED))
    )
    key_cols = [F.coalesce(F.col(f"s.`{k}`"), F.col(f"d.`{k}`")).alias(k) for k in keys]
    return joined.select(*key_cols, change.alias(code)).where(F.col(code).isNotNull())


def merge_changes(dest: DataFrame, staged: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None,
                  code: str = "change") -> DataFrame:
    """Compare and apply in one pass: one row per key of either side with ``code`` ('a',
    'u', 'd', or null when unchanged) and the row production holds afterwards: the
    destination's row for unchanged keys, the staged row for added and changed keys, and
    nulls for deleted keys. Both sides are shuffled once, on the key; the new table is the
    rows whose code is not 'd'."""
    keys = list(keys)
    if columns is None:
        columns = [c for c in dest.columns if c not in keys]
    cols = keys + list(columns)
    types = {f.name: f.dataType for f in dest.schema.fields}
    d = dest.select(*[_q(c) for c in cols]).withColumn("_in", F.lit(True)).alias("d")
    s = staged.select(*[_q(c) for c in cols]).withColumn("_in", F.lit(True)).alias("s")
    cond = reduce(lambda a, b: a & b, [F.col(f"d.`{k}`") == F.col(f"s.`{k}`") for k in keys])
    change = (
        F.when(F.col("d._in").isNull(), F.lit(ADDED))
        .when(F.col("s._in").isNull(), F.lit(DELETED))
        .when(~same_row("d", "s", columns, types), F.lit(UPDATED))
    )
    take_staged = F.col(f"`{code}`").isin(ADDED, UPDATED)
    joined = d.join(s, cond, "full_outer").withColumn(code, change)
    return joined.select(
        *[F.coalesce(F.col(f"s.`{k}`"), F.col(f"d.`{k}`")).alias(k) for k in keys],
        *[F.when(take_staged, F.col(f"s.`{c}`")).otherwise(F.col(f"d.`{c}`")).alias(c) for c in columns],
        F.col(code),
    )


def apply_changes(dest: DataFrame, staged: DataFrame, changes: DataFrame, keys: Sequence[str],
                  code: str = "change") -> DataFrame:
    """The destination after applying ``changes``: its rows whose key is not marked 'u' or
    'd', plus the staged rows whose key is marked 'a' or 'u'."""
    keys = list(keys)
    gone = changes.where(F.col(code).isin(UPDATED, DELETED)).select(*keys)
    new = changes.where(F.col(code).isin(ADDED, UPDATED)).select(*keys)
    kept = dest.join(gone, keys, "left_anti")
    return kept.unionByName(staged.select(*dest.columns).join(new, keys, "left_semi"))


def symmetric_difference(dest: DataFrame, staged: DataFrame, columns: Sequence[str] | None = None,
                         sides: tuple[str, str] = ("dest", "staged")) -> DataFrame:
    """Distinct whole rows found on exactly one side, with a ``side`` column. Repeats
    collapse and nulls are equal. One shuffle: a tagged union grouped by all columns, with
    each side's rows partially aggregated before the exchange."""
    columns = list(columns or dest.columns)
    types = {f.name: f.dataType for f in dest.schema.fields}
    maps = {c for c in columns if isinstance(types.get(c), T.MapType)}
    keyed = [comparable(_q(c), types[c]).alias(c) for c in columns]
    tagged = dest.select(*keyed, F.lit(1).alias("_d"), F.lit(0).alias("_s")).unionByName(
        staged.select(*keyed, F.lit(0).alias("_d"), F.lit(1).alias("_s"))
    )
    grouped = tagged.groupBy(*[_q(c) for c in columns]).agg(F.max("_d").alias("_d"), F.max("_s").alias("_s"))
    restored = [F.map_from_entries(_q(c)).alias(c) if c in maps else _q(c) for c in columns]
    return grouped.where(F.col("_d") != F.col("_s")).select(
        *restored, F.when(F.col("_d") == 1, F.lit(sides[0])).otherwise(F.lit(sides[1])).alias("side")
    )


def tables_differ(dest: DataFrame, staged: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """A one-row table ``changed``: true when some distinct row is on one side only."""
    return symmetric_difference(dest, staged, columns).agg((F.count(F.lit(1)) > 0).alias("changed"))
