"""Column maps: rename, drop, cast and add columns as one projection."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


@dataclass(frozen=True)
class ColumnMap:
    """How a delivered table becomes a layer: the actions apply in the order rename, add,
    drop, cast. ``casts`` maps a column to a Spark type name or to a function of the column
    (for casts with their own rules, such as decimal text)."""

    rename: Mapping[str, str] = field(default_factory=dict)
    add: Mapping[str, str] = field(default_factory=dict)
    drop: Sequence[str] = ()
    casts: Mapping[str, str | Callable[[Column], Column]] = field(default_factory=dict)
    key: Sequence[str] = ()


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename by a one-step ``select``: each name must exist and no two columns may end up
    with the same name."""
    missing = [old for old in renames if old not in df.columns]
    if missing:
        raise ValueError(f"cannot rename absent columns {missing}")
    result = [renames.get(c, c) for c in df.columns]
    if len(set(result)) != len(result):
        raise ValueError(f"renaming gives duplicate column names {result}")
    return df.select(*[_q(c).alias(renames.get(c, c)) for c in df.columns])


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns; an absent column is not an error."""
    return df.select(*[_q(c) for c in df.columns if c not in set(names)])


def add_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add columns of the given types, null on every row."""
    clash = [c for c in columns if c in df.columns]
    if clash:
        raise ValueError(f"columns already present: {clash}")
    return df.select("*", *[F.lit(None).cast(t).alias(c) for c, t in columns.items()])


def cast_columns(df: DataFrame, casts: Mapping[str, str | Callable[[Column], Column]], safe: bool = False) -> DataFrame:
    """Cast columns in place. With ``safe`` a failing cast gives null instead of an error."""
    def one(c: str) -> Column:
        if c not in casts:
            return _q(c)
        target = casts[c]
        if callable(target):
            return target(_q(c)).alias(c)
        return (_q(c).try_cast(target) if safe else _q(c).cast(target)).alias(c)

    return df.select(*[one(c) for c in df.columns])


def apply_mapping(df: DataFrame, spec: ColumnMap, safe_casts: bool = False) -> DataFrame:
    """Apply the whole map; Catalyst fuses the steps into one projection."""
    out = rename_columns(df, dict(spec.rename)) if spec.rename else df
    out = add_columns(out, dict(spec.add)) if spec.add else out
    out = drop_columns(out, list(spec.drop)) if spec.drop else out
    return cast_columns(out, dict(spec.casts), safe=safe_casts) if spec.casts else out


def align_columns(staged: DataFrame, dest: DataFrame) -> DataFrame:
    """Project the staged rows onto the destination's columns by name, in its order and
    types; extra staged columns are ignored."""
    types = {f.name: f.dataType for f in dest.schema.fields}
    return staged.select(*[_q(c).cast(types[c]).alias(c) for c in dest.columns])
