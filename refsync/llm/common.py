"""Helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refsync.session import new_work_root

# A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    Later steps then start from files every executor can reach, so a lost executor costs
    its own tasks only, and a table used twice is computed once.
    """
    path = new_work_root(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body refers to it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, extended until ``df`` has no column called so (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def null_safe(value: Column) -> Column:
    """A text key that keeps null apart from every string, for joins and groups."""
    return F.coalesce(F.concat(F.lit("="), value), F.lit(""))


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


STRETCH = 256


def _stretches(values: Column) -> Column:
    """An array cut into arrays of up to 256 values."""
    last = F.floor(F.greatest(F.size(values) - 1, F.lit(0)) / STRETCH).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(values, i * STRETCH + 1, STRETCH))


def running(values: Column, combine: Callable[[Column, Column], Column], start: int = 0) -> Column:
    """``start``, then the result of ``combine`` over the first, the first two, ... of an array of
    longs. It grows arrays of stretches and inside stretches only, so the time stays close to
    the length of the array."""
    first = F.lit(start).cast("long")
    grow = lambda part: F.aggregate(part, F.array(first), lambda done, x: F.concat(done, F.array(combine(F.element_at(done, -1), x))))

    def put_together(inside: Column) -> Column:
        before = grow(F.transform(inside, lambda part: F.element_at(part, -1)))
        rows = lambda b: F.transform(inside, lambda part, i: F.transform(F.slice(part, 2, STRETCH), lambda x: combine(F.get(b, i), x)))
        return F.concat(F.array(first), bind(before, lambda b: F.flatten(rows(b))))

    return bind(F.transform(bind(values, _stretches), grow), put_together)


def cut_text(text: Column, spans: Column) -> Column:
    """The pieces of a text at ``spans`` (start and end in code points, in order and apart). A
    piece is looked for in its own stretch of the text, not from the beginning."""
    piece = lambda whole, a, b: F.substring(whole, (a + 1).cast("int"), (b - a).cast("int"))

    def pieces(part: Column) -> Column:
        base, end = F.get(part, F.lit(0))["start"], F.element_at(part, -1)["end"]
        return bind(piece(text, base, end), lambda t: F.transform(part, lambda s: piece(t, s["start"] - base, s["end"] - base)))

    return F.when(F.size(spans) == 0, F.array().cast("array<string>")).otherwise(F.flatten(F.transform(bind(spans, _stretches), pieces)))


def bucket_count(rows: int) -> int:
    """Buckets for :func:`running_total`: about as many as rows in each, so that neither the
    sums inside buckets nor the sums over buckets grow faster than the root of the input."""
    return max(1, math.isqrt(rows))


def running_total(df: DataFrame, group: str, bucket: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group that come before.

    Rows are ordered by ``bucket``, then ``order``. Sums are taken inside each bucket and,
    from one row per bucket, across buckets, so a group with most of the rows is spread over
    as many tasks as it has buckets. ``df`` is read twice: pass a saved table.
    """
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    sums = df.groupBy(group, bucket).agg(F.sum(value).alias("_sum"))
    starts = sums.select(
        F.col(group).alias("_group"), F.col(bucket).alias("_bucket"),
        F.coalesce(F.sum("_sum").over(before(Window.partitionBy(group).orderBy(bucket))), zero).alias("_start"),
    )
    inside = F.coalesce(F.sum(value).over(before(Window.partitionBy(group, bucket).orderBy(*order))), zero)
    return (
        df.withColumn("_inside", inside)
        .join(starts, (F.col(group) == F.col("_group")) & (F.col(bucket) == F.col("_bucket")))
        .withColumn(name, F.col("_start") + F.col("_inside"))
        .drop("_group", "_bucket", "_start", "_inside")
    )
