"""Numbering rows in a global order without funnelling them through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from refsync.session import ensure_checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add consecutive positions 1, 2, ... in the given order.

    The rows are range-partitioned and sorted within partitions, then each row takes its
    index inside its partition (from ``monotonically_increasing_id``) plus the number of
    rows in all earlier partitions. Only the per-partition counts, one row per partition,
    are combined in one place. The sorted rows are checkpointed first so that counting and
    numbering see the same partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = sorted_rows.withColumn("_rid", F.monotonically_increasing_id()).checkpoint(eager=True)
    tagged = tagged.withColumn("_part", F.shiftrightunsigned("_rid", 33)).withColumn("_idx", F.col("_rid").bitwiseAND(F.lit(_LOW_BITS)))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before")
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.coalesce(F.col("_before"), F.lit(0)) + F.col("_idx") + 1)
        .drop("_rid", "_part", "_idx", "_before")
    )
