"""Mixing sources to target weights by a low-discrepancy schedule.

Each source gets a target number of words from its weight, limited by how often its
documents may repeat. Its documents are shuffled and laid end to end, and that stream is cut
into blocks of equal length. Training slots are numbered; the golden-ratio point of a slot,
looked up in the cumulative shares of the sources, says which source fills it, and the rank
of the slot among those of its source says which block. Any stretch of the schedule thus
holds the sources close to their shares.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refsync.llm.common import bucket_count, count_words, free_name, null_safe, running_total, saved

GOLDEN = (math.sqrt(5) - 1) / 2


@dataclass(frozen=True)
class MixSettings:
    """``weights`` are dealt to the sources in code-point order, repeating, nulls last.
    ``share`` is the size of the mix over that of the input, ``max_passes`` how often a
    source may be used at most, ``block_words`` the length of a block."""

    weights: tuple[int, ...] = (5, 2, 1)
    share: float = 1.5
    max_passes: int = 2
    block_words: int = 8192
    seed: int = 17


def source_targets(sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Targets per source from ``(source_key, source, source_size)``, one row per source.

    The mix is shared by weight. No source exceeds ``max_passes`` times its size; what it
    leaves is shared by weight among the others. With the sources ordered by limit over
    weight, those before some point are at their limit and the rest share one rate.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("ratio", "place")
    weights = F.array(*[F.lit(float(w)) for w in settings.weights])
    rows = (
        sizes.withColumn("place", F.row_number().over(ordered) - 1)
        .withColumn("weight", F.get(weights, F.col("place") % len(settings.weights)))
        .withColumn("limit", F.col("source_size") * float(settings.max_passes))
        .withColumn("ratio", F.col("limit") / F.col("weight"))
        .withColumn("before", F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("open_weight", F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("total", F.sum("source_size").over(Window.partitionBy()) * settings.share)
        .withColumn("rate", (F.col("total") - F.col("before")) / F.col("open_weight"))
    )
    rate = F.min(F.when(F.col("rate") <= F.col("ratio"), F.struct("ratio", "place", "rate"))).over(Window.partitionBy())["rate"]
    rows = rows.withColumn("target", F.least("limit", F.coalesce(rate * F.col("weight"), F.col("limit"))))
    shares = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("upto", F.sum("target").over(shares)).select("source_key", "source", "source_size", "target", "upto", (F.col("upto") - F.col("target")).alias("from"))


def schedule_blocks(targets: DataFrame, settings: MixSettings) -> DataFrame:
    """Training slots ``(slot, source_key, block, pass, words)`` until every target is met.

    ``targets`` is small (one row per source). Points are matched to sources through cells
    of the unit interval, not by comparing every slot with every source.
    """
    spark, size, cells = targets.sparkSession, settings.block_words, 4096
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    slots = math.ceil(total / size)
    low, high = (F.col("from") / max(total, 1.0)), (F.col("upto") / max(total, 1.0))
    spans = targets.where("target > 0").select(
        "source_key", low.alias("low"), high.alias("high"),
        F.explode(F.sequence(F.floor(low * cells), F.floor(high * cells))).alias("cell"),
    )
    points = spark.range(slots).select(F.col("id").alias("slot"), ((F.col("id") + 1) * GOLDEN % 1.0).alias("point"))
    drawn = (
        points.withColumn("cell", F.floor(F.col("point") * cells)).join(spans, "cell")
        .where((F.col("point") >= F.col("low")) & (F.col("point") < F.col("high")))
        .select("slot", "source_key", F.floor(F.col("slot") / bucket_count(slots)).alias("stretch"), F.lit(1).cast("long").alias("one"))
    )
    ranked = running_total(saved(drawn, "mix-slots"), "source_key", "stretch", ["slot"], "one", "rank").select("slot", "source_key", "rank")
    # The sequence misses a share by a few slots at most; those come last.
    blocks = F.greatest(F.ceil(F.col("source_size") / size), F.lit(1))
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    needed = whole * blocks + F.ceil((F.col("target") - whole * F.col("source_size")) / size)
    wanted = targets.where("target > 0").select("source_key", "source_size", "target", blocks.alias("blocks"), needed.cast("long").alias("needed"))
    ranked = saved(ranked, "mix-ranks")
    counts = ranked.groupBy("source_key").agg(F.count(F.lit(1)).alias("drawn"))
    late = (
        wanted.join(counts, "source_key", "left").withColumn("drawn", F.coalesce("drawn", F.lit(0).cast("long"))).where("drawn < needed")
        .select(F.lit(None).cast("long").alias("slot"), "source_key", F.explode(F.sequence("drawn", F.col("needed") - 1)).alias("rank"))
    )
    start = F.col("pass") * F.col("source_size") + F.col("block") * size
    end = F.least(start + size, (F.col("pass") + 1) * F.col("source_size"), F.round("target").cast("long"))
    return (
        ranked.unionByName(late).join(wanted, "source_key").where("rank < needed")
        .withColumn("pass", F.floor(F.col("rank") / F.col("blocks"))).withColumn("block", F.col("rank") % F.col("blocks"))
        .select("slot", "source_key", "block", "pass", (end - start).alias("words")).where("words > 0")
    )


def mix_sources(docs: DataFrame, settings: MixSettings = MixSettings(), key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Per row of ``docs``: key, ``size`` in words, ``source_size``, its source's ``target``
    and ``taken``, the words the schedule takes from it, repeats counted.

    A null source is a source of its own; null and empty texts have size 0 and are never
    taken. Repeated rows count as documents of their own. The order is a fixed shuffle, so
    reruns agree. An empty table gives an empty result.
    """
    shuffle = F.xxhash64(F.lit(settings.seed), F.col(key), F.col(text))
    return _mix(docs.select(F.col(key).alias("id"), F.col(source).alias("source"), count_words(F.col(text)).alias("size"), shuffle.alias("shuffle")), settings).select(
        F.col("id").alias(key), "size", "source_size", "target", "taken"
    )


def _mix(docs: DataFrame, settings: MixSettings) -> DataFrame:
    rows = saved(docs.withColumn("source_key", null_safe(F.col("source"))), "mix-sizes")
    buckets = bucket_count(rows.count())
    rows = rows.withColumn("bucket", F.pmod("shuffle", F.lit(buckets)))
    sizes = rows.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"))
    targets = saved(source_targets(sizes, settings), "mix-targets")
    size = settings.block_words
    placed = running_total(rows, "source_key", "bucket", ["shuffle", "id", "size"], "size", "start")
    placed = saved(placed.withColumn("row", F.monotonically_increasing_id()).drop("bucket", "source"), "mix-places")
    pieces = placed.where("size > 0").select(
        "row", "source_key", "start", "size",
        F.explode(F.sequence(F.floor(F.col("start") / size), F.floor((F.col("start") + F.col("size") - 1) / size))).alias("block"),
    )
    passes = schedule_blocks(targets, settings)
    begin = F.greatest(F.col("start") - F.col("block") * size, F.lit(0))
    taken = F.least(F.col("start") + F.col("size") - F.col("block") * size, F.col("words")) - begin
    used = pieces.join(passes, ["source_key", "block"]).groupBy("row").agg(F.sum(F.greatest(taken, F.lit(0))).alias("taken"))
    return (
        placed.join(used, "row", "left").join(targets.select("source_key", "source_size", "target"), "source_key")
        .withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long"))
    )


def mixed_documents(docs: DataFrame, settings: MixSettings = MixSettings(), text: str = "text", source: str = "source") -> DataFrame:
    """The mix itself: each document as often as the schedule passes through it.

    Texts stay whole, so a document that the end of its source's share cuts is kept when at
    least half of it is taken. All columns are returned unchanged.
    """
    shuffle, copies = free_name(docs, "_shuffle"), free_name(docs, "_copies")
    hashable = [F.col(f"`{c}`") for c, kind in docs.dtypes if "map<" not in kind]
    keyed = docs.withColumn(shuffle, F.xxhash64(F.lit(settings.seed), *hashable))
    sizes = keyed.select(F.col(shuffle).alias("id"), F.col(source).alias("source"), count_words(F.col(text)).alias("size"), F.col(shuffle).alias("shuffle"))
    # Equal rows share one key; each is taken about as often, so their mean serves them all.
    passes = _mix(sizes, settings).where("size > 0").groupBy(F.col("id").alias(shuffle)).agg(F.round(F.avg(F.col("taken") / F.col("size"))).cast("int").alias(copies))
    repeated = keyed.join(passes, shuffle).where(F.col(copies) > 0)
    return repeated.withColumn(copies, F.explode(F.array_repeat(F.lit(1), F.col(copies)))).drop(shuffle, copies)
