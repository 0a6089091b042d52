"""Near-duplicate documents by a forest of sorted MinHash signatures.

Every document is the set of its word shingles. Its signature is cut into several keys, and
the documents are sorted by each key in turn: similar documents share a long prefix in some
order and stand side by side. In a thinly settled region a document is compared with its next
neighbours in every order, however short the prefix they share. Where more documents share a
prefix than that reaches, and are not joined through each other, all of them are compared.
Candidates are confirmed on their full shingle sets.

Documents with equal sets are one class from the start; only classes are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refsync.llm.common import free_name, saved
from refsync.llm.components import components

ORDERS, DEPTH = 12, 8
HASHES = ORDERS * DEPTH
NEIGHBOURS = 6
# Documents that share this many hashes of an order are one region. Those of 0.85 similarity do so
# in some order with a probability of 0.999.
REGION_DEPTH = 5
# A crowded region is compared in blocks of so many classes, two blocks at a time.
BLOCK_CLASSES = 1000
_random = np.random.default_rng(20)
_FACTORS = _random.integers(1, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _random.integers(0, 1 << 63, HASHES, dtype=np.uint64)
_PLACES = _random.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass(frozen=True)
class Similarity:
    """Documents are linked when their sets of ``words``-word shingles share at least
    ``percent`` in a hundred of their union."""

    words: int = 5
    percent: int = 80


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the shingles; A-Z count as a-z. A text with fewer words is
    one shingle; without words there is none."""
    parts = (text or "").encode().lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))
    width = min(words, len(parts))
    mixed = np.full(len(parts) - width + 1, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _PLACES[k] + hashes[k: len(parts) - width + 1 + k]
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def signature(shingles: np.ndarray) -> bytes:
    """The least value of each hash function over the set, as big-endian 32-bit numbers."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 1024):
        np.minimum(least, (shingles[at: at + 1024, None] * _FACTORS + _OFFSETS).min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(">u4").tobytes()


def _fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``(key, n, class, signature, bits)`` for rows ``(key, text)``; without words the class
    is null. ``bits`` has the last bit of each hash, for a quick estimate of similarity."""
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                s = shingle_set(text.as_py(), words)
                if not len(s):
                    rows.append((0, None, None, None))
                    continue
                sign = signature(s)
                bits = np.packbits(np.frombuffer(sign, ">u4").astype(np.uint8) & 1).tobytes()
                rows.append((len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(), sign, bits))
            n, group, sign, bits = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), *(pa.array(x, pa.binary()) for x in (group, sign, bits))], ["key", "n", "class", "signature", "bits"])

    key = docs.schema["key"].dataType.simpleString()
    return docs.select("key", "text").mapInArrow(make, f"key {key}, n long, class binary, signature binary, bits binary")


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of equally long binaries as rows of bytes."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)


def _candidates(classes: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes ``(a, b, agree)`` that are neighbours in some order.

    Each order is range-partitioned by its full key, so equal keys of a crowded region are
    spread over tasks. Neighbours that a partition edge parts meet in the other orders.
    """
    keys = F.array(*[F.substring("signature", i * DEPTH * 4 + 1, DEPTH * 4) for i in range(ORDERS)])
    rows = classes.select("class", "n", "bits", F.posexplode(keys).alias("order", "key"))
    # Bits agree by chance half the time; five standard deviations below the threshold.
    similar = (1 + percent / 100) / 2
    least = int(HASHES * similar - 5 * (HASHES * similar * (1 - similar)) ** 0.5)

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if rest is not None:
                batch = pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
            known = 0 if rest is None else rest.num_rows
            names, sizes, order = batch.column(0), batch.column(1).to_numpy(), batch.column(3).to_numpy()
            bits, first = _matrix(batch.column(2), HASHES // 8), _matrix(batch.column(4), DEPTH * 4)[:, :4].copy().view(np.uint32)[:, 0]
            for step in range(1, min(NEIGHBOURS, batch.num_rows - 1) + 1):
                x, y = slice(None, -step), slice(step, None)
                agree = HASHES - np.bitwise_count(bits[x] ^ bits[y]).sum(axis=1, dtype=np.int32)
                small, large = np.minimum(sizes[x], sizes[y]), np.maximum(sizes[x], sizes[y])
                good = (order[x] == order[y]) & (first[x] == first[y]) & (agree >= least) & (100 * small >= percent * large)
                good &= np.arange(step, batch.num_rows) >= known
                at = np.flatnonzero(good)
                if len(at):
                    yield pa.RecordBatch.from_arrays([names.take(pa.array(at)), names.take(pa.array(at + step)), pa.array(agree[at], pa.int32())], ["a", "b", "agree"])
            rest = batch.slice(max(0, batch.num_rows - NEIGHBOURS))

    ordered = rows.repartitionByRange("order", "key", "class").sortWithinPartitions("order", "key", "class").select("class", "n", "bits", "order", "key")
    found = ordered.mapInArrow(pair, "a binary, b binary, agree int")
    return saved(found.groupBy(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).agg(F.max("agree").alias("agree")), "near-candidates")


def _shingle_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``(class, shingles)`` of the classes in ``wanted`` ``(class, key)``, from one text each."""
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), words).tobytes() for t in batch.column(1)]
            same = [hashlib.blake2b(s, digest_size=16).digest() == c.as_py() for s, c in zip(sets, batch.column(0))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["class", "shingles"]).filter(pa.array(same, pa.bool_()))

    # Most texts have no candidate. The places of the wanted keys, at most half a million
    # numbers whatever the corpus, keep nearly all others out of the shuffle.
    place = F.pmod(F.xxhash64("key"), F.lit(1 << 19)).alias("place")
    docs = docs.withColumn("place", place).join(F.broadcast(wanted.select(place).distinct()), "place", "left_semi")
    texts = docs.join(wanted.withColumnRenamed("key", "_key"), F.col("key").eqNullSafe(F.col("_key"))).select("class", "text")
    return saved(texts.mapInArrow(make, "class binary, shingles binary").dropDuplicates(["class"]), "near-sets")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                good.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))

    side = lambda name, shingles: sets.select(F.col("class").alias(name), F.col("shingles").alias(shingles))
    full = pairs.select("a", "b").join(side("a", "x"), "a").join(side("b", "y"), "b").select("a", "b", "x", "y")
    return saved(full.mapInArrow(check, "a binary, b binary"), "near-links")


def link_region(sets: list[np.ndarray], roots: list, percent: int) -> list[tuple[int, int]]:
    """Links that join all connected members of a region, given the groups known before. Members
    whose shingles are the most common come first: the middle of a group joins it at once."""
    sizes = np.array([len(s) for s in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    owner = np.repeat(np.arange(len(sets)), sizes)[order]
    _, first, place, spread = np.unique(shingles, return_index=True, return_inverse=True, return_counts=True)
    first, ends = np.cumsum(spread) - spread, np.cumsum(sizes)
    _, group = np.unique(np.array(roots, object), return_inverse=True)
    common = np.add.reduceat(spread[place], ends - sizes) / sizes
    links = []
    for i in np.argsort(-common):
        if (group == group[0]).all():
            break
        mine = place[ends[i] - sizes[i]: ends[i]]
        count = spread[mine]
        met = owner[np.repeat(first[mine] - np.cumsum(count) + count, count) + np.arange(count.sum())]
        both = np.bincount(met, minlength=len(sets))
        near = np.flatnonzero((100 * both >= percent * (sizes[i] + sizes - both)) & (group != group[i]))
        for j in near.tolist():
            if group[j] != group[i]:
                links.append((int(i), j))
                group[group == group[j]] = group[i]
    return links


def _crowded_links(docs: DataFrame, classes: DataFrame, joined: DataFrame, similarity: Similarity) -> DataFrame | None:
    """Links between classes of a crowded region that are not joined yet, or None without any."""
    width = REGION_DEPTH * 4
    keys = F.array(*[F.struct(F.lit(i).alias("order"), F.substring("signature", i * DEPTH * 4 + 1, width).alias("prefix")) for i in range(ORDERS)])
    rooted = classes.join(joined.withColumnRenamed("node", "class"), "class", "left")
    rows = rooted.select("class", F.coalesce("root", "class").alias("root"), F.explode(keys).alias("region"))
    crowds = rows.groupBy("region").agg(F.count("class").alias("size"), F.min("root").alias("low"), F.max("root").alias("high"))
    crowds = saved(crowds.where((F.col("size") > NEIGHBOURS + 1) & (F.col("low") != F.col("high"))).select("region", "size"), "near-crowds")
    if not crowds.head(1):
        return None
    members = saved(rows.join(crowds, "region"), "near-crowd-members")
    wanted = classes.select("class", "key").join(members.select("class").distinct(), "class")
    sets = _shingle_sets(docs, saved(wanted, "near-crowd-wanted"), similarity.words)
    blocks = F.ceil(F.col("size") / BLOCK_CLASSES)
    block = F.pmod(F.xxhash64("class"), blocks)
    pairs = members.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    pairs = pairs.select("region", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "class", "root").join(sets, "class")

    def compare(table: pa.Table) -> pa.Table:
        names = table.column("class").to_pylist()
        found = link_region([np.frombuffer(s.as_py(), np.uint64) for s in table.column("shingles")], table.column("root").to_pylist(), similarity.percent)
        return pa.table({"a": pa.array([names[i] for i, _ in found], pa.binary()), "b": pa.array([names[j] for _, j in found], pa.binary())})

    return saved(pairs.groupBy("region", "one", "two").applyInArrow(compare, "a binary, b binary"), "near-crowd-links")


def near_duplicates(docs: DataFrame, key: Column, text: Column, similarity: Similarity = Similarity()) -> DataFrame:
    """Per row of ``docs``: ``key``, ``n_shingles``, ``component_id`` (the smallest key reachable
    by links, its own included) and ``kept`` (it is that key).

    Null and empty texts have no shingles and link with nothing. Rows that repeat a key share
    its verdict where their texts agree. An empty table gives an empty result.
    """
    words, percent = similarity.words, similarity.percent
    docs = docs.select(key.alias("key"), text.alias("text"))
    prints = saved(_fingerprints(docs, words), "near-prints")
    classes = prints.where("class is not null").groupBy("class").agg(
        F.min("key").alias("key"), F.first("n").alias("n"), F.first("signature").alias("signature"), F.first("bits").alias("bits"))
    classes = saved(classes, "near-classes")
    found = _candidates(classes, percent)
    first_keys = prints.where("class is not null").groupBy("class").agg(F.min("key").alias("key"))
    ends = found.select(F.col("a").alias("class")).union(found.select("b")).distinct()
    sets = _shingle_sets(docs, saved(first_keys.join(ends, "class"), "near-wanted"), words)

    # In a large group of copies most candidates are joined by others already. Confirm the
    # likeliest and the least neighbour of every class, then the pairs still apart.
    both = found.union(found.select("b", "a", "agree")).groupBy("a").agg(F.max(F.struct("agree", "b"))["b"].alias("best"), F.min("b").alias("least"))
    chosen = both.select("a", F.explode(F.array("best", "least")).alias("b"))
    chosen = saved(chosen.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "near-chosen")
    links = _confirmed(chosen, sets, percent)
    joined = components(links)
    crowded = _crowded_links(docs, classes, joined, similarity)
    root = lambda end: joined.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}"))
    apart = found.join(chosen, ["a", "b"], "left_anti").join(root("a"), "a", "left").join(root("b"), "b", "left")
    apart = saved(apart.where("root_a is null or root_b is null or root_a != root_b").select("a", "b"), "near-apart")
    # The links found since then join groups, not documents: a much smaller graph.
    late = _confirmed(apart, sets, percent) if crowded is None else _confirmed(apart, sets, percent).union(crowded)
    late = late.join(root("a"), "a", "left").join(root("b"), "b", "left").select(F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b"))
    groups = components(late).select(F.col("node").alias("root"), F.col("root").alias("group"))

    member = first_keys.join(joined.withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    member = member.join(groups, "root", "left").withColumn("root", F.coalesce("group", "root"))
    member = saved(member, "near-members")
    least = member.groupBy("root").agg(F.min("key").alias("component_id"))
    named = saved(member.join(saved(least, "near-roots"), "root").select("class", "component_id"), "near-named")
    rows = prints.select("key", "n", "class").join(named, "class", "left")
    component = F.coalesce("component_id", "key")
    return rows.select("key", F.col("n").alias("n_shingles"), component.alias("component_id"), F.col("key").eqNullSafe(component).alias("kept"))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: Similarity = Similarity()) -> DataFrame:
    """``docs`` without the near duplicates of a row of smaller key; all columns are returned
    unchanged.

    Rows are told apart by a number of their own, so different texts that share a key, or have
    none, are judged each for itself. Of rows with one key the first stays, and a row with a
    key before one without. Rows without words all stay.
    """
    name = free_name(docs, "_row")
    rows = saved(docs.withColumn(name, F.monotonically_increasing_id()), "near-rows")
    ranked = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.col(name).alias("row"))
    gone = near_duplicates(rows, ranked, F.col(text), similarity).where(~F.col("kept")).select(F.col("key.row").alias(name))
    return rows.join(saved(gone, "near-gone"), name, "left_anti").select(*docs.columns)
