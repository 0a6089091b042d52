"""Passages that repeat across documents, cut down to byte precision.

A byte goes when a string of 50 bytes around it also starts in a document of smaller key.
Whole corpora do not fit one suffix order, so the work is divided first. In every 50-byte
window the 16-byte gram of least hash is its anchor; equal windows have equal anchors. The
windows of one anchor form a fragment. Equal fragments are settled by their hashes, in each
batch before anything is shuffled. What is left are fragments that share an anchor and a part
of its surroundings, the edges of repeated passages; for these, the Burrows-Wheeler transforms
of shards are merged by refining their interleave, which groups all equal windows without
sorting the suffixes together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refsync.llm.common import saved

WINDOW, GRAM = 50, 16
# Bytes before and after the anchor that all windows of a quarter of the offsets share.
CORES = {"core0": (0, 26), "core1": (9, 17), "core2": (18, 8), "core3": (27, 0)}
BUCKET_BYTES = 8 << 20
# The edges of a bucket are merged in this many parts by anchor, small enough for processor caches.
PARTS = 32
_A, _B, _R = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))
_BACK = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))
_PLACE = np.uint64((1 << 24) - 1)
DOCS = 512
COLUMNS = {"anchor": np.uint32, "whole": np.uint64, **dict.fromkeys(CORES, np.uint16), "doc": np.int64, "start": np.int32, "count": np.uint8, "lead": np.uint8}


_known: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, kept between texts."""
    if len(_known.get(int(base), ())) < n:
        out = np.full(max(n, 1 << 17), base, np.uint64)
        out[0] = 1
        _known[int(base)] = np.multiply.accumulate(out)
    return _known[int(base)][:n]


def fragments(text: bytes) -> tuple[np.ndarray, ...]:
    """Per anchor of a text of 50 bytes or more: hashes of the anchor, of the whole fragment
    and of four stretches around the anchor (0 where no window of the fragment spans them),
    first window, number of windows, and bytes from the first window to the anchor."""
    n = len(text)
    words = np.ndarray((n - 7,), "<u8", text, strides=(1,))
    grams = (words[: n - 15] * _A) ^ (words[8:] * _B)
    grams ^= grams >> np.uint64(31)
    grams *= _A
    best = (grams & ~_PLACE) | (np.arange(len(grams), dtype=np.uint64) & _PLACE)
    for step in (1, 2, 4, 8, 16, WINDOW - GRAM + 1 - 32):
        best = np.minimum(best[:-step], best[step:])
    start = np.flatnonzero(np.append(True, best[1:] != best[:-1]))
    count = np.diff(np.append(start, len(best)))
    at = start + ((best[start] - start.astype(np.uint64)) & _PLACE).astype(np.int64)
    # Hashes of stretches from running sums of word hashes.
    mixed = (words ^ (words >> np.uint64(33))) * _B
    mixed ^= mixed >> np.uint64(29)
    sums = np.append(np.uint64(0), np.cumsum(mixed * _powers(_R, len(mixed)), dtype=np.uint64))
    back = _powers(_BACK, n + 1)
    stretch = lambda a, b: (sums[b - 7] - sums[a]) * back[a]
    lead = at - start

    def side(before: int, after: int) -> np.ndarray:
        a, b = at - before, at + GRAM + after
        spanned = (lead >= before) & (lead - count < WINDOW - GRAM - after)
        return np.where(spanned, (stretch(np.maximum(a, 0), np.minimum(b, n)) >> np.uint64(48)) | np.uint64(1), 0)

    whole = stretch(start, start + count + WINDOW - 1) ^ (count.astype(np.uint64) * _A) ^ (lead.astype(np.uint64) * _B)
    return grams[at], whole, *(side(*core) for core in CORES.values()), start, count, lead


def _settle(t: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """One record per distinct fragment, of its least document, and the positions of the
    records that repeat a fragment of a smaller document."""
    order = np.lexsort((t["start"], t["doc"], t["whole"], t["anchor"]))
    anchor, whole, doc = t["anchor"][order], t["whole"][order], t["doc"][order]
    first = np.append(True, (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1]))[: len(order)]
    least = doc[first][np.cumsum(first) - 1] if len(doc) else doc
    # A document may hold a fragment twice; each place is judged against other fragments.
    own = doc == least
    return {k: v[order[own]] for k, v in t.items()}, order[~own]


def _pack(t: dict[str, np.ndarray]) -> bytes:
    """Columns one after another; documents as places in a list of those that occur."""
    docs, place = np.unique(t["doc"], return_inverse=True)
    columns = [t[k].tobytes() for k in COLUMNS if k != "doc"]
    return b"".join([np.array([len(docs), len(place)], np.int64).tobytes(), docs.tobytes(), place.astype(np.uint16).tobytes(), *columns])


def _unpack(data: bytes) -> dict[str, np.ndarray]:
    known, n = np.frombuffer(data, np.int64, 2)
    docs, at = np.frombuffer(data, np.int64, known, 16), 16 + 8 * int(known)
    t = {"doc": docs[np.frombuffer(data, np.uint16, n, at)]}
    at += 2 * int(n)
    for k, kind in COLUMNS.items():
        if k != "doc":
            t[k] = np.frombuffer(data, kind, n, at)
            at += int(n) * np.dtype(kind).itemsize
    return t


def _records(docs: DataFrame, buckets: int) -> DataFrame:
    """``(bucket, data, settled)``: packed fragments to compare, by anchor, and fragments that
    repeat one of a smaller document of the same batch."""
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = 0
        for batch in (b.slice(at, DOCS) for b in batches for at in range(0, b.num_rows, DOCS)):
            parts, rows = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = (text.as_py() or "").encode()
                if doc is not None and len(text) >= WINDOW:
                    *hashes, start, count, lead = fragments(text)
                    parts.append((*hashes, np.full(len(start), doc), start, count, lead))
            if not parts:
                continue
            t = dict(zip(COLUMNS, map(np.concatenate, zip(*parts))))
            bucket = (t["anchor"] >> np.uint64(32)) % np.uint64(buckets)
            t = {k: v.astype(COLUMNS[k]) for k, v in t.items()} | {"bucket": bucket}
            rest, gone = _settle(t)
            order = np.argsort(rest["bucket"], kind="stable")
            edges = np.searchsorted(rest["bucket"][order], np.arange(buckets + 1))
            rows = [(i, _pack({k: rest[k][order[a:b]] for k in COLUMNS}), False) for i, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
            if len(gone):
                turn += 1
                rows.append((turn % buckets, _pack({k: t[k][gone] for k in COLUMNS}), True))
            bucket, data, settled = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(bucket, pa.int32()), pa.array(data, pa.binary()), pa.array(settled, pa.bool_())], ["bucket", "data", "settled"])

    return docs.mapInArrow(make, "bucket int, data binary, settled boolean")


def _compare(frame: pd.DataFrame) -> pd.DataFrame:
    """Settle the fragments of a bucket; those that share only a part are left ``open``, cut to
    the windows that span a shared stretch."""
    join = lambda rows: {k: np.concatenate([np.empty(0, kind), *(r[k] for r in rows)]).astype(kind) for k, kind in COLUMNS.items()}
    t = join([_unpack(d) for d in frame["data"][~frame["settled"]]])
    done = join([_unpack(d) for d in frame["data"][frame["settled"]]])
    rest, gone = _settle(t)
    # Windows that may repeat, counted from the first one of each fragment.
    lead = rest["lead"].astype(np.int64)
    low, high = np.full(len(lead), WINDOW), np.zeros(len(lead), np.int64)
    for core, (before, after) in CORES.items():
        joint = (rest["anchor"].astype(np.uint64) << np.uint64(16)) | rest[core]
        order = np.argsort(joint)
        same = (joint[order][1:] == joint[order][:-1]) & (rest[core][order][1:] > 0)
        near = np.union1d(order[1:][same], order[:-1][same])
        low[near] = np.minimum(low[near], lead[near] - (WINDOW - GRAM - after))
        high[near] = np.maximum(high[near], lead[near] - before + 1)
    low, high = np.maximum(low, 0), np.minimum(high, rest["count"])
    near = low < high
    edges = {"doc": rest["doc"][near], "start": (rest["start"] + low)[near], "count": (high - low)[near]}
    out = {k: np.concatenate([done[k], t[k][gone], edges[k]]).astype(np.int64) for k in edges}
    settled = len(gone) + len(done["doc"])
    part = np.concatenate([np.zeros(settled, np.int64), rest["anchor"][near] % np.uint32(PARTS)])
    return pd.DataFrame({"bucket": int(frame["bucket"].iloc[0]) * PARTS + part, **out, "open": np.arange(len(part)) >= settled})


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Rotations of a text of bytes ordered by their first 64, by doubling."""
    key = np.ndarray((len(text),), ">u8", np.concatenate([text, np.resize(text, 8)]).tobytes(), strides=(1,)).astype(np.uint64)
    for step in (8, 16, 32):
        rank = np.unique(key, return_inverse=True)[1].astype(np.uint64)
        key = rank * np.uint64(len(text)) + np.roll(rank, -step)
    return np.argsort(key)


def merge_transforms(transforms: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave of the shards' suffix orders, and groups that share their first ``depth``
    symbols. Each round reads every shard's transform along the present interleave and sorts
    stably by it, which orders the suffixes by two symbols more."""
    shard = np.repeat(np.arange(len(transforms)), [len(t) for t in transforms]).astype(np.uint8)
    group, symbols = np.zeros(len(shard), np.int64), np.concatenate(transforms)
    for _ in range(0, depth, 2):
        read = np.empty_like(symbols)
        read[np.argsort(shard, kind="stable")] = symbols
        order = np.argsort(read, kind="stable")
        shard, read, before = shard[order], read[order], group[order]
        groups, group = group[-1], np.cumsum(np.append(False, (read[1:] != read[:-1]) | (before[1:] != before[:-1])))
        if group[-1] == groups:
            break  # nothing was told apart, nor will be
    return shard, group


def repeated_windows(texts: list[bytes], docs: np.ndarray, shards: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """``(text, offset)`` of every window that also occurs with a smaller document."""
    transforms, owner, offset = [], [], []
    for part in np.array_split(np.arange(len(texts)), min(shards, len(texts))):
        sizes = np.array([len(texts[i]) + 1 for i in part])
        symbols = np.frombuffer(b"".join(texts[i] + b"\0" for i in part), np.uint8) + np.uint8(1)
        ends = np.cumsum(sizes)
        symbols[ends - 1] = 0
        order = suffix_order(symbols)
        # The two bytes before each suffix; UTF-8 has no byte 255, so one more still fits.
        transforms.append(((np.roll(symbols, 2).astype(np.uint16) << 8) | np.roll(symbols, 1))[order])
        owner.append(np.repeat(part, sizes)[order])
        offset.append((np.arange(ends[-1]) - np.repeat(ends - sizes, sizes))[order])
    shard, group = merge_transforms(transforms, WINDOW)
    place = np.argsort(shard, kind="stable")
    merged = lambda x: np.concatenate(x)[np.argsort(place, kind="stable")]
    owner, offset = merged(owner), merged(offset)
    whole = offset + WINDOW <= np.array([len(t) for t in texts])[owner]
    owner, offset, group = owner[whole], offset[whole], group[whole]
    if not len(group):
        return owner, offset
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    least = np.repeat(np.minimum.reduceat(docs[owner], starts), np.diff(np.append(starts, len(group))))
    later = docs[owner] > least
    return owner[later], offset[later]


def _merge(frame: pd.DataFrame) -> pd.DataFrame:
    text, offset = repeated_windows(frame["fragment"].tolist(), frame["doc"].to_numpy())
    return pd.DataFrame({"doc": frame["doc"].to_numpy()[text], "start": frame["start"].to_numpy()[text] + offset, "count": 1})


def cut_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``key``, ``n_bytes``, the removed ``spans`` (bytes, end exclusive) and
    the ``kept`` bytes.

    All strings are judged on the input. Null texts are empty; texts under 50 bytes stay
    whole, and so do rows without a key, which no row is compared with. Keys are expected to
    be distinct integers. An empty table gives an empty result.
    """
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    records = _records(docs, max(1, total // BUCKET_BYTES))
    compared = records.groupBy("bucket").applyInPandas(
        _compare, "bucket long, doc long, start long, count long, open boolean")
    compared = saved(compared, "passage-fragments")

    wanted = compared.where("open").groupBy("doc").agg(F.collect_list(F.struct("bucket", "start", "count")).alias("wanted"))
    data = F.col("text").cast("binary")
    cut = F.transform("wanted", lambda w: F.struct(w["bucket"].alias("bucket"), w["start"].alias("start"),
                                                   F.substring(data, (w["start"] + 1).cast("int"), (w["count"] + WINDOW - 1).cast("int")).alias("fragment")))
    open_ones = docs.join(saved(wanted, "passage-wanted"), F.col("key") == F.col("doc")).select("doc", F.explode(cut).alias("f")).select("doc", "f.*")
    edges = open_ones.groupBy("bucket").applyInPandas(_merge, "doc long, start long, count long")

    windows = compared.where("not open").select("doc", "start", "count").union(edges)
    gone = windows.groupBy("doc").agg(F.collect_list("start").alias("starts"), F.collect_list("count").alias("counts"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, starts, counts in zip(batch.column(1), batch.column(2), batch.column(3)):
                text = (text.as_py() or "").encode()
                if not starts.is_valid:
                    rows.append((len(text), [], text))
                    continue
                change = np.zeros(len(text) + 1, np.int64)
                a, n = starts.values.to_numpy(), counts.values.to_numpy()
                np.add.at(change, a, 1)
                np.add.at(change, a + n + WINDOW - 1, -1)
                removed = np.cumsum(change[:-1]) > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[0], removed, [0]]))).reshape(-1, 2)
                rows.append((len(text), [{"start": int(x), "end": int(y)} for x, y in edges], np.frombuffer(text, np.uint8)[~removed].tobytes()))
            sizes, spans, kept = zip(*rows) if rows else ((), (), ())
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary())], ["key", "n_bytes", "spans", "kept"])

    marked = docs.join(saved(gone, "passage-windows"), F.col("key") == F.col("doc"), "left").select("key", "text", "starts", "counts")
    return marked.mapInArrow(keep, "key long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary").withColumnRenamed("key", key)
