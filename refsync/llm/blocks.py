"""Word sequences that occur more than once anywhere in a corpus, cut down to the word.

A word goes when a window of 35 words around it also starts somewhere else, in another
document or in the same one. Every such window holds exactly one whole block of 18 words, if
documents are cut into blocks from their first word on. So the blocks are the index, and every
run of 18 words, wherever it starts, probes it: a block that is met a second time is a hit. Hits
are extended by the windows around them; those that occur twice join into the longest repeats.

Sequences are compared by 64-bit hashes. Blocks and probes meet in buckets by hash, and each
section of the input sends a hash to its bucket twice at most, so a passage that stands in a
third of all documents weighs no more there than the number of sections.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refsync.llm.common import saved

WINDOW, BLOCK = 35, 18
SECTION_BYTES, STRETCH = 4 << 20, 1 << 18
BUCKET_WORDS, BUCKET_WINDOWS = 1 << 20, 1 << 18
# Texts without a hit stay out of the joins by a filter of this many places at most.
PLACES = 1 << 19
_BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
_OF_BYTE = np.random.default_rng(35).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE, _MIX = 0xD6E8FEB86659FD93, np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)
_known: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` in 64 bits, kept between texts."""
    if len(_known.get(base, ())) < n:
        out = np.full(max(n, STRETCH + 1), base, np.uint64)
        out[0] = 1
        _known[base] = np.multiply.accumulate(out)
    return _known[base][:n]


def _range_hashes(values: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    """Hashes of the stretches ``values[start:end]`` from running sums, equal wherever they stand."""
    n = len(values)
    sums = np.append(np.uint64(0), np.cumsum(values * _powers(_BASE, n), dtype=np.uint64))
    out = (sums[end] - sums[start]) * _powers(pow(_BASE, -1, 1 << 64), n + 1)[start]
    out = (out ^ (out >> _HALF)) * _MIX
    return out ^ (out >> np.uint64(29))


def word_hashes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word of all ``texts``, and where the words of each text begin (and end)."""
    edges = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at, starts, hashes = edges[0], [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    while at < edges[-1]:
        # Up to the last blank or end of a text in the stretch, or else to the next one.
        stop = min(at + STRETCH, edges[-1])
        while stop < edges[-1]:
            blanks = np.flatnonzero(_BLANK[data[at:stop]])
            last = max(edges[np.searchsorted(edges, stop, "right") - 1], at + blanks[-1] + 1 if len(blanks) else at)
            if last > at:
                stop = last
                break
            stop = min(stop + STRETCH, edges[-1])
        part = data[at:stop]
        inside = np.append(~_BLANK[part], False)
        border = np.zeros(len(inside), bool)
        border[edges[np.searchsorted(edges, at): np.searchsorted(edges, stop, "right")] - at] = True
        before = np.append(False, inside[:-1])
        start = np.flatnonzero(inside & (border | ~before))
        end = np.flatnonzero(before & (border | ~inside))
        starts.append(start + at)
        hashes.append(_range_hashes(_OF_BYTE[part], start, end))
        at = stop
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), edges)


def _windows(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words."""
    n = max(0, len(words) - width + 1)
    return _range_hashes(words, slice(0, n), slice(width, width + n)) if n else np.empty(0, np.uint64)


def _sections(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    """The rows in slices of some megabytes of text; a longer text is a slice of its own."""
    for batch in batches:
        column, at = batch.column(text), 0
        ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset: column.offset + len(column) + 1] if len(column) else []
        while at < batch.num_rows:
            stop = max(at + 1, int(np.searchsorted(ends, int(ends[at]) + SECTION_BYTES, "right")) - 1)
            yield batch.slice(at, stop - at)
            at = stop


def _lists(values: np.ndarray, edges: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(values))


def _values(table: pa.Table, name: str) -> np.ndarray:
    """All values of a column of lists."""
    return np.concatenate([np.empty(0, table.schema.field(name).type.value_type.to_pandas_dtype()), *(c.flatten().to_numpy() for c in table.column(name).chunks)])


def _blocks_and_probes(texts: DataFrame, buckets: int) -> DataFrame:
    """Per section and bucket: hashes of all runs of 18 words, and the blocks with their places."""
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _sections(batches, 2):
            words, first = word_hashes(part.column(2))
            runs = _windows(words, BLOCK)
            text = np.repeat(np.arange(part.num_rows), np.diff(first))
            place = np.arange(len(runs)) - first[text[: len(runs)]]
            whole = text[: len(runs)] == text[BLOCK - 1:]
            runs = ((runs >> _HALF) % np.uint64(buckets) << _HALF) | (runs & np.uint64(0xFFFFFFFF))
            blocks = np.flatnonzero(whole & (place % BLOCK == 0))
            blocks = blocks[np.argsort(runs[blocks] >> _HALF, kind="stable")]
            probes = np.sort(runs[whole])
            probes = probes[np.append([True, True], probes[2:] != probes[:-2])[: len(probes)]]
            bucket, at = np.unique(probes >> _HALF, return_index=True)
            low = lambda x: (x & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32)
            edges = np.searchsorted(runs[blocks] >> _HALF, np.append(bucket, buckets).astype(np.uint64))
            k, t = (part.column(i).to_numpy()[text[blocks]] for i in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket.astype(np.int32)), _lists(low(probes), np.append(at, len(probes))), _lists(low(runs[blocks]), edges),
                 _lists(k, edges), _lists(t, edges), _lists((place[blocks] // BLOCK).astype(np.int32), edges)],
                ["bucket", "probes", "hash", "k", "t", "block"])

    return texts.mapInArrow(make, "bucket int, probes array<int>, hash array<int>, k array<long>, t array<long>, block array<int>")


def _hits(table: pa.Table) -> pa.Table:
    """Blocks of a bucket that were met again; each meets itself once."""
    probes, blocks = np.sort(_values(table, "probes")), _values(table, "hash")
    hit = np.searchsorted(probes, blocks, "right") - np.searchsorted(probes, blocks, "left") > 1
    return pa.table({name: _values(table, name)[hit] for name in ("k", "t", "block")})


def _windows_around(texts: DataFrame, buckets: int) -> DataFrame:
    """Per section and bucket: the windows that hold a hit block, with their places."""
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _sections(batches, 2):
            words, first = word_hashes(part.column(2))
            hits = part.column(3)
            text = np.repeat(np.arange(part.num_rows), np.diff(hits.offsets.to_numpy()))
            start = (hits.flatten().to_numpy().astype(np.int64) * BLOCK)[:, None] + np.arange(BLOCK - WINDOW, 1)
            good = (start >= 0) & (start + WINDOW <= np.diff(first)[text][:, None])
            text, start = np.repeat(text, good.sum(axis=1)), start[good]
            hashes = _windows(words, WINDOW)[first[text] + start]
            group = (hashes % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(group, kind="stable")
            bucket, at = np.unique(group[order], return_index=True)
            edges, text = np.append(at, len(order)), text[order]
            k, t = (part.column(i).to_numpy()[text] for i in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket), _lists(hashes[order].view(np.int64), edges), _lists(k, edges), _lists(t, edges), _lists(start[order].astype(np.int32), edges)],
                ["bucket", "hash", "k", "t", "start"])

    return texts.mapInArrow(make, "bucket int, hash array<long>, k array<long>, t array<long>, start array<int>")


def _repeats(table: pa.Table) -> pa.Table:
    """Windows of a bucket that occur twice or more."""
    hashes = _values(table, "hash")
    order = np.argsort(hashes)
    same = hashes[order][1:] == hashes[order][:-1]
    again = np.sort(order[np.append(same, False) | np.append(False, same)]) if len(order) else order
    return pa.table({name: _values(table, name)[again] for name in ("k", "t", "start")})


def _joined(texts: DataFrame, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``texts`` joined with what was ``found`` for them, and those that surely have nothing."""
    place = F.pmod("t", F.lit(PLACES)).alias("place")
    taken = saved(found.select(place).distinct(), "repeat-places")
    marked = texts.withColumn("place", place)
    near = marked.join(F.broadcast(taken), "place", "left_semi").drop("place")
    return near.join(found, ["k", "t"], "left"), marked.join(F.broadcast(taken), "place", "left_anti").drop("place")


def cut_repeated_windows(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``key``, ``n_words``, the removed ``spans`` (words, end exclusive) and
    the ``kept`` words joined by single spaces.

    All windows are judged on the input. Words are parted by ASCII white space and compared as
    they are. Null and blank texts have no words; texts under 35 words stay whole. Repeated rows
    and rows without a key are documents like any other. Other columns are ignored; an empty
    table gives an empty result.
    """
    texts = docs.select(F.xxhash64(key).alias("k"), F.xxhash64(text).alias("t"), F.coalesce(text, F.lit("")).alias("text"), F.col(key).alias("key"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    hits = (
        _blocks_and_probes(texts.select("k", "t", "text"), 1 + size // (6 * BUCKET_WORDS))
        .groupBy("bucket").applyInArrow(_hits, "k long, t long, block int")
    )
    hits = saved(hits.groupBy("k", "t").agg(F.array_sort(F.collect_set("block")).alias("blocks")), "repeat-hits")
    windows = BLOCK * (hits.agg(F.sum(F.size("blocks"))).first()[0] or 0)
    around, _ = _joined(texts.select("k", "t", "text"), hits)
    repeats = (
        _windows_around(around.where("blocks is not null").select("k", "t", "text", "blocks"), 1 + windows // BUCKET_WINDOWS)
        .groupBy("bucket").applyInArrow(_repeats, "k long, t long, start int")
    )
    repeats = saved(repeats.groupBy("k", "t").agg(F.collect_list("start").alias("starts")), "repeat-windows")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in _sections([whole], 1)):
            rows = []
            for text, starts in zip(batch.column(1), batch.column(2)):
                words = text.as_py().encode().split()
                if not starts.is_valid:
                    rows.append((len(words), [], b" ".join(words)))
                    continue
                change = np.zeros(len(words) + 1, np.int64)
                at = np.unique(starts.values.to_numpy())
                change[at] += 1
                change[at + WINDOW] -= 1
                gone = np.cumsum(change[:-1]) > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]]))).reshape(-1, 2).tolist()
                rest = [w for a, b in zip([0, *(e for _, e in edges)], [*(s for s, _ in edges), len(words)]) for w in words[a:b]]
                rows.append((len(words), [{"start": a, "end": b} for a, b in edges], b" ".join(rest)))
            sizes, spans, kept = zip(*rows)
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary()).cast(pa.string())], ["key", "n_words", "spans", "kept"])

    near, clean = _joined(texts, repeats)
    columns = near.select("key", "text", "starts").unionByName(clean.select("key", "text", F.lit(None).cast("array<int>").alias("starts")))
    kind = docs.schema[key].dataType.simpleString()
    return columns.mapInArrow(keep, f"key {kind}, n_words long, spans array<struct<start:long,end:long>>, kept string").withColumnRenamed("key", key)
