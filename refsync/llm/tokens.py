"""Byte-level BPE encoding and decoding with a public tokenizer file.

A text is split into pieces by the tokenizer's pattern. Inside a piece, a segment tree over
the ranks of adjacent pairs has the leftmost pair of lowest rank at its root; merging it
changes three leaves, each in logarithmic time, so a piece of any length is encoded in
``n log n`` steps. Pieces repeat, so each worker keeps the encodings of those it has seen.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
# A worker keeps encodings of short pieces, those last used, in about so many bytes.
KEPT_BYTES, KEPT_LENGTH, ENTRY_BYTES = 96 << 20, 64, 140
ROWS = 256


def _byte_characters() -> list[str]:
    """The character that stands for each byte in vocabulary files: printable Latin-1
    characters for themselves, the other bytes in order from code point 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    other = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


class _Pieces(dict):
    """Packed token ids by piece, encoded on first use. When half of the space is full, pieces that
    are not used again by the time the other half is full are forgotten."""

    def __init__(self, vocabulary: "Vocabulary"):
        self.vocabulary = vocabulary
        self.earlier: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.earlier.get(piece)
        if ids is None:
            ids = np.array(self.vocabulary.merge(piece.encode()), np.int32).tobytes()
        if len(piece) <= KEPT_LENGTH:
            if 2 * len(self) * ENTRY_BYTES >= KEPT_BYTES:
                self.earlier = dict(self)
                self.clear()
            self[piece] = ids
        return ids


class Vocabulary:
    """Encoder and decoder for the JSON text of a byte-level BPE tokenizer."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        characters = _byte_characters()
        bytes_of = {c: b for b, c in enumerate(characters)}
        vocab = spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.texts = [b""] * (max([*vocab.values(), *special.values()]) + 1)
        for token, i in vocab.items():
            self.texts[i] = bytes(bytes_of[c] for c in token)
        for token, i in special.items():
            self.texts[i] = token.encode()
        self.byte_ids = [vocab[c] for c in characters]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.ranks = {vocab[a] << 32 | vocab[b]: rank for rank, (a, b) in reversed(list(enumerate(pairs)))}
        self.merged = [vocab[a + b] for a, b in pairs]
        self.split = regex.compile(PIECES).findall
        self.special = {t: np.array([i], np.int32).tobytes() for t, i in special.items()}
        self.at_special = regex.compile("(" + "|".join(regex.escape(t) for t in sorted(special, key=len, reverse=True)) + ")") if special else None
        self.pieces = _Pieces(self)

    def merge(self, text: bytes) -> list[int]:
        """Token ids of one piece."""
        ids = [self.byte_ids[b] for b in text]
        n = len(ids)
        if n < 2:
            return ids
        rank_of, merged, size = self.ranks.get, self.merged, 1 << (n - 2).bit_length()
        none = len(merged) * size
        # A leaf holds rank * size + position, so the least value is the leftmost lowest rank.
        tree = [none] * (2 * size)
        for i in range(n - 1):
            rank = rank_of(ids[i] << 32 | ids[i + 1])
            if rank is not None:
                tree[size + i] = rank * size + i
        for k in range(size - 1, 0, -1):
            left, right = tree[2 * k], tree[2 * k + 1]
            tree[k] = left if left < right else right
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while tree[1] < none:
            rank, i = divmod(tree[1], size)
            gone, previous = after[i], before[i]
            following = after[i] = after[gone]
            ids[i], ids[gone] = merged[rank], -1
            if following < n:
                before[following] = i
            # The pairs that begin at the merged token, at the one it took in, and before it.
            for start, end in ((gone, n), (i, following), (previous, i)):
                k, value = size + start, none
                if start < 0 or start > n - 2:
                    continue
                if end < n:
                    rank = rank_of(ids[start] << 32 | ids[end])
                    if rank is not None:
                        value = rank * size + start
                while tree[k] != value:
                    tree[k] = value
                    if k == 1:
                        break
                    other = tree[k ^ 1]
                    if other < value:
                        value = other
                    k >>= 1
        return [i for i in ids if i >= 0]

    def encode(self, text: str) -> bytes:
        """Token ids of a text, packed as 32-bit integers. Special tokens are recognised."""
        if self.at_special is None or not self.at_special.search(text):
            return b"".join(map(self.pieces.__getitem__, self.split(text)))
        parts = self.at_special.split(text)
        return b"".join(self.special[p] if p in self.special else b"".join(map(self.pieces.__getitem__, self.split(p))) for p in parts if p)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")


_loaded: dict[int, Vocabulary] = {}


def _vocabulary(spec: str) -> Vocabulary:
    key = hash(spec)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Vocabulary(spec)
    return _loaded[key]


def read_tokenizer(path: str | None = None) -> str:
    """The text of a tokenizer file, by default the byte-level one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


def encode_texts(docs: DataFrame, spec: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with ``text`` replaced by its token ``ids``.

    Null and empty texts have no tokens; repeated rows are each encoded; the other columns
    pass through, but one that is called ``ids`` already is replaced.
    """
    names = [c for c in docs.columns if c.lower() not in (text.lower(), ids.lower())]
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(shared.value)
        for batch in _small(batches):
            packed = [vocabulary.encode(t or "") for t in batch.column(0).to_pylist()]
            offsets = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
            values = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(packed))])
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(offsets), values), *batch.columns[1:]], [ids, *names])

    rest = [F.col(f"`{c}`") for c in names]
    schema = T.StructType([T.StructField(ids, T.ArrayType(T.IntegerType())), *docs.select(*rest).schema])
    return docs.select(F.col(text), *rest).mapInArrow(encode, schema).select(*rest, ids)


def decode_ids(rows: DataFrame, spec: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``rows`` with a column ``text`` decoded from ``ids``; null ids give an empty text."""
    shared = rows.sparkSession.sparkContext.broadcast(spec)
    schema = T.StructType([*rows.schema, T.StructField(text, T.StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(shared.value)
        for batch in _small(batches):
            column = batch.column(batch.schema.get_field_index(ids))
            texts = [vocabulary.decode(x.values.to_numpy(zero_copy_only=False).tolist()) if x.is_valid else "" for x in column]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, text])

    return rows.mapInArrow(decode, schema)
