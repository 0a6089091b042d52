"""Vectors compressed to one byte per part, with codebooks fitted in exact integers.

Components become integers and every vector is cut into equal parts; each part is replaced by
the number of the nearest entry of its codebook. The distances come from matrix products.
Floating-point products are exact only below 2^53, so the integers are split into limbs small
enough for that, multiplied limb by limb and put together again as 64-bit integers. Codes and
codebooks are therefore the same on every machine and in every order of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refsync.llm.common import free_name, saved

# Limbs of 14 bits: products of two, summed over 2^25 components, stay below 2^53.
LIMB = 14
# Squared distances of parts of up to 128 such components stay below 2^63.
LARGEST = 1 << 27


@dataclass(frozen=True)
class CodeSettings:
    """``parts`` codebooks of up to ``entries`` (256 at most), fitted in ``rounds``; a component
    ``x`` counts as the integer ``floor(scale * x)``."""

    parts: int = 8
    entries: int = 16
    rounds: int = 6
    scale: int = 4096


def limbs(values: np.ndarray) -> list[np.ndarray]:
    """``values`` as a sum of limbs times powers of 2^14, the lowest first, as floats."""
    out = []
    while not out or values.any():
        low = ((values + (1 << LIMB - 1)) & ((1 << LIMB) - 1)) - (1 << LIMB - 1)
        out.append(low.astype(np.float64))
        values = (values - low) >> LIMB
    return out


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of integer matrices, by floating-point products of their limbs."""
    out = np.zeros((len(a), len(b)), np.int64)
    right = limbs(b)
    for i, x in enumerate(limbs(a)):
        for j, y in enumerate(right):
            out += (x @ y.T).astype(np.int64) << LIMB * (i + j)
    return out


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of a codebook to every row, the first of equals, and its squared distance."""
    distance = (parts * parts).sum(axis=1)[:, None] - 2 * exact_product(parts, book) + (book * book).sum(axis=1)
    entry = distance.argmin(axis=1)
    return entry, distance[np.arange(len(parts)), entry]


def _matrix(column: pa.ListArray, parts: int) -> np.ndarray:
    """Vectors as an array of (row, part, component)."""
    return column.flatten().to_numpy().reshape(len(column), parts, -1).astype(np.int64)


def _fit(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the floored means of the parts nearest to them."""
    parts, entries, width = books.shape
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column counts the parts; the rest are the sums of their components.
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            rows = _matrix(batch.column(0), parts)
            for p in range(parts):
                entry, _ = nearest(rows[:, p], shared.value[p])
                for e in range(entries):
                    mine = rows[entry == e, p]
                    sums[p, e, :-1] += mine.sum(axis=0)
                    sums[p, e, -1] += len(mine)
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums.ravel()[at])], ["at", "sum"])

    total = np.zeros(parts * entries * (width + 1), np.int64)
    # One row per number in the codebooks, whatever the number of vectors.
    for at, value in vectors.select("_ints").mapInArrow(add_up, "at long, sum long").groupBy("at").agg(F.sum("sum")).collect():
        total[at] = value
    total = total.reshape(parts, entries, width + 1)
    count = total[:, :, -1:]
    return np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), books)


def compress_vectors(rows: DataFrame, key: str, vector: str, settings: CodeSettings = CodeSettings()) -> tuple[DataFrame, np.ndarray]:
    """``rows`` with ``vector`` replaced by ``code`` (a byte per part) and ``error`` (the squared
    distance to what the code stands for), and the codebooks as integers by part, entry and place.

    Rows whose vector is null or empty, or holds null or non-finite components, are left out. The
    codebooks start from the vectors of smallest key (null keys last, equal keys by vector); with
    fewer rows than entries they are shorter, and without rows they are empty. Repeated rows each
    count. All vectors must have one length, a multiple of ``parts``, and components below
    2^27 / ``scale`` in size: others stop the job with a message. Other columns pass through,
    except that ``code`` and ``error`` are replaced.
    """
    parts = settings.parts
    usable = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * settings.scale))
    fits = F.forall(vector, lambda x: F.abs(x.cast("double") * settings.scale) < LARGEST)
    name, rest = free_name(rows, "_ints"), [c for c in rows.columns if c.lower() not in (vector.lower(), "code", "error")]
    checked = F.when(fits, whole.cast("array<int>")).otherwise(F.raise_error(F.lit("a component is too large to be compressed exactly")).cast("array<int>"))
    vectors = saved(rows.where(usable).select(*[F.col(f"`{c}`") for c in rest], checked.alias(name)), "vector-integers")
    ints = vectors.select(F.col(name).alias("_ints"))
    first = [r[0] for r in vectors.orderBy(F.col(key).asc_nulls_last(), name).limit(settings.entries).select(name).collect()]
    width = len(first[0]) if first else 0
    if width % parts or ints.where(F.size("_ints") != width).head(1):
        raise ValueError(f"vectors must have one length, a multiple of {parts}")
    books = np.array(first, np.int64).reshape(len(first), parts, width // parts).swapaxes(0, 1)
    for _ in range(settings.rounds if first else 0):
        books = _fit(ints, books)
    shared = rows.sparkSession.sparkContext.broadcast(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest(x, book) for x, book in zip(_matrix(batch.column(0), parts).swapaxes(0, 1), shared.value)] if batch.num_rows else []
            codes = np.array([entry for entry, _ in found], np.uint8).T
            error = np.sum([distance for _, distance in found], axis=0, dtype=np.int64) if found else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)], [*rest, "code", "error"])

    kept = vectors.select(name, *[F.col(f"`{c}`") for c in rest])
    schema = T.StructType([*kept.schema.fields[1:], T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    return saved(kept.mapInArrow(encode, schema), "vector-codes"), books
