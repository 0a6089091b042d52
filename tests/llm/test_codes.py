"""Compressed vectors against plain Python integers. All vectors are made up."""

import math
import random

import numpy as np
import pytest

from refsync.llm import codes


def plain(vectors, parts, entries, rounds):
    """Codes, errors and codebooks of (key, vector) in order of key."""
    ints = [[math.floor(4096 * x) for x in v] for _, v in vectors]
    width = len(ints[0]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for v in ints]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]
    distance = lambda x, y: sum((a - b) ** 2 for a, b in zip(x, y))
    assign = lambda v: [min(range(len(books[p])), key=lambda e: (distance(v[p], books[p][e]), e)) for p in range(parts)]
    for _ in range(rounds):
        found = [assign(v) for v in cut]
        for p in range(parts):
            for e in range(len(books[p])):
                mine = [v[p] for v, f in zip(cut, found) if f[p] == e]
                if mine:
                    books[p][e] = [sum(c) // len(mine) for c in zip(*mine)]
    found = [assign(v) for v in cut]
    return [(bytes(f), sum(distance(v[p], books[p][f[p]]) for p in range(parts))) for v, f in zip(cut, found)], books


@pytest.mark.parametrize("count,size", [(90, 1.0), (5, 1.0), (60, 30_000.0)])
def test_codes_match_plain_integers(spark, count, size):
    pick = random.Random(count)
    vectors = [(i, [float(np.float32(size * pick.uniform(-1, 1))) for _ in range(24)]) for i in range(count)]
    vectors[-1] = (count - 1, vectors[0][1])
    bad = [(-9, None), (-8, [1.0] * 23 + [None]), (-7, [1.0] * 23 + [math.nan]), (-6, [math.inf] * 24), (-5, [])]
    rows = spark.createDataFrame([(k, v, k % 3, 0) for k, v in vectors + bad], "id long, v array<float>, label int, error int").repartition(4)
    made, books = codes.compress_vectors(rows, "id", "v")
    want, want_books = plain(vectors, 8, 16, 6)
    assert books.tolist() == want_books
    assert made.columns == ["id", "label", "code", "error"]
    assert [(bytes(r["code"]), r["error"]) for r in made.orderBy("id").collect()] == want


def test_no_vectors_and_vectors_that_do_not_fit(spark):
    rows = lambda *v: spark.createDataFrame([(i, x) for i, x in enumerate(v)], "id long, v array<double>")
    made, books = codes.compress_vectors(rows(None), "id", "v")
    assert made.count() == 0 and books.size == 0
    with pytest.raises(ValueError, match="one length"):
        codes.compress_vectors(rows([1.0] * 8, [1.0] * 16), "id", "v")
    with pytest.raises(Exception, match="too large"):
        codes.compress_vectors(rows([1e30] * 8), "id", "v")


def test_products_are_exact():
    random_ints = np.random.default_rng(1).integers(-codes.LARGEST + 1, codes.LARGEST, (2, 7, 100))
    a, b = random_ints
    want = [[sum(int(x) * int(y) for x, y in zip(r, s)) for s in b] for r in a]
    assert codes.exact_product(a, b).tolist() == want
