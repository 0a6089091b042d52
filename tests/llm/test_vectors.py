"""Links of a crowded shard of embeddings."""

import tracemalloc

import numpy as np

from refsync.llm.vectors import GraphSettings, ShardIndex


def test_links_of_a_large_group_take_little_memory():
    random, n = np.random.default_rng(3), 3000
    vectors = np.array([1.0, 0, 0, 0]) + random.normal(0, 0.01, (n, 4))
    vectors[-1] = [0, 1, 0, 0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids, ones = np.arange(n), np.ones(n, np.int64)
    index = ShardIndex(ids, ones, vectors, GraphSettings())
    tracemalloc.start()
    nodes, roots, links = index.links(vectors, ids, ones, np.ones(n, bool))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert nodes.tolist() == list(range(n - 1)) and not roots.any() and (links == n - 2).all()
    assert peak < 100 << 20  # the nine million pairs alone take 144 MB
    _, _, links = index.links(vectors[:10], ids[:10] + n, 2 * ones[:10], np.zeros(10, bool))
    assert links.tolist() == [20] * (n - 1) + [n - 1] * 10
