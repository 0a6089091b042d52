"""Equal boundaries against a comparison of all starts and directions of every ring."""

import itertools
import math
import random

import numpy as np

from refsync.operators.outlines import outline


def same_ring(one, other):
    return len(one) == len(other) and (not one or any(one == way[i:] + way[:i] for way in (other, other[::-1]) for i in range(len(way))))


def matched(ones, others, same):
    """Whether some order of ``others`` agrees with ``ones`` place by place."""
    return len(ones) == len(others) and any(all(map(same, ones, order)) for order in itertools.permutations(others))


def same_shape(one, other):
    return matched(one, other, lambda a, b: same_ring(a[0], b[0]) and matched(a[1:], b[1:], same_ring))


def arrays(shape):
    return [[np.array(ring, float).reshape(-1, 2) for ring in polygon] for polygon in shape]


def test_outlines_agree_with_a_comparison_of_all_starts():
    pick = random.Random(3)
    # Few places, so that rings pass a vertex more than once and often agree by chance.
    ring = lambda: [(pick.randint(0, 1), 0) for _ in range(pick.randint(1, 5))]
    shapes = [[[ring() for _ in range(pick.randint(1, 2))] for _ in range(pick.randint(1, 2))] for _ in range(250)]
    digests = [outline(arrays(s)) for s in shapes]
    equal = 0
    for (a, da), (b, db) in itertools.combinations(zip(shapes, digests), 2):
        assert (da == db) == same_shape(a, b)
        equal += da == db
    assert equal > 20


def test_long_rings_from_any_start():
    pick = np.random.default_rng(5)
    path = np.tile(pick.normal(size=(50, 2)), (8, 1))
    path[-1] += 1
    assert len({outline([[np.roll(way, k, axis=0)]]) for way in (path, path[::-1]) for k in range(0, 400, 7)}) == 1
    moved = path.copy()
    moved[3, 0] = np.nextafter(moved[3, 0], 9)
    assert outline([[moved]]) != outline([[path]])


def test_shapes_that_match_nothing():
    assert outline(arrays([[[(-0.0, 1)]]])) == outline(arrays([[[(0.0, 1)]]]))
    for shape in (None, [], [[]], [[np.empty((0, 2))]], arrays([[[(1, math.nan)]]]), arrays([[[(1, 2)], [(math.inf, 2)]]])):
        assert outline(shape) is None
