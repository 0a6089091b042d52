"""Near-duplicate embeddings through navigable small-world graphs, one per shard.

Vectors are dealt to shards. A shard's graph grows by blocks: new vectors search it, link to
the best they find and are linked back; copies of the young graph stay as its upper layers
and lead later searches to the right region. Vectors very close to an earlier one are kept
with it as followers instead of crowding the graph. Every vector then searches the shards,
each pair of shards once. How wide a beam a shard needs is found by an audit: probes made at
exactly the threshold from known vectors must lead back to them.

Links are confirmed in double precision. Equal vectors are one point with a weight, and each
task reports links as counts and partial components, so large groups are never listed pair
by pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refsync.llm.common import saved
from refsync.llm.components import components


@dataclass(frozen=True)
class GraphSettings:
    """``shards`` is the least number of shards; more are made beyond ``shard_rows`` vectors
    each. ``probes`` audit searches per shard must succeed to a share of ``recall``."""

    threshold: float = 0.95
    shards: int = 6
    shard_rows: int = 100_000
    degree: int = 16
    beam: int = 16
    probes: int = 512
    recall: float = 0.998


class NeighbourGraph:
    """A hierarchical small-world graph over unit vectors, grown by blocks."""

    TOP, GROWTH, BLOCK = 64, 8, 1024

    def __init__(self, dimensions: int, degree: int):
        self.points = np.empty((0, dimensions), np.float32)
        self.layers: list[np.ndarray] = []
        self.links = np.empty((0, 3 * degree), np.int64)
        self.scores = np.empty((0, 3 * degree), np.float32)
        self.degree, self.next_layer = degree, self.TOP * self.GROWTH

    def _walk(self, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Best-first search: the ``width`` best points found per query, best first."""
        rows = np.arange(len(queries))
        seen = np.zeros((len(queries), len(links) + 1), bool)
        found, similar = np.full((len(queries), width), -1), np.full((len(queries), width), -np.inf, np.float32)
        entry = entry[:, :width]
        found[:, : entry.shape[1]] = entry
        similar[:, : entry.shape[1]] = np.where(entry >= 0, np.einsum("qd,qed->qe", queries, self.points[entry]), -np.inf)
        seen[rows[:, None], entry] = True
        seen[:, -1] = True
        unexplored = found >= 0
        while len(rows):
            open_scores = np.where(unexplored[rows], similar[rows], -np.inf)
            best = open_scores.argmax(axis=1)
            going = open_scores[np.arange(len(rows)), best] > -np.inf
            rows, best = rows[going], best[going]
            unexplored[rows, best] = False
            near = links[found[rows, best]]
            near[seen[rows[:, None], near]] = -1
            seen[rows[:, None], near] = True
            r, c = np.nonzero(near >= 0)
            values = np.full(near.shape, -np.inf, np.float32)
            values[r, c] = np.einsum("nd,nd->n", queries[rows[r]], self.points[near[r, c]])
            every = np.concatenate([similar[rows], values], axis=1)
            keep = np.argpartition(-every, width - 1, axis=1)[:, :width]
            take = lambda old, new: np.take_along_axis(np.concatenate([old[rows], new], axis=1), keep, 1)
            similar[rows], found[rows], unexplored[rows] = take(similar, values), take(found, near), take(unexplored, near >= 0)
        order = np.argsort(-similar, axis=1)
        return np.take_along_axis(found, order, 1), np.take_along_axis(similar, order, 1)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions (-1 for none) and cosines of the best ``beam`` points found per query."""
        ids, values = [], []
        for at in range(0, len(queries), 512):
            part = queries[at: at + 512]
            entry = np.argsort(-(part @ self.points[: self.TOP].T), axis=1)[:, :4]
            for layer in self.layers:
                entry, _ = self._walk(layer, part, entry, 8)
            found, similar = self._walk(self.links, part, entry, beam)
            ids.append(found)
            values.append(similar)
        return np.concatenate(ids), np.concatenate(values)

    def add(self, new: np.ndarray, found: np.ndarray, similar: np.ndarray) -> None:
        """Add points; ``found`` and ``similar`` are their search results in the graph."""
        start, many = len(self.points), len(new)
        self.points = np.concatenate([self.points, new])
        grow = lambda table, fill: np.concatenate([table, np.full((many, table.shape[1]), fill, table.dtype)])
        self.links, self.scores = grow(self.links, -1), grow(self.scores, -np.inf)
        close = new @ new.T
        np.fill_diagonal(close, -np.inf)
        peers = np.argsort(-close, axis=1)[:, : self.degree]
        b = np.concatenate([found, peers + start], axis=1)
        s = np.concatenate([similar, np.take_along_axis(close, peers, 1)], axis=1)
        best = np.argsort(-s, axis=1)[:, : self.degree]
        a, b, s = np.repeat(np.arange(start, start + many), best.shape[1]), np.take_along_axis(b, best, 1).ravel(), np.take_along_axis(s, best, 1).ravel()
        good = (b >= 0) & np.isfinite(s)
        a, b, s = (np.concatenate(x) for x in ((a[good], b[good]), (b[good], a[good]), (s[good], s[good])))
        rank = np.lexsort((b, -s, a))
        a, b, s = a[rank], b[rank], s[rank]
        fresh = np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))[: len(a)]
        a, b, s = a[fresh], b[fresh], s[fresh]
        place, width = np.arange(len(a)) - np.searchsorted(a, a), self.links.shape[1]
        touched, row = np.unique(a, return_inverse=True)
        more, more_scores = np.full((len(touched), width), -1), np.full((len(touched), width), -np.inf, np.float32)
        few = place < width
        more[row[few], place[few]], more_scores[row[few], place[few]] = b[few], s[few]
        scores = np.concatenate([self.scores[touched], more_scores], axis=1)
        keep = np.argpartition(-scores, width - 1, axis=1)[:, :width]
        self.links[touched] = np.take_along_axis(np.concatenate([self.links[touched], more], axis=1), keep, 1)
        self.scores[touched] = np.take_along_axis(scores, keep, 1)
        if len(self.points) >= self.next_layer:
            self.layers.append(self.links.copy())
            self.next_layer *= self.GROWTH


class ShardIndex:
    """The vectors of a shard: a graph of leaders, each with the followers close to it."""

    NEAR = 0.99

    def __init__(self, ids: np.ndarray, weights: np.ndarray, vectors: np.ndarray, settings: GraphSettings):
        order = np.random.default_rng(7).permutation(len(ids))
        self.ids, self.weights, self.vectors, self.settings = ids[order], weights[order], vectors[order], settings
        single = self.vectors.astype(np.float32)
        self.graph = NeighbourGraph(vectors.shape[1], settings.degree)
        leader, at = np.full(len(ids), -1), 0
        while at < len(ids):
            part = np.arange(at, min(len(ids), at + min(NeighbourGraph.BLOCK, max(at, NeighbourGraph.TOP))))
            known = len(self.graph.points)
            if known:
                found, similar = self.graph.search(single[part], 2 * settings.degree)
                leader[part] = np.where(similar[:, 0] >= self.NEAR, found[:, 0], -1)
            else:
                found, similar = np.full((len(part), 1), -1), np.full((len(part), 1), -np.inf, np.float32)
            close, new = single[part] @ single[part].T >= self.NEAR, []
            for i in np.flatnonzero(leader[part] < 0):
                if leader[part[i]] < 0:
                    leader[part[close[i] & (leader[part] < 0)]] = known + len(new)
                    leader[part[i]] = known + len(new)
                    new.append(i)
            if new:
                self.graph.add(single[part[new]], found[new], similar[new])
            at += len(part)
        self.members = np.argsort(leader, kind="stable")
        self.starts = np.searchsorted(leader[self.members], np.arange(len(self.graph.points) + 1))
        # A vector linked to a follower is at most the sum of both angles from its leader.
        self.least = math.cos(math.acos(settings.threshold) + math.acos(self.NEAR)) - 1e-5
        self.beam = self._audited_beam()

    def _audited_beam(self) -> int:
        """The first beam that leads probes at the threshold back to the leaders they left."""
        points, random = self.graph.points, np.random.default_rng(11)
        chosen = random.choice(len(points), min(len(points), self.settings.probes), replace=False)
        noise = random.standard_normal((len(chosen), points.shape[1])).astype(np.float32)
        noise -= (noise * points[chosen]).sum(axis=1, keepdims=True) * points[chosen]
        length = np.linalg.norm(noise, axis=1, keepdims=True)
        c = np.float32(self.settings.threshold)
        probes = c * points[chosen] + np.sqrt(1 - c * c) * noise / np.maximum(length, 1e-9)
        beam = self.settings.beam
        while beam < len(points):
            found, _ = self.graph.search(probes, beam)
            if (found == chosen[:, None]).any(axis=1).mean() >= self.settings.recall:
                return beam
            beam *= 2
        return max(1, len(points))

    def _near_leaders(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a query's position and a leader whose followers may be linked to it, a few
        million at a time."""
        waiting = [(np.arange(len(queries)), self.beam)]
        while waiting:
            rows, beam = waiting.pop()
            most = max(1, 4_000_000 // beam)
            if len(rows) > most:
                waiting += [(rows[at: at + most], beam) for at in range(0, len(rows), most)]
                continue
            if not len(rows):
                continue
            found, similar = self.graph.search(queries[rows].astype(np.float32), beam)
            # A beam full of near leaders may hide more: search again with twice the width.
            full = (similar[:, -1] >= self.least) & (beam < len(self.graph.points))
            r, c = np.nonzero((similar >= self.least) & ~full[:, None])
            waiting.append((rows[full], 2 * beam))
            yield rows[r], found[r, c]

    def links(self, queries: np.ndarray, ids: np.ndarray, weights: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Linked points, the least point each reaches, and the weight of its links.

        Queries that are not the shard's ``own`` count for the members too. Pairs are reduced
        to counts and partial components chunk by chunk.
        """
        asked, answered = np.zeros(len(ids), np.int64), np.zeros(len(self.ids), np.int64)
        nodes, roots = np.empty(0, np.int64), np.empty(0, np.int64)
        for q, leaders in self._near_leaders(queries):
            sizes = self.starts[leaders + 1] - self.starts[leaders]
            ends, at = np.cumsum(sizes), 0
            while at < len(q):
                to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + 200_000, side="right")))
                n = sizes[at:to]
                qs = np.repeat(q[at:to], n)
                ms = self.members[np.repeat(self.starts[leaders[at:to]] - np.cumsum(n) + n, n) + np.arange(n.sum())]
                good = (np.einsum("nd,nd->n", queries[qs], self.vectors[ms]) >= self.settings.threshold) & (ids[qs] != self.ids[ms])
                qs, ms, at = qs[good], ms[good], to
                if not len(qs):
                    continue
                np.add.at(asked, qs, self.weights[ms])
                # Inside a shard both ends ask; between shards only one does.
                once = ~own[qs]
                np.add.at(answered, ms[once], weights[qs[once]])
                nodes, roots = _partial_components(np.concatenate([nodes, ids[qs]]), np.concatenate([roots, self.ids[ms]]))
        links = np.zeros(len(nodes), np.int64)
        for names, counts in ((ids, asked), (self.ids, answered)):
            np.add.at(links, np.searchsorted(nodes, names[counts > 0]), counts[counts > 0])
        return nodes, roots, links


def _partial_components(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node of the links ``a``-``b`` with the least node it reaches through them."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y, root = place[: len(a)], place[len(a):], np.arange(len(nodes))
    while True:
        new = root.copy()
        np.minimum.at(new, x, root[y])
        np.minimum.at(new, y, root[x])
        new = new[new]
        if (new == root).all():
            return nodes, nodes[root]
        root = new


def _unit(column: pd.Series) -> np.ndarray:
    vectors = np.array(column.tolist(), np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _find_links(points: DataFrame, settings: GraphSettings) -> DataFrame:
    """``(node, root, links)``: partial components, and weights of linked points to add up."""
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, place, waiting = None, None, []
        for frame in frames:
            for (size, shard, asks), part in frame.groupby(["size", "target", "asks"], sort=True):
                if not asks:
                    if place != (size, shard):
                        index, place, waiting = None, (size, shard), []
                    waiting.append(part)
                    continue
                if place != (size, shard):
                    continue  # no members to search
                if index is None or waiting:
                    every = pd.concat(waiting)
                    index, waiting = ShardIndex(every["point"].to_numpy(), every["weight"].to_numpy(), _unit(every["embedding"]), settings), []
                ids, weights, own = part["point"].to_numpy(), part["weight"].to_numpy(), part["shard"].to_numpy() == shard
                nodes, roots, links = index.links(_unit(part["embedding"]), ids, weights, own)
                if not len(nodes):
                    continue
                yield pd.DataFrame({"node": nodes, "root": roots, "links": links})

    count = max(settings.shards, math.ceil(points.count() / settings.shard_rows))
    points = points.withColumn("shard", F.pmod(F.xxhash64("point"), F.lit(count)).cast("int"))
    members = points.withColumn("asks", F.lit(False)).withColumn("target", F.col("shard"))
    # Half of the ring of shards after its own; the opposite shard is asked from one side.
    steps = F.sequence(F.lit(0), F.when((F.lit(count % 2) == 0) & (F.col("shard") >= count // 2), (count - 1) // 2).otherwise(count // 2))
    asking = points.withColumn("asks", F.lit(True)).withColumn("step", F.explode(steps))
    asking = asking.withColumn("target", (F.col("step") + F.col("shard")) % count).drop("step")
    dealt = members.unionByName(asking).repartitionByRange(count, "size", "target").sortWithinPartitions("size", "target", "asks")
    return saved(dealt.mapInPandas(search, "node long, root long, links long"), "vector-links")


def near_vectors(vectors: DataFrame, key: str = "vec_id", embedding: str = "embedding", settings: GraphSettings = GraphSettings()) -> DataFrame:
    """Per row of ``vectors``: ``key`` (an integer), ``n_links`` (other rows at the threshold or
    above), ``component_id`` (the smallest key reachable, its own included) and ``kept``.

    Vectors that are null, empty or zero or hold null or non-finite components link with
    nothing, as do vectors of different lengths. Keys are expected to be distinct; rows that
    repeat one count as links of each other. An empty table gives an empty result.
    """
    e = F.col("embedding")
    finite = F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(e, lambda x: x != 0)
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(embedding).alias("embedding"))
    rows = saved(rows.withColumn("embedding", F.when(finite, e)), "vectors")
    points = saved(rows.where("embedding is not null").groupBy("embedding").agg(F.min("key").alias("point"), F.count(F.lit(1)).alias("weight")).where("point is not null").withColumn("size", F.size("embedding")), "vector-points")
    found = _find_links(points, settings)
    roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    told = (
        points.join(counts, F.col("point") == F.col("node"), "left").drop("node").join(roots, F.col("point") == F.col("node"), "left")
        .select(F.col("embedding").alias("_embedding"), (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("root", "point").alias("component"))
    )
    component = F.coalesce("component", "key")
    return rows.join(saved(told, "vector-verdicts"), F.col("embedding") == F.col("_embedding"), "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("key").eqNullSafe(component).alias("kept"))
