"""Approximate nearest neighbours with one small-world graph per shard.

Vectors are dealt to shards by hash. Each shard's graph has layers: all vectors
are in the lowest one, and each higher one has a random part of those below. A
vector's links lead to near vectors in different directions. They are stored as
flat arrays, one row per shard. Groups of vectors that only link to each other are
joined by links between their nearest members, so every vector can be reached. A search
explores each layer from the nearest vectors that it found in the one above. Every query searches
every shard, and the best of all shards are merged.

Where vectors have no near neighbours to speak of, as in random data of many dimensions, links lead
a search astray. So what it found in a shard is checked: matrix products show the vectors that are as
near as the ``k``-th found, and any that the search missed join the result, which is thus exact.

A shard has a bounded size, so the candidates for its links are found exactly, by
blocks of matrix products, instead of by inserting one vector after the other.
Equal vectors are one node.

Edge cases: vectors that are null, zero or hold null or non-finite components
take no part. Ties go to the smaller id. With fewer than ``k`` candidates, all are
returned. A query is no candidate of its own, but a copy of it is.
"""

from __future__ import annotations

import heapq
import math
import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import checkpoint
from .vectors import matrix, unit, usable

# Vectors in a shard, about.
SHARD = 12_000
# Links of a node in the lowest layer; half as many above.
LINKS = 32
# Nodes in a layer for each one in the layer above.
THINNING = 16
# Nodes that a search keeps in view.
BREADTH = 120
# The same in upper layers.
UPPER_BREADTH = 24
# Queries that search a shard in one task.
BLOCK = 20_000


def diverse(points: np.ndarray, node: int, near: np.ndarray, most: int) -> np.ndarray:
    """Of the nodes near this one, nearest first, those that aren't nearer to one already chosen."""
    to_node = points[near] @ points[node]
    between = points[near] @ points[near].T
    chosen: list[int] = []
    free = np.ones(len(near), bool)
    while free.any() and len(chosen) < most:
        i = int(free.argmax())
        chosen.append(i)
        free &= between[i] <= to_node
        free[i] = False
    # The nearest ones fill what is left.
    rest = np.setdiff1d(np.arange(len(near)), chosen)[:most - len(chosen)]
    return near[np.concatenate([np.array(chosen, np.int64), rest]).astype(np.int64)]


def parts_of(links: list[list[int]]) -> np.ndarray:
    """For each node the smallest node that it is connected to."""
    left = np.repeat(np.arange(len(links)), [len(row) for row in links])
    right = np.array([other for row in links for other in row], np.int64)
    label = np.arange(len(links))
    while True:
        smaller = label.copy()
        np.minimum.at(smaller, left, label[right])
        np.minimum.at(smaller, right, label[left])
        smaller = smaller[smaller]
        if (smaller == label).all():
            return label
        label = smaller


def join_parts(points: np.ndarray, links: list[list[int]]) -> None:
    """Link each part of the graph with its nearest node outside, until there is one part only."""
    while len(np.unique(label := parts_of(links))) > 1:
        best: dict[int, tuple[float, int, int]] = {}
        for block in np.array_split(np.arange(len(points)), len(points) // 512 + 1):
            similar = points[block] @ points.T
            similar[label[block][:, None] == label] = -2
            nearest = similar.argmax(axis=1)
            for node, other, value in zip(block.tolist(), nearest.tolist(), similar.max(axis=1).tolist()):
                part = int(label[node])
                best[part] = max(best.get(part, (-3.0, 0, 0)), (value, node, other))
        for _, node, other in best.values():
            if other not in links[node]:
                links[node].append(other)
            if node not in links[other]:
                links[other].append(node)


def layer_links(points: np.ndarray, nodes: np.ndarray, most: int) -> np.ndarray:
    """Links among some of the points as a flat array of rows, filled up with -1."""
    links: list[list[int]] = [[] for _ in nodes]
    considered = min(2 * most, len(nodes) - 1)
    own = points[nodes]
    for part in np.array_split(np.arange(len(nodes)), len(nodes) // 512 + 1) if considered else ():
        similar = own[part] @ own.T
        similar[np.arange(len(part)), part] = -2
        near = np.argpartition(-similar, considered - 1, axis=1)[:, :considered]
        near = np.take_along_axis(near, np.argsort(-np.take_along_axis(similar, near, 1), axis=1), 1)
        for node, row in zip(part, near):
            links[node].extend(diverse(own, node, row, most // 2).tolist())
    for node, row in enumerate([list(x) for x in links]):
        for other in row:
            if len(links[other]) < most and node not in links[other]:
                links[other].append(node)
    join_parts(own, links)
    flat = np.full((len(nodes), max(map(len, links))), -1, np.int32)
    for node, row in enumerate(links):
        flat[node, :len(row)] = nodes[row]
    return flat


class Graph:
    """The layers of a shard: for each, its nodes and their links."""

    def __init__(self, points: np.ndarray, seed: int = 1):
        self.points = points
        height = np.random.default_rng(seed).exponential(1 / math.log(THINNING), len(points)).astype(int)
        height[0] = height.max()
        self.layers, self.place = [], []
        for level in range(height.max() + 1):
            nodes = np.flatnonzero(height >= level)
            place = np.full(len(points), -1, np.int32)
            place[nodes] = np.arange(len(nodes))
            self.layers.append(layer_links(points, nodes, LINKS if level == 0 else LINKS // 2))
            self.place.append(place)

    def search(self, point: np.ndarray, k: int) -> list[int]:
        """About the ``k`` nodes nearest to a unit vector."""
        found = [(float(self.points[0] @ point), 0)]
        for level in range(len(self.layers) - 1, -1, -1):
            found = self.explore(level, point, found, UPPER_BREADTH if level else max(BREADTH, k))
        return [node for _, node in heapq.nlargest(k, found)]

    def explore(self, level: int, point: np.ndarray, start: list[tuple[float, int]], breadth: int) -> list[tuple[float, int]]:
        """The ``breadth`` nearest nodes found in a layer from some of its nodes on, each with its similarity."""
        links, place = self.layers[level], self.place[level]
        seen = np.zeros(len(self.points), bool)
        seen[[node for _, node in start]] = True
        found = list(start)
        heapq.heapify(found)
        ahead = [(-similar, node) for similar, node in start]
        heapq.heapify(ahead)
        while ahead:
            nearest, node = heapq.heappop(ahead)
            if -nearest < found[0][0] and len(found) >= breadth:
                break
            around = links[place[node]]
            around = around[around >= 0]
            around = around[~seen[around]]
            seen[around] = True
            for similar, other in zip((self.points[around] @ point).tolist(), around.tolist()):
                if len(found) < breadth:
                    heapq.heappush(found, (similar, other))
                elif similar > found[0][0]:
                    heapq.heapreplace(found, (similar, other))
                else:
                    continue
                heapq.heappush(ahead, (-similar, other))
        return found


def build_index(vectors: DataFrame, k: int) -> DataFrame:
    """One row per shard of ``vec_id, embedding``: its number from 0, its graph, and the smallest ids of each node's vectors."""
    # k + 1 copies are enough: a query that is one of them still finds k others.
    copies = (vectors.withColumn("copy", F.expr("row_number() OVER (PARTITION BY embedding ORDER BY vec_id)"))
              .filter(F.col("copy") <= k + 1).groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    nodes = checkpoint(copies)
    shards = max(1, round(nodes.count() / SHARD))

    def build(shard: pa.Table) -> pa.Table:
        rows = matrix(shard["embedding"])
        graph = Graph(unit(rows).astype(np.float32))
        return pa.table({"shard": shard["shard"][:1],
                         "graph": pa.array([pickle.dumps((graph, rows, shard["ids"].to_pylist()))], pa.binary())})

    built = (nodes.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards))).groupBy("shard")
             .applyInArrow(build, "shard long, graph binary"))
    return checkpoint(built)


def as_near(points: np.ndarray, queries: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """For each query, the points whose similarity to it reaches its bound, or misses it by a rounding error."""
    found: list[np.ndarray] = []
    for part in np.array_split(np.arange(len(queries)), len(queries) // 256 + 1):
        found.extend(map(np.flatnonzero, queries[part] @ points.T >= bounds[part, None] - 1e-5))
    return found


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each query among ``vec_id, embedding``, the ``k`` rows with the largest cosine.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact cosine.
    """
    found = vectors.select("vec_id", "embedding").filter(F.col("vec_id").isNotNull() & usable("embedding"))
    index = build_index(found, k)
    queries = found.filter(is_query).select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("point"))
    blocks = max(1, -(-queries.count() // BLOCK))
    last = index.agg(F.max("shard")).first()[0] or 0

    def search(graphs: pa.Table, points: pa.Table) -> pa.Table:
        rows = []
        if graphs.num_rows and points.num_rows:
            graph, originals, ids = pickle.loads(graphs["graph"][0].as_py())

            def ranked(query: int, point: np.ndarray, nodes: list[int] | np.ndarray) -> list[tuple[float, int]]:
                near = originals[nodes]
                scores = (near * point).sum(axis=1) / (np.sqrt((near * near).sum(axis=1)) * np.sqrt((point * point).sum()))
                # The query itself may be one of the k + 1 nearest nodes, so none behind them counts.
                best = np.flatnonzero(scores >= np.partition(scores, -k - 1)[-k - 1]) if len(scores) > k + 1 else range(len(scores))
                return sorted((-scores[n].item(), i) for n in best for i in ids[nodes[n]] if i != query)[:k]

            queries, wanted = points["query_id"].to_pylist(), matrix(points["point"])
            units = unit(wanted).astype(np.float32)
            found = [ranked(*query, graph.search(u, 4 * k)) for *query, u in zip(queries, wanted, units)]
            bounds = np.array([-best[-1][0] if len(best) == k else -2 for best in found], np.float32)
            for query, point, nodes in zip(queries, wanted, as_near(graph.points, units, bounds)):
                rows.extend((query, i, -score) for score, i in ranked(query, point, nodes))
        return pa.table({"query_id": pa.array([r[0] for r in rows], pa.int64()),
                         "vec_id": pa.array([r[1] for r in rows], pa.int64()),
                         "score": pa.array([r[2] for r in rows], pa.float64())})

    # Every query meets every shard, in blocks. Keys need the same types on both sides: equal numbers of
    # different types go to different tasks.
    left = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))).groupBy("shard", "block")
    right = (queries.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
             .withColumn("at", F.explode(F.sequence(F.lit(0), F.lit(last)).cast("array<long>"))).groupBy("at", "part"))
    return (left.cogroup(right).applyInArrow(search, "query_id long, vec_id long, score double")
            .withColumn("rank", F.expr("row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def neighbours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
