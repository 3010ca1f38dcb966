"""Approximate nearest neighbours by Euclidean distance: one navigable small-world graph for each shard.

Vectors go to shards of bounded size by a hash of their ids. A shard's graph is hierarchical: every node is in
layer 0, and each layer above keeps about one in ``LINKS``. Nodes are numbered from the highest layer down, so
a layer is one flat array of neighbours for its first nodes. Nodes are inserted, and queries answered, many at
a time: all of them take a step through the graph together. Blocks of queries meet every shard, and the best
of all shards win, by distances in double precision over the original vectors.

Odd input: vectors that are null, zero, or hold null or non-finite components take no part. Equal vectors of a
shard share a node, so however many there are, they don't crowd out others. Vectors are only compared with those
of their own length. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.session import work_dir

SHARD = 8_000
LINKS = 16
#: Nodes kept while the way to a new node's neighbours is searched, and while a query is answered.
BUILD_WIDTH, SEARCH_WIDTH = 64, 128
TOGETHER = 256


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of each row of ``a`` to the vectors in the same row of ``b``."""
    return np.einsum("ijk,ijk->ij", b - a[:, None], b - a[:, None])


def walk(points: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest nodes found for each query from its ``start`` nodes, nearest first; -1 where there are fewer."""
    n, rows = len(queries), np.arange(len(queries))[:, None]
    met = np.zeros((n, len(links) + 1), bool)  # the last column stands for no node
    near = np.full((n, width), -1)
    far = np.full((n, width), np.inf)
    near[:, : start.shape[1]] = start
    far[:, : start.shape[1]] = np.where(start < 0, np.inf, distances(queries, points[start]))
    met[rows, start] = True
    done = near < 0
    while True:
        order = np.argsort(far, axis=1, kind="stable")
        near, far, done = near[rows, order], far[rows, order], done[rows, order]
        going = np.flatnonzero(~done.all(axis=1))
        if not len(going):
            return near, far
        at = np.argmin(done[going], axis=1)
        done[going, at] = True
        found = links[near[going, at]]
        new = ~met[going[:, None], found] & (found >= 0)
        met[going[:, None], found] = True
        reach = np.where(new, distances(queries[going], points[found]), np.inf)
        all_near, all_far = np.hstack([near[going], np.where(new, found, -1)]), np.hstack([far[going], reach])
        all_done = np.hstack([done[going], ~new])
        best = np.argsort(all_far, axis=1, kind="stable")[:, :width]
        mine = np.arange(len(going))[:, None]
        near[going], far[going], done[going] = all_near[mine, best], all_far[mine, best], all_done[mine, best]


def choose(points: np.ndarray, near: np.ndarray, far: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` of each row's nodes, which are sorted by distance: first those nearer to the row's own node
    than to any chosen before, so that links go in all directions, then the nearest others."""
    vectors = points[near]
    norms = np.einsum("ijk,ijk->ij", vectors, vectors)
    between = norms[:, :, None] + norms[:, None] - 2 * vectors @ vectors.transpose(0, 2, 1)
    there = near >= 0
    chosen = np.zeros(near.shape, bool)
    for i in range(near.shape[1]):
        covered = (chosen & (between[:, i] < far[:, i, None])).any(axis=1)
        chosen[:, i] = there[:, i] & ~covered & (chosen.sum(axis=1) < most)
    order = np.argsort(np.where(chosen, 0, np.where(there, 1, 2)), axis=1, kind="stable")[:, :most]
    out = np.full((len(near), most), -1)
    out[:, : order.shape[1]] = near[np.arange(len(near))[:, None], order]
    return out


def build(points: np.ndarray, seed: int = 0) -> list[np.ndarray]:
    """The neighbour arrays of all layers, layer 0 first, for points in an order without meaning."""
    n, sizes = len(points), [len(points)]
    while sizes[-1] > LINKS:
        sizes.append(sizes[-1] // LINKS)
    layers = [np.full((size, LINKS * (2 if i == 0 else 1)), -1) for i, size in enumerate(sizes)]
    a = 1
    while a < n:
        b = min(n, a + min(a, TOGETHER))
        start = np.zeros((b - a, 1), int)
        for layer in reversed(layers):
            nodes = np.arange(a, min(b, len(layer)))
            near, far = walk(points, layer, points[a:b], start, BUILD_WIDTH if len(nodes) else 1)
            start = near[:, :1]
            if len(nodes):
                _insert(points, layer, nodes, near[: len(nodes)], far[: len(nodes)])
        a = b
    return layers


def _insert(points: np.ndarray, layer: np.ndarray, nodes: np.ndarray, near: np.ndarray, far: np.ndarray) -> None:
    """Link new nodes with what was found for them and with each other, both ways."""
    others = np.broadcast_to(nodes, (len(nodes), len(nodes)))
    apart = distances(points[nodes], points[others])
    np.fill_diagonal(apart, np.inf)
    near, far = np.hstack([near, others]), np.hstack([far, apart])
    order = np.argsort(far, axis=1, kind="stable")[:, :BUILD_WIDTH]
    rows = np.arange(len(nodes))[:, None]
    near, far = np.where(np.isinf(far[rows, order]), -1, near[rows, order]), far[rows, order]
    layer[nodes] = np.pad(choose(points, near, far, LINKS), ((0, 0), (0, layer.shape[1] - LINKS)), constant_values=-1)

    new, old = np.repeat(nodes, LINKS), layer[nodes, :LINKS].ravel()
    new, old = new[old >= 0], old[old >= 0]
    order = np.argsort(old, kind="stable")
    changed, first, count = np.unique(old[order], return_index=True, return_counts=True)
    added = np.full((len(changed), count.max(initial=0)), -1)
    added[np.repeat(np.arange(len(changed)), count), np.arange(len(old)) - np.repeat(first, count)] = new[order]
    near = np.sort(np.hstack([layer[changed], added]), axis=1)[:, ::-1]
    near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
    far = np.where(near < 0, np.inf, distances(points[changed], points[near]))
    order = np.argsort(far, axis=1, kind="stable")
    rows = np.arange(len(changed))[:, None]
    layer[changed] = choose(points, near[rows, order], far[rows, order], layer.shape[1])


def search(points: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, width: int = SEARCH_WIDTH) -> np.ndarray:
    start = np.zeros((len(queries), 1), int)
    for layer in reversed(layers[1:]):
        start = walk(points, layer, queries, start, 1)[0]
    return walk(points, layers[0], queries, start, width)[0]


def scaled(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """``vectors`` in units of the largest component of ``points``, so that squares of large ones don't overflow."""
    return vectors / np.abs(points).max()


def usable(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that can be compared."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return vectors.where(finite & F.exists(vector, lambda x: x != 0)).select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))


def index(vectors: DataFrame, shard_size: int = SHARD) -> DataFrame:
    """One row for each shard: its ids, vectors and layers as flat binary arrays, written once."""
    spark, shards = vectors.sparkSession, -(-vectors.count() // shard_size)

    def make(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        points, node = np.unique(np.stack(rows["vector"]), axis=0, return_inverse=True)
        mixed = np.random.default_rng(0).permutation(len(points))
        place = np.empty_like(mixed)
        place[mixed] = np.arange(len(points))
        points, node = points[mixed], place[node.ravel()]
        layers = build(scaled(points, points))
        flat = {"ids": rows["vec_id"].to_numpy("<i8"), "nodes": node.astype("<i4"), "points": points.astype("<f8")}
        return pd.DataFrame({"width": [points.shape[1]], "shard": rows["shard"].iloc[0], **{k: [v.tobytes()] for k, v in flat.items()}, "layers": [[x.astype("<i4").tobytes() for x in layers]]})

    placed = vectors.select("vec_id", "vector", F.size("vector").alias("width"), F.pmod(F.xxhash64("vec_id"), F.lit(max(shards, 1))).alias("shard"))
    path = work_dir(spark, "neighbours")
    placed.groupBy("width", "shard").applyInPandas(make, "width int, shard long, ids binary, nodes binary, points binary, layers array<binary>").write.parquet(path)
    return spark.read.parquet(path)


def nearest(graphs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (the distance) of the ``k`` nearest vectors with other ids."""
    size = F.size("vector")
    blocks = queries.withColumn("block", F.floor(F.row_number().over(Window.partitionBy(size, F.pmod(F.xxhash64("vec_id"), F.lit(64))).orderBy("vec_id")) / TOGETHER))
    blocks = blocks.groupBy(size.alias("width"), F.pmod(F.xxhash64("vec_id"), F.lit(64)).alias("lane"), "block").agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
    # One row for each block and shard, so that a shuffle spreads them by shard.
    shards = F.broadcast(graphs.select("width", "shard"))
    met = graphs.join(blocks.select("width", "queries").join(shards, "width"), ["width", "shard"])

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids, nodes = np.frombuffer(row.ids, "<i8"), np.frombuffer(row.nodes, "<i4")
                points = np.frombuffer(row.points, "<f8").reshape(-1, row.width)
                sizes = [len(x) // 4 // (LINKS * (2 if i == 0 else 1)) for i, x in enumerate(row.layers)]
                layers = [np.frombuffer(x, "<i4").reshape(size, -1).astype(int) for x, size in zip(row.layers, sizes, strict=True)]
                order = np.argsort(nodes, kind="stable")  # ids stay sorted within a node
                first = np.searchsorted(nodes[order], np.arange(len(points) + 1))
                asked = np.array([q["vec_id"] for q in row.queries])
                vectors = np.array([q["vector"] for q in row.queries], float)
                found = search(scaled(points, points), layers, scaled(vectors, points))
                for query, vector, near in zip(asked, vectors, found, strict=True):
                    near = near[near >= 0]
                    score = np.sqrt(((points[near] - vector) ** 2).sum(axis=1))
                    held = [ids[order[first[node] : min(first[node + 1], first[node] + k + 1)]] for node in near]
                    score, held = np.repeat(score, [len(h) for h in held]), np.concatenate(held)
                    score, held = score[held != query], held[held != query]
                    best = np.lexsort((held, score))[:k]
                    yield pd.DataFrame({"query_id": query, "vec_id": held[best], "score": score[best]})

    found = met.mapInPandas(answer, "query_id long, vec_id long, score double").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = usable(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return nearest(index(vectors), vectors.where(F.col("vec_id") % 100 == 0))
