"""Nearest neighbours by inner product, with a vantage-point tree in every shard.

Vectors get one more component so that all have the same length; then the
largest inner product is the smallest distance, and the triangle inequality
holds. A shard's tree splits its vectors by their distance to vantage points.
Queries descend it together, and skip a branch when its distances rule out a
better neighbour than those found; a factor below one rules out more.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docmirror.llm.documents import read
from docmirror.llm.shards import inner_products, keep_best, matrix, search_shards, usable_vectors

#: Vectors in a leaf of a tree, and queries that scan one together.
LEAF, SCANNED = 512, 256


class Node(NamedTuple):
    """A leaf's rows, or a vantage point with the inner and outer half and the distance range of each."""

    rows: np.ndarray
    vantage: np.ndarray | None = None
    halves: tuple = ()
    ranges: tuple = ()


def build(points: np.ndarray, rows: np.ndarray, seed: int = 0) -> Node:
    """Split rows at the median distance to a random vantage point until leaves are small."""
    if len(rows) <= LEAF:
        return Node(rows)
    vantage = points[rows[np.random.default_rng(seed).integers(len(rows))]]
    distance = np.sqrt(((points[rows] - vantage) ** 2).sum(axis=1))
    order = np.argsort(distance, kind="stable")
    halves = np.array_split(order, 2)
    return Node(
        rows, vantage,
        tuple(build(points, rows[half], 2 * seed + side + 1) for side, half in enumerate(halves)),
        tuple((distance[half[0]], distance[half[-1]]) for half in halves),
    )


class Shard:
    """The vectors of a shard, lifted to one length, with their tree."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        squares = (vectors**2).sum(axis=1)
        self.radius = float(squares.max())
        self.root = build(np.column_stack([vectors, np.sqrt(np.maximum(self.radius - squares, 0))]), np.arange(len(ids)))


class Search:
    """The best neighbours of a block of queries in one shard."""

    def __init__(self, shard: Shard, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> None:
        self.shard, self.query_ids, self.queries, self.k, self.factor = shard, query_ids, queries, k, factor
        self.lifted = np.column_stack([queries, np.zeros(len(queries))])
        self.lengths = (queries**2).sum(axis=1)
        self.slack = 1e-12 * np.sqrt(self.lengths * shard.radius)
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.visit(shard.root, np.arange(len(queries)))

    def visit(self, node: Node, active: np.ndarray) -> None:
        if not len(active):
            return
        if node.vantage is None:
            for at in range(0, len(active), SCANNED):
                self._scan(node.rows, active[at : at + SCANNED])
            return
        distance = np.sqrt(((self.lifted[active] - node.vantage) ** 2).sum(axis=1))
        gaps = [np.maximum(np.maximum(low - distance, distance - high), 0) for low, high in node.ranges]
        inner_first = gaps[0] <= gaps[1]
        for first, second in ((0, 1), (1, 0)):
            chosen = inner_first if first == 0 else ~inner_first
            self.visit(node.halves[first], active[chosen])
            rest, gap = active[chosen], gaps[second][chosen]
            # distance of the worst neighbour kept; rounding must not rule out an equal one
            reach = np.sqrt(np.maximum(self.lengths[rest] + self.shard.radius - 2 * self.scores[rest, -1], 0))
            self.visit(node.halves[second], rest[gap <= self.factor * reach + 1e-6 * np.sqrt(self.lengths[rest] + self.shard.radius)])

    def _scan(self, rows: np.ndarray, active: np.ndarray) -> None:
        scores = self.queries[active] @ self.shard.vectors[rows].T
        scores[self.query_ids[active][:, None] == self.shard.ids[rows][None, :]] = -np.inf
        # a matrix product rounds by its shape: those that may be among the best are worked out again
        last = self.scores[active, -1]
        if len(rows) > self.k:
            last = np.maximum(last, np.partition(scores, -self.k, axis=1)[:, -self.k])
        query, row = np.nonzero((scores >= (last - self.slack[active])[:, None]) & np.isfinite(scores))
        near = inner_products(self.queries[active[query]], self.shard.vectors[rows[row]])
        keep_best(self.scores, self.found, active, query, near, self.shard.ids[rows[row]])


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 1.0, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, nearest first.

    Both tables hold ``id_col`` and ``vector_col``. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score`` (the inner product in double
    precision); ties go to the smaller id, and a query never finds its own id.
    Below 1, ``factor`` visits fewer branches and may miss neighbours.

    Vectors that are null, zero, or hold a null or non-finite component take no part, and neither
    do rows without id. Vectors of different lengths never meet. Rows that repeat
    are neighbours of their own.
    """

    def index(part: pa.Table) -> Shard:
        return Shard(part["id"].to_numpy(), matrix(part["vector"]))

    def search(shard: Shard, block: pa.Table) -> pa.RecordBatch:
        asked = block["id"].to_numpy()
        done = Search(shard, asked, matrix(block["vector"]), k, factor)
        real = np.isfinite(done.scores)
        columns = [np.repeat(asked, real.sum(axis=1)), done.found[real], done.scores[real]]
        return pa.record_batch([pa.array(column) for column in columns], names=["query_id", "vec_id", "score"])

    base, asked = (usable_vectors(table, id_col, vector_col) for table in (vectors, queries))
    found = search_shards(base, asked, index, search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
