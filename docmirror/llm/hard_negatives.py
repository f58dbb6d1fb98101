"""Hard negatives for contrastive training, by a multiway hyperplane tree in every shard.

A hard negative resembles an anchor nearly as much as a positive does, but has
another label. Its score lies in a window below the positive's, which in space
is a ring around the anchor. A node of the tree deals its vectors to the
nearest of several split points, and every split point knows the range of its
distances to each sibling's vectors; a sibling whose ranges miss the ring is
left out. Leaves are scanned in full, so results are exact.

Components are quantised to whole numbers first. Scores are then whole, and
ties are the same on every machine.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docmirror.llm.shards import keep_best, matrix, search_shards, usable_vectors

#: Split points of a node, vectors in a leaf, and searches that scan a leaf together.
SPLITS, LEAF, SCANNED = 8, 512, 512


class Node(NamedTuple):
    """A leaf's rows; or split points, a child for each, and ``[split point, child]`` distance ranges."""

    rows: np.ndarray
    splits: np.ndarray | None = None
    children: tuple = ()
    nearest: np.ndarray | None = None
    farthest: np.ndarray | None = None


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squares = (points**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1) - 2 * points @ centres.T
    return np.sqrt(np.maximum(squares, 0))


def _far_apart(points: np.ndarray, seed: int) -> np.ndarray:
    """Split points: from a random sample, each the farthest from those before it."""
    sample = points[np.random.default_rng(seed).choice(len(points), min(len(points), 16 * SPLITS), replace=False)]
    chosen = [0]
    away = _distances(sample, sample[:1])[:, 0]
    while len(chosen) < SPLITS and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, _distances(sample, sample[chosen[-1:]])[:, 0])
    return sample[chosen]


def build(points: np.ndarray, rows: np.ndarray, seed: int = 0) -> Node:
    """Deal rows to their nearest split point until leaves are small or all alike."""
    if len(rows) <= LEAF:
        return Node(rows)
    splits = _far_apart(points[rows], seed)
    distances = _distances(points[rows], splits)
    owner = distances.argmin(axis=1)
    groups = [np.flatnonzero(owner == split) for split in range(len(splits))]
    groups = [group for group in groups if len(group)]
    if len(groups) == 1:
        return Node(rows)
    return Node(
        rows, splits,
        tuple(build(points, rows[group], SPLITS * seed + turn + 1) for turn, group in enumerate(groups)),
        np.column_stack([distances[group].min(axis=0) for group in groups]),
        np.column_stack([distances[group].max(axis=0) for group in groups]),
    )


class Shard:
    """Labelled vectors with their tree; one more component gives all of them the same length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, labels: np.ndarray) -> None:
        self.ids, self.vectors, self.labels = ids, vectors, labels
        squares = (vectors**2).sum(axis=1)
        self.radius = float(squares.max())
        self.root = build(np.column_stack([vectors, np.sqrt(np.maximum(self.radius - squares, 0))]), np.arange(len(ids)))


class Searches(NamedTuple):
    """What to look for: around which anchor, of its label or another, and between which hundredfold scores."""

    anchor: np.ndarray
    same_label: bool
    low: np.ndarray
    high: np.ndarray


class Finder:
    """The best vectors of one shard for a block of searches."""

    def __init__(self, shard: Shard, ids: np.ndarray, anchors: np.ndarray, labels: np.ndarray, asked: Searches, k: int) -> None:
        self.shard, self.ids, self.anchors, self.labels, self.asked = shard, ids, anchors, labels, asked
        self.lifted = np.column_stack([anchors, np.zeros(len(anchors))])
        self.reach = (anchors**2).sum(axis=1)[asked.anchor] + shard.radius
        self.slack = 1e-6 * np.sqrt(self.reach)
        self.inner = self._distance(asked.high / 100)
        self.outer = self._distance(asked.low / 100)
        self.scores = np.full((len(asked.anchor), k), -np.inf)
        self.found = np.full((len(asked.anchor), k), np.iinfo(np.int64).max)
        self.visit(shard.root, np.flatnonzero(asked.low <= asked.high))

    def _distance(self, scores: np.ndarray, active: np.ndarray | slice = slice(None)) -> np.ndarray:
        """How far from its anchor a vector with this score lies."""
        return np.sqrt(np.maximum(self.reach[active] - 2 * scores, 0))

    def visit(self, node: Node, active: np.ndarray) -> None:
        if not len(active):
            return
        if node.splits is None:
            for at in range(0, len(active), SCANNED):
                for first in range(0, len(node.rows), 8 * LEAF):
                    self._scan(node.rows[first : first + 8 * LEAF], active[at : at + SCANNED])
            return
        away = _distances(self.lifted[self.asked.anchor[active]], node.splits)[:, :, None]
        least = np.maximum(np.maximum(node.nearest - away, away - node.farthest), 0).max(axis=1)
        most = (away + node.farthest).min(axis=1)
        least[most < (self.inner[active] - self.slack[active])[:, None]] = np.inf
        favourite = least.argmin(axis=1)
        for others in (False, True):
            for turn, child in enumerate(node.children):
                chosen = (favourite != turn) if others else (favourite == turn)
                # farther out than the worst find so far, nothing is of use
                limit = np.minimum(self.outer[active], self._distance(self.scores[active, -1], active)) + self.slack[active]
                self.visit(child, active[chosen & (least[:, turn] <= limit)])

    def _scan(self, rows: np.ndarray, active: np.ndarray) -> None:
        anchors, own = np.unique(self.asked.anchor[active], return_inverse=True)
        scores = (self.anchors[anchors] @ self.shard.vectors[rows].T)[own]
        anchor = anchors[own]
        fits = (self.shard.labels[rows] == self.labels[anchor][:, None]) == self.asked.same_label
        fits &= (100 * scores >= self.asked.low[active][:, None]) & (100 * scores <= self.asked.high[active][:, None])
        fits &= self.shard.ids[rows] != self.ids[anchor][:, None]
        scores[~fits] = -np.inf
        last, k = self.scores[active, -1], self.scores.shape[1]
        if len(rows) > k:
            last = np.maximum(last, np.partition(scores, -k, axis=1)[:, -k])
        query, row = np.nonzero(fits & (scores >= last[:, None]))
        keep_best(self.scores, self.found, active, query, scores[query, row], self.shard.ids[rows[row]])


def _index(part: pa.Table) -> Shard:
    return Shard(part["id"].to_numpy(), matrix(part["vector"]), part["label"].to_numpy())


def _best(found: DataFrame, keys: list[str], number: str, score: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), number)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
    steps: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """For each anchor's nearest rows of its label, the nearest rows of other labels that score clearly less.

    Both tables hold id, vector and label. A component ``x`` counts as ``floor(steps * x)``; a row's score is its inner
    product with the anchor, and ties go to the smaller id. An anchor's positives are its first ``positives`` other
    rows of the same label. Returns, for each anchor and positive, the first ``negatives`` rows of another label whose
    score is between ``low`` and ``high`` percent of the positive's: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``. A positive below zero has none.

    Rows without id, label or vector, or with a null or non-finite component, take no part, and vectors of different
    lengths never meet. Anchors that share an id count once; other rows that repeat are candidates of their own. Scores
    are exact while they stay below 2**53 / 100.
    """

    def quantised(table: DataFrame) -> DataFrame:
        usable = usable_vectors(table, id_col, vector_col, zeros=True, label=label_col).where("label is not null")
        whole = F.transform("vector", lambda x: F.floor(x * steps).cast("double"))
        return usable.select("id", whole.alias("vector"), F.xxhash64("label").alias("label"))

    def search_positives(shard: Shard, block: pa.Table) -> pa.RecordBatch:
        ids, count = block["id"].to_numpy(), block.num_rows
        asked = Searches(np.arange(count), True, np.full(count, -np.inf), np.full(count, np.inf))
        done = Finder(shard, ids, matrix(block["vector"]), block["label"].to_numpy(), asked, positives)
        query, place = np.nonzero(np.isfinite(done.scores))
        columns = [ids[query], done.found[query, place], done.scores[query, place]]
        return pa.record_batch([pa.array(column) for column in columns], names=["id", "positive_id", "positive_score"])

    def search_negatives(shard: Shard, block: pa.Table) -> pa.RecordBatch:
        ids, lists = block["id"].to_numpy(), block["positives"].combine_chunks()
        known = lists.flatten()
        number, score = known.field("positive_id").to_numpy(), known.field("positive_score").to_numpy()
        anchor = np.repeat(np.arange(block.num_rows), lists.value_lengths().to_numpy())
        asked = Searches(anchor, False, low * score, high * score)
        done = Finder(shard, ids, matrix(block["vector"]), block["label"].to_numpy(), asked, negatives)
        query, place = np.nonzero(np.isfinite(done.scores))
        columns = [ids[anchor[query]], number[query], score[query], done.found[query, place], done.scores[query, place]]
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        return pa.record_batch([pa.array(column) for column in columns], names=names)

    rows, asked = quantised(vectors), quantised(anchors).dropDuplicates(["id"])
    found = search_shards(rows, asked, _index, search_positives, "id long, positive_id long, positive_score double")
    pairs = _best(found, ["id"], "positive_id", "positive_score", positives)
    known = pairs.groupBy("id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    schema = "anchor_id long, positive_id long, positive_score double, negative_id long, negative_score double"
    found = search_shards(rows, asked.join(known, "id"), _index, search_negatives, schema)
    best = _best(found, ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
